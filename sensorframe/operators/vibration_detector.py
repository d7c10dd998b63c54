"""A detector of abnormal vibration that learns from healthy windows only.

A window of samples is described by how rough and how strong each axis is: the
logarithms of the mean squared step between neighbouring samples and of the
variance. The detector keeps the mean and deviation of these figures over healthy
windows. A window's distance is that of its most unusual figure, in deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import is_valid

AXES = ("x", "y", "z")
WINDOW = 100      # positions per window
LEAST_STEPS = 8   # steps between neighbours that a figure needs
TINY = 1e-12      # keeps the logarithm of a still axis finite
FIGURES = [f"{kind}_{axis}" for axis in AXES for kind in ("rough", "strong")]


def window_number() -> Column:
    return F.floor(F.col("n") / WINDOW).cast("int")


def figures(samples: str = "samples") -> list[Column]:
    """The figures of a window from the array of its distinct samples (n, x, y, z); null where it has too few."""
    ordered = F.sort_array(samples)
    after = F.slice(ordered, F.lit(2), F.greatest(F.size(ordered) - 1, F.lit(0)))

    def mean(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
        return F.when(F.size(values) >= LEAST_STEPS, total / F.size(values))

    def described(axis: str) -> list[Column]:
        steps = F.filter(F.zip_with(ordered, after, lambda a, b: F.when(b["n"] == a["n"] + 1, b[axis] - a[axis])),
                         is_valid)
        values = F.filter(F.transform(ordered, lambda s: s[axis]), is_valid)
        variance = mean(F.transform(values, lambda v: v * v)) - mean(values) ** 2
        return [F.log(mean(F.transform(steps, lambda d: d * d)) + TINY).alias(f"rough_{axis}"),
                F.log(F.when(variance < 0, F.lit(0.0)).otherwise(variance) + TINY).alias(f"strong_{axis}")]

    return [figure for axis in AXES for figure in described(axis)]


def fit_detector(healthy: DataFrame) -> DataFrame:
    """One row with the mean and deviation of every figure and the ``limit`` of a healthy distance.

    ``healthy`` has run_id, n and the axes of healthy runs. The limit is the largest
    distance that 99 in 100 healthy windows keep, or more where a single run
    needs it for three quarters of its windows.
    """
    windows = (healthy.dropDuplicates(["run_id", "n"]).groupBy("run_id", window_number().alias("window"))
               .agg(F.collect_list(F.struct("n", *AXES)).alias("samples")).select("run_id", *figures()))
    learned = windows.agg(*[F.avg(f).alias(f"mean_{f}") for f in FIGURES],
                          *[F.greatest(F.stddev_pop(f), F.lit(1e-3)).alias(f"deviation_{f}") for f in FIGURES])
    far = windows.join(F.broadcast(learned)).select("run_id", distance().alias("far"))  # one row
    limits = far.groupBy("run_id").agg(F.percentile("far", F.lit(0.75)).alias("own"))
    limit = limits.agg(F.max("own").alias("own")).join(far.agg(F.percentile_approx("far", 0.99, 10_000).alias("all")))
    return learned.join(F.broadcast(limit.select(F.greatest("own", "all").alias("limit"))))


def distance() -> Column:
    """Distance of a window from healthy ones; null without any figure."""
    return F.greatest(*[F.abs((F.col(f) - F.col(f"mean_{f}")) / F.col(f"deviation_{f}")) for f in FIGURES])


def judge(windows: DataFrame, detector: DataFrame) -> DataFrame:
    """Add ``anomalous`` to windows with ``samples``; too few samples are no sign of trouble."""
    kept = windows.columns
    return (windows.select("*", *figures()).join(F.broadcast(detector))  # one row
            .select(*kept, F.coalesce(distance() > F.col("limit"), F.lit(False)).alias("anomalous")))
