"""Exact quantiles with linear interpolation, and box-plot figures.

Spark's exact ``percentile`` keeps every value of a group in one buffer. Here
values are first counted (``groupBy(value).count()`` with map-side partial
aggregation, so a value repeated a billion times is one row), then each
distinct value gets the position of its first copy through a distributed
running sum. A quantile at position h = (n-1)p interpolates between the values
covering positions floor(h) and floor(h)+1; each is found by a filter on the
counted table, so only a handful of rows leave it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import is_valid
from sensorframe.operators.ordering import running_sum


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct valid values per group with their counts (``_cnt``)."""
    return df.where(is_valid(value)).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """One row per group with ``n`` and one column ``q<i>`` per probability.

    Groups without valid values do not appear; without grouping columns the
    single row holds nulls when there are no valid values.
    """
    by = list(by)
    counts = value_counts(df, value, by)
    placed = running_sum(counts, [value], "_cnt", by, out="_start")
    totals = counts.groupBy(*by).agg(F.sum("_cnt").alias("n"))
    if by:
        placed = placed.join(totals, by)
    else:
        # The totals table is a single row: attach it by broadcast.
        placed = (placed.withColumn("_g", F.lit(0))
                  .join(F.broadcast(totals.withColumn("_g", F.lit(0))), "_g").drop("_g"))
    hits = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n") - 1)
        hits.append(F.struct(F.lit(i).alias("i"), F.lit("lo").alias("side"), lo.alias("pos")))
        hits.append(F.struct(F.lit(i).alias("i"), F.lit("hi").alias("side"), hi.alias("pos")))
    covered = F.filter(F.array(*hits), lambda t: (t["pos"] >= F.col("_start"))
                       & (t["pos"] < F.col("_start") + F.col("_cnt")))
    picks = (placed.select(*by, "n", value, F.explode(covered).alias("t"))
             .select(*by, "n", F.col(value).cast("double").alias("v"),
                     F.col("t.i").alias("i"), F.col("t.side").alias("side")))
    aggs = []
    for i, p in enumerate(probs):
        vlo = F.max(F.when((F.col("i") == i) & (F.col("side") == "lo"), F.col("v")))
        vhi = F.max(F.when((F.col("i") == i) & (F.col("side") == "hi"), F.col("v")))
        h = (F.first("n") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        aggs.append((vlo + frac * (vhi - vlo)).alias(f"q{i}"))
    return picks.groupBy(*by).agg(F.first("n").alias("n"), *aggs)


def boxplot_stats(df: DataFrame, value: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts.

    Always one row; with no valid values it holds nulls and ``n = 0``. The
    three quartiles reach the driver as numbers, and fences, whiskers and
    outlier counts then come from one pass over the counted values. A value
    below the lower whisker is exactly a value below the lower fence.
    """
    row = exact_quantiles(df, value, [0.25, 0.5, 0.75]).first()
    counts = value_counts(df, value)
    x, c = F.col(value), F.col("_cnt")
    if row is None or row["q0"] is None:
        q1 = med = q3 = iqr = None
        lo_fence = hi_fence = None
    else:
        q1, med, q3 = row["q0"], row["q1"], row["q2"]
        iqr = q3 - q1
        lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr

    def lit(v):
        return F.lit(v).cast("double")

    return counts.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("n"),
        lit(q1).alias("q1"), lit(med).alias("median"), lit(q3).alias("q3"), lit(iqr).alias("iqr"),
        F.min(F.when(x >= lit(lo_fence), x)).alias("lower_whisker"),
        F.max(F.when(x <= lit(hi_fence), x)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(x < lit(lo_fence), c)), F.lit(0)).cast("long").alias("n_low"),
        F.coalesce(F.sum(F.when(x > lit(hi_fence), c)), F.lit(0)).cast("long").alias("n_high"))


def approx_quartiles(df: DataFrame, value: str, by: Sequence[str] = (),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group with bounded memory (``percentile_approx``).

    Groups without a valid value are left out.
    """
    df, x = df.where(is_valid(value)), F.col(value)
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(*by).agg(F.count(x).alias("n"), q.alias("_q"))
            .select(*by, "n", F.col("_q")[0].cast("double").alias("q1"),
                    F.col("_q")[1].cast("double").alias("median"),
                    F.col("_q")[2].cast("double").alias("q3")))
