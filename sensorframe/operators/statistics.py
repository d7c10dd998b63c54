"""Column-wise summaries of a table: describe, adjusted moments, correlation
matrix and a quality audit. Each is one aggregate over one scan (plus a
counted-values pass for exact quantiles), reshaped to one row per column."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import is_valid
from sensorframe.functions.moments import kurtosis, skewness, valid_values
from sensorframe.operators.quantiles import exact_quantiles


def _stack(wide: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row frame with ``<field>_<i>`` columns into one row per column."""
    structs = [F.struct(F.lit(c).alias("column"),
                        *[F.col(f"{f}_{i}").alias(f) for f in fields])
               for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) rows for the valid values of ``columns``, as doubles."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return (df.select(F.explode(cells).alias("s")).select("s.*")
            .where(is_valid("value")))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max."""
    aggs = []
    for i, c in enumerate(columns):
        x = valid_values(F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"count_{i}"), F.avg(x).alias(f"mean_{i}"),
                 F.when(F.count(x) >= 2, F.stddev_samp(x)).alias(f"std_{i}"),
                 F.min(x).alias(f"min_{i}"), F.max(x).alias(f"max_{i}")]
    basic = _stack(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max"])
    quart = exact_quantiles(long_values(df, columns), "value", [0.25, 0.5, 0.75], ["column"])
    return (basic.join(quart, "column", "left")
            .select("column", F.col("count").cast("long").alias("count"), "mean", "std", "min",
                    F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                    F.col("q2").alias("q75"), "max"))


def moments(df: DataFrame, columns: Sequence[str], method: str = "adjusted") -> DataFrame:
    """n, skewness and kurtosis of every column (see ``functions.moments``)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(valid_values(x)).alias(f"n_{i}"),
                 skewness(x, method).alias(f"skewness_{i}"),
                 kurtosis(x, method).alias(f"kurtosis_{i}")]
    return _stack(df.agg(*aggs), columns, ["n", "skewness", "kurtosis"])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson's r for every ordered pair, nulls dropped pair by pair.

    Each task adds up counts, sums and products of all pairs with NumPy. Values are
    taken from their column's mean, so that no digits are lost in the sums.
    """
    columns, size = list(columns), len(columns)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = values.agg(*[F.coalesce(F.avg(valid_values(c)), F.lit(0.0)).alias(c) for c in columns]).first()
    centre = np.array(means, float)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((6, size, size))
        for frame in frames:
            x = frame.to_numpy(float) - centre
            there = np.isfinite(x).astype(float)
            x = np.where(there > 0, x, 0.0)
            sums, squares = x.T @ there, (x * x).T @ there
            total += np.stack((there.T @ there, sums, sums.T, squares, squares.T, x.T @ x))
        a, b = np.indices((size, size)).reshape(2, -1)
        yield pd.DataFrame(np.column_stack((a, b, total.reshape(6, -1).T)), columns=["i", "j", "n", "x", "y", "xx", "yy", "xy"])

    sums = (values.mapInPandas(partial, "i double, j double, n double, x double, y double, xx double, yy double, xy double")
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")]))
    names, middle = F.array(*map(F.lit, columns)), F.array(*map(F.lit, centre.tolist()))

    def spread(square: str, plain: str, at: str) -> Column:
        # Equal values leave no more than rounding errors around their mean.
        left = F.try_divide(F.col(square) - F.try_divide(F.col(plain) ** 2, "n"), F.col("n"))
        return F.when(left > (F.get(middle, F.col(at).cast("int")) * 1e-13) ** 2, F.sqrt(left))

    shared = F.try_divide(F.col("xy") - F.try_divide(F.col("x") * F.col("y"), "n"), F.col("n"))
    r = F.when(F.col("n") >= 2, shared / (spread("xx", "x", "i") * spread("yy", "y", "j")))
    return sums.select(F.get(names, F.col("i").cast("int")).alias("a"), F.get(names, F.col("j").cast("int")).alias("b"),
                       F.col("n").cast("long").alias("n_pairs"), r.alias("r"))


def quality_audit(df: DataFrame, key: str, ranges: Mapping[str, tuple],
                  allowed: Mapping[str, Sequence]) -> DataFrame:
    """Missing, rule-breaking and distinct present values per column, plus a
    ``*`` row counting rows that repeat an earlier row in all columns but ``key``.

    ``ranges`` maps a column to inclusive (low, high) bounds (None = open),
    ``allowed`` to its permitted values; other columns have no rule.
    """
    columns = [c for c in df.columns if c != key]
    aggs, cells = [], []
    for i, c in enumerate(columns):
        x = F.col(c)
        present = is_valid(x) if dict(df.dtypes)[c] in ("double", "float") else x.isNotNull()
        bad: Column = F.lit(False)
        if c in ranges:
            lo, hi = ranges[c]
            if lo is not None:
                bad = bad | (x < F.lit(lo))
            if hi is not None:
                bad = bad | (x > F.lit(hi))
        if c in allowed:
            bad = bad | ~x.isin(*allowed[c])
        aggs += [F.count_if(~present).alias(f"n_missing_{i}"),
                 F.count_if(present & bad).alias(f"n_invalid_{i}")]
        plain = x + F.lit(0.0) if dict(df.dtypes)[c] in ("double", "float") else x  # -0.0 equals 0.0
        cells.append(F.struct(F.lit(c).alias("column"), F.when(present, plain).cast("string").alias("value")))
    # Equal values of a column collapse in each task before they are shuffled.
    distinct = (df.select(F.explode(F.array(*cells)).alias("s")).select("s.*").where("value is not null").distinct()
                .groupBy("column").agg(F.count("*").alias("n_distinct")))
    per_column = (_stack(df.agg(*aggs), columns, ["n_missing", "n_invalid"]).join(distinct, "column", "left")
                  .withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0))))
    repeats = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("c"))
               .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("n_invalid"))
               .select(F.lit("*").alias("column"), F.lit(0).cast("long").alias("n_missing"),
                       "n_invalid", F.lit(0).cast("long").alias("n_distinct")))
    return (per_column.select("column", *[F.col(f).cast("long").alias(f) for f in
                                          ["n_missing", "n_invalid", "n_distinct"]])
            .unionByName(repeats.select("column", "n_missing",
                                        F.col("n_invalid").cast("long").alias("n_invalid"),
                                        "n_distinct")))
