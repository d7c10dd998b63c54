"""Equal-width histograms with empty bins, for one or many columns.

Bins run from the smallest to the largest valid value (value +- 0.5 when they
are equal); bin b covers [lo + b*width, lo + (b+1)*width) and the last bin
also holds the maximum. The ranges come from one aggregate (a few numbers per
column reach the driver), the counts from one grouped aggregate, and the full
bin grid is a tiny table so that empty bins appear with count 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from sensorframe.functions.columns import is_valid


def _ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    aggs = []
    for c in columns:
        x = F.when(is_valid(c), F.col(c)).cast("double")
        aggs += [F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        if lo is None:
            out[c] = None
        elif lo == hi:
            out[c] = (lo - 0.5, hi + 0.5)
        else:
            out[c] = (lo, hi)
    return out


def histograms(df: DataFrame, bins: Mapping[str, int] | Sequence[str],
               default_bins: int = 10) -> DataFrame:
    """Rows ``(column, bin, lower, upper, count)`` for every column and bin."""
    if not isinstance(bins, Mapping):
        bins = {c: default_bins for c in bins}
    columns = list(bins)
    ranges = _ranges(df, columns)
    grid, parts = [], []
    for c in columns:
        if ranges[c] is None:
            continue
        lo, hi = ranges[c]
        k = int(bins[c])
        width = (hi - lo) / k
        for b in range(k):
            grid.append((c, b, lo + b * width, lo + (b + 1) * width))
        x = F.col(c).cast("double")
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(k - 1)).cast("int")
        parts.append(F.when(is_valid(c), F.struct(F.lit(c).alias("column"), b.alias("bin"))))
    schema = StructType([StructField("column", StringType()), StructField("bin", IntegerType()),
                         StructField("lower", DoubleType()), StructField("upper", DoubleType())])
    spark = df.sparkSession
    grid_df = spark.createDataFrame(grid, schema)
    if not parts:
        return grid_df.withColumn("count", F.lit(0).cast(LongType()))
    hits = (df.select(F.explode(F.filter(F.array(*parts), lambda s: s.isNotNull())).alias("h"))
            .groupBy(F.col("h.column").alias("column"), F.col("h.bin").alias("bin"))
            .agg(F.count(F.lit(1)).alias("count")))
    return (grid_df.join(hits, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
