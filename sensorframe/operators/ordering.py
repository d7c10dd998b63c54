"""Global row numbers and running sums without a single-task window.

An unpartitioned ``Window.orderBy`` pulls every row into one task. Here the
ordering key is cut into ranges at approximate quantiles, rows are numbered
inside each range in parallel, and each range's offset comes from a running
sum over the (small) table of range totals. A value of the first ordering column
that holds several ranges' worth of rows is cut further along the second column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, TimestampType

DEFAULT_RANGES = 64


def _quantiles(key: Column, ranges: int) -> Column:
    return F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10000)


def _orderable(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType | FractionalType | TimestampType)


def with_range_bucket(df: DataFrame, order_by: Sequence[str], out: str,
                      ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Tag each row with the range of its first ordering columns.

    The range number grows with the order, so ordering by (range, order_by)
    equals ordering by order_by. Nulls come first, as in Spark. There are at
    least as many ranges as the session has shuffle partitions.
    """
    ranges = max(ranges, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    first, rank = F.col(order_by[0]).cast("double"), F.lit(0)
    found = [b for b in df.agg(_quantiles(first, ranges).alias("b")).first()["b"] or [] if b == b]
    # Equal neighbouring quantiles name a value that fills a range of its own.
    # Beyond 2^53, different whole numbers may be equal as doubles.
    heavy = sorted({a for a, b in zip(found, found[1:]) if a == b and abs(a) < 2 ** 53})
    cuts = sorted(set(found) - {float("-inf"), float("inf")})
    if len(order_by) > 1 and heavy and _orderable(df, order_by[1]):
        second = F.col(order_by[1]).cast("double")
        inner = (df.where(first.isin(heavy)).groupBy(first.alias("v")).agg(_quantiles(second, ranges).alias("b")).collect())
        known = [(r.v, sorted(set(r.b))) for r in inner if r.b]
        if known:
            inside = F.try_element_at(F.create_map(*[F.lit(x) for pair in known for x in pair]), first)
            # Larger values of the first column that share the range follow after all parts of the heavy one.
            rank = F.when(inside.isNull(), F.lit(ranges)).when(second.isNull(), F.lit(0)).otherwise(
                F.size(F.filter(inside, lambda c: c <= second)))
    tagged, place = df.withColumn(f"{out}_key", first), F.lit(0)
    if cuts:
        tagged = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=f"{out}_key",
                            outputCol=f"{out}_place", handleInvalid="keep").transform(tagged)
        place = F.col(f"{out}_place")
    number = F.when(first.isNull(), F.lit(-1)).otherwise(place * (ranges + 1) + rank).cast("int")
    return tagged.withColumn(out, number).drop(f"{out}_key", f"{out}_place")


def running_sum(df: DataFrame, order_by: Sequence[str], weight: str | None = None,
                partition_by: Sequence[str] = (), out: str = "offset",
                ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row when None) over all rows
    before this one in ``order_by`` order, within each ``partition_by`` group.

    The first ordering column must be numeric or a timestamp. Ties on the full
    ordering are broken arbitrarily, so order by a unique key for a
    deterministic result.
    """
    partition_by = list(partition_by)
    order_by = list(order_by)
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    rb = f"_{out}_range"
    tagged = with_range_bucket(df, order_by, rb, ranges).withColumn(f"_{out}_w", w)
    within = Window.partitionBy(*partition_by, rb).orderBy(*order_by)
    local = tagged.withColumn(
        f"_{out}_local",
        F.sum(f"_{out}_w").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    totals = tagged.groupBy(*partition_by, rb).agg(F.sum(f"_{out}_w").alias(f"_{out}_t"))
    before = Window.partitionBy(*partition_by).orderBy(rb).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*partition_by, rb,
                            F.coalesce(F.sum(f"_{out}_t").over(before), F.lit(0))
                            .alias(f"_{out}_base"))
    if not partition_by:
        # One row per range: bounded by the square of their number.
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, [*partition_by, rb], "left")
    return (joined
            .withColumn(out, (F.col(f"_{out}_base") + F.coalesce(F.col(f"_{out}_local"), F.lit(0)))
                        .cast("long"))
            .drop(rb, f"_{out}_w", f"_{out}_local", f"_{out}_base"))


def row_index(df: DataFrame, order_by: Sequence[str], out: str = "pos",
              partition_by: Sequence[str] = (), ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Number rows 0, 1, ... in ``order_by`` order (per ``partition_by`` group)."""
    return running_sum(df, order_by, None, partition_by, out, ranges)


def first_and_last(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` and last ``k`` rows in order, as ``side`` and ``rank``.

    Each side is a distributed top-k (``TakeOrderedAndProject``): every task
    keeps its own k best rows and only those reach the final merge.
    """
    asc = [F.col(c).asc_nulls_first() for c in order_by]
    desc = [F.col(c).desc_nulls_last() for c in order_by]
    first = (df.orderBy(*asc).limit(k)
             .withColumn("side", F.lit("first"))
             .withColumn("rank", F.row_number().over(Window.orderBy(*asc)).cast("int")))
    last = (df.orderBy(*desc).limit(k)
            .withColumn("side", F.lit("last"))
            .withColumn("rank", F.row_number().over(Window.orderBy(*desc)).cast("int")))
    return first.unionByName(last)
