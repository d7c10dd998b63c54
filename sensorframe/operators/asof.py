"""The latest fact known at a row's time, for keys of any size.

A window over a whole key would put a busy key into one task. Here time is cut into
slots, and rows meet the facts of their own slot only. What was known before a slot
comes from a table with one row per key and slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT = 3600  # seconds


def latest_known(rows: DataFrame, facts: DataFrame, key: str, time: str, order_by: Sequence[str],
                 slot: int = SLOT) -> DataFrame:
    """Add ``known``: the latest of ``facts`` with the row's ``key`` at or before its ``time``.

    ``known`` is a struct of the columns of ``facts`` but for the key. Facts follow each
    other by the columns of ``order_by``, of which the first is their timestamp. It is null for rows
    without an earlier fact, without a key or without a time; facts without a key or a
    timestamp are never known.
    """
    def slot_of(column: str) -> F.Column:
        return F.floor(F.unix_micros(column) / (slot * 1_000_000))

    rest = [c for c in facts.columns if c != key and c not in order_by]
    fact = F.struct(*order_by, *rest)
    placed = (facts.where(F.col(key).isNotNull() & F.col(order_by[0]).isNotNull())
              .select(F.col(key).alias("_key"), slot_of(order_by[0]).alias("_slot"), F.col(order_by[0]).alias("_time"),
                      fact.alias("_fact")))
    timed = F.col(key).isNotNull() & F.col(time).isNotNull()
    asking = rows.where(timed).select(F.col(key).alias("_key"), slot_of(time).alias("_slot"), F.col(time).alias("_time"),
                                      F.struct(*rows.columns).alias("_row"))

    both = placed.unionByName(asking, allowMissingColumns=True)
    # Of equal times, facts come before the rows that ask for them.
    inside = (Window.partitionBy("_key", "_slot").orderBy("_time", F.col("_row").isNotNull(), *[f"_fact.{c}" for c in order_by])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = both.withColumn("_inside", F.last("_fact", ignorenulls=True).over(inside)).where("_row is not null")

    along = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    newest = placed.groupBy("_key", "_slot").agg(F.max_by("_fact", F.struct(*[f"_fact.{c}" for c in order_by])).alias("_fact"))
    slots = (newest.unionByName(asking.select("_key", "_slot").distinct(), allowMissingColumns=True)
             .groupBy("_key", "_slot").agg(F.first("_fact", ignorenulls=True).alias("_fact"))
             .select("_key", "_slot", F.last("_fact", ignorenulls=True).over(along).alias("_before")))
    found = answered.join(slots, ["_key", "_slot"]).select("_row.*", F.coalesce("_inside", "_before").alias("known"))
    return found.unionByName(rows.where(~timed), allowMissingColumns=True)
