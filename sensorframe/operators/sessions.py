"""Sessions: unbroken runs of sequence numbers, found without one task per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096  # sequence numbers that one window holds at most


def sessions(df: DataFrame, device: str, seq: str, out: str = "session") -> DataFrame:
    """Add ``out``: the smallest number of the run of numbers, rising in steps of 1, that holds the row's.

    Numbers are cut into blocks of a fixed length. Each block finds the starts of its
    own runs; only one row per block is needed to carry runs over its borders, so a
    device with most of the rows is still many tasks' work. Rows may share a number.
    Rows without a number have no session.
    """
    numbers = df.select(device, seq).where(F.col(seq).isNotNull()).distinct().withColumn(
        "_block", F.floor(F.col(seq) / BLOCK))
    inside = Window.partitionBy(device, "_block").orderBy(seq)
    opens = F.lag(seq).over(inside).isNull() | (F.lag(seq).over(inside) < F.col(seq) - 1)
    starts = numbers.withColumn("_opens", F.when(opens, F.col(seq))).withColumn(
        "_start", F.max("_opens").over(inside))
    # A run that begins with its block may go on from the block before, if that one was reached without a gap.
    blocks = starts.groupBy(device, "_block").agg(
        F.min(seq).alias("_low"), F.max(seq).alias("_high"), F.max("_start").alias("_last"))
    along = Window.partitionBy(device).orderBy("_block")
    linked = F.coalesce(F.lag("_high").over(along) == F.col("_low") - 1, F.lit(False))
    carried = blocks.withColumn("_linked", linked)
    # The run that leaves a block began in the block itself, unless all of it continues an earlier run.
    began = F.when(~(F.col("_linked") & (F.col("_last") == F.col("_low"))), F.col("_last"))
    before = F.last(began, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1))
    carried = carried.select(device, "_block", "_low", F.when(F.col("_linked"), before).alias("_from"))
    found = starts.join(carried, [device, "_block"]).select(
        F.col(device).alias("_device"), F.col(seq).alias("_seq"),
        F.when(F.col("_start") == F.col("_low"), F.coalesce("_from", "_start")).otherwise(F.col("_start")).alias(out))
    same = df[device].eqNullSafe(F.col("_device")) & (df[seq] == F.col("_seq"))
    return df.join(found, same, "left").drop("_device", "_seq")
