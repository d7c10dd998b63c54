"""Word windows of documents that may hold known passages, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.tables import settled

SHINGLE = 5
BROADCAST_ROWS = 1_000_000  # of 16 bytes each


def words(text: str = "text") -> Column:
    """Lower-case words between blanks; none for null texts."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), ""),
                      F.array().cast("array<string>"))


def shingles(of: Column) -> Column:
    """Hash of the five words from each position on; none for fewer words."""
    starts = F.when(F.size(of) >= SHINGLE, F.sequence(F.lit(1), F.size(of) - (SHINGLE - 1)))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(of, i, SHINGLE))),
                      F.array().cast("array<long>"))


def sized(table: DataFrame) -> DataFrame:
    """``table`` computed once, marked for broadcast only if it is small enough."""
    table = settled(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def found(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where documents hold a wanted shingle: doc_id, position (from 0) and the columns of ``wanted``."""
    positions = (docs.select("doc_id", words().alias("words"))
                 .select("doc_id", F.posexplode(shingles(F.col("words"))).alias("position", "shingle")))
    return positions.join(sized(wanted), "shingle").drop("shingle")


def window_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct shingles of windows (doc_id, start from 0, length and further columns), one row each."""
    of = [name for name in windows.columns if name != "doc_id"]
    listed = settled(windows.groupBy("doc_id").agg(F.collect_set(F.struct(*of)).alias("at")))
    # Few documents have a window; where their ids fit into memory, no other text is moved.
    texts = docs.join(sized(listed.select("doc_id")), "doc_id", "left_semi").select("doc_id", words().alias("words"))
    inside = F.slice("words", F.col("w.start") + 1, F.col("w.length"))
    return (texts.join(listed, "doc_id").select("doc_id", "words", F.explode("at").alias("w"))
            .select("doc_id", "w.*", inside.alias("inside"))
            .select("doc_id", *of, F.explode(F.array_distinct(shingles(F.col("inside")))).alias("shingle")))
