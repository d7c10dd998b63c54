"""Benchmark items that leaked into documents, by SimHash over item-sized windows.

A window that is similar enough to an item misses only a small part of its
shingles, so it holds at least one of the item's rarest few. Windows of the
item's length are laid where a document has such a shingle. Window and item get
64-bit SimHash fingerprints, cut into blocks; two fingerprints within the
radius agree in at least one block, as there are more blocks than differing
bits. Pairs within the radius are confirmed by the exact weighted similarity of
their shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.passages import found, shingles, sized, window_shingles, words
from sensorframe.llm.tables import settled

RADIUS = 21  # bits; at a similarity of 0.8 fingerprints differ in 10 on average and 21 at 4 deviations
_BITS = 64


def _fingerprint_blocks() -> list:
    """SimHash blocks as (block, value), from sums over a group's ``shingle`` rows."""
    ones = [F.sum(F.shiftrightunsigned("shingle", bit).bitwiseAND(1) * F.col("weight") * 2 - F.col("weight"))
            for bit in range(_BITS)]
    return [F.when(one > 0, F.lit(1)).otherwise(F.lit(0)).alias(f"bit{bit}") for bit, one in enumerate(ones)]


def _blocks() -> F.Column:
    """Blocks of neighbouring bits, one more than ``RADIUS``; the last ones are a bit shorter."""
    cuts = [round(i * _BITS / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(*[sum((F.col(f"bit{b}") * (1 << (b - low)) for b in range(low, high)), F.lit(0))
                     for low, high in zip(cuts[:-1], cuts[1:])])


def _fingerprint() -> F.Column:
    return sum((F.shiftleft(F.col(f"bit{b}").cast("long"), b) for b in range(_BITS)), F.lit(0).cast("long"))


def leaked_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Find benchmark items in every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored. A shingle weighs 1 divided by the
    number of items that hold it; one that no item holds weighs as much as the
    compared item's shingles on average. Returns one row per document and item whose
    similarity reaches the threshold: doc_id, item_id, similarity (best window)
    and position (its first word, from 0). Null and empty texts match nothing,
    nor do items of fewer than five words. Empty tables give no rows.
    """
    listed = items.select("item_id", words().alias("words")).select(
        "item_id", F.size("words").alias("length"), F.posexplode(shingles(F.col("words"))).alias("offset", "shingle"))
    listed = listed.groupBy("item_id", "length", "shingle").agg(F.min("offset").alias("offset"))
    weights = settled(listed.groupBy("shingle").agg((1 / F.count("*")).alias("weight")))
    listed = listed.join(weights, "shingle")
    # Items of one length and mean weight are looked for in the same windows.
    means = listed.groupBy("item_id").agg(F.round(F.avg("weight"), 9).alias("mean"))
    listed = settled(listed.join(means, "item_id"))

    # More shingles than a similar window may lack, those in fewest items first.
    ranked = listed.groupBy("item_id", "length", "mean").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("weight")).alias("rank"), "shingle", "offset"))).alias("all"))
    most = (F.size("all") * (1 - similarity) + 1e-6).cast("int") + 1
    seeds = (ranked.select("length", "mean", F.explode(F.slice("all", 1, most)).alias("s"))
             .select("s.shingle", "s.offset", "length", "mean").distinct())
    windows = found(docs, seeds).select(
        "doc_id", F.greatest(F.col("position") - F.col("offset"), F.lit(0)).alias("start"), "length", "mean").distinct()

    key = ["doc_id", "start", "length", "mean"]
    content = settled(window_shingles(docs, windows).join(sized(weights), "shingle", "left")
                      .withColumn("weight", F.coalesce("weight", "mean")))
    prints = content.groupBy(*key).agg(F.sum("weight").alias("mass"), *_fingerprint_blocks())
    known = listed.groupBy("item_id", "length", "mean").agg(F.sum("weight").alias("item_mass"), *_fingerprint_blocks())
    block = F.posexplode(_blocks()).alias("block", "value")
    near = (prints.select(*key, "mass", _fingerprint().alias("print"), block)
            .join(sized(known.select("item_id", "length", "mean", "item_mass", _fingerprint().alias("item_print"), block)),
                  ["length", "mean", "block", "value"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select(*key, "item_id", "mass", "item_mass").distinct())
    shared = F.sum("weight")
    return (content.join(sized(listed.select("item_id", "shingle")), "shingle").join(near, [*key, "item_id"])
            .groupBy(*key, "item_id", "mass", "item_mass").agg(shared.alias("shared"))
            .withColumn("similarity", F.col("shared") / (F.col("mass") + F.col("item_mass") - F.col("shared")))
            .filter(F.col("similarity") >= similarity - 1e-9)
            .groupBy("doc_id", "item_id").agg(
                F.max("similarity").alias("similarity"),
                F.max_by("start", F.struct("similarity", -F.col("start"))).alias("position")))
