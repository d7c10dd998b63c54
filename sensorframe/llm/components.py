"""Connected components of a table of links, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.tables import settled


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` holds pairs (a, b) of long ids; direction, repeats and self-links
    do not matter, null ends are dropped. Returns (node, root) for every node
    except the roots themselves. Rounds of large-star and small-star shrink
    each component to a star around its smallest id, in a number of rounds that
    grows with the logarithm of its size. No step gathers a node's neighbours.
    """
    links = settled(links.filter("a <> b").select(F.greatest("a", "b").cast("long").alias("a"),
                                                  F.least("a", "b").cast("long").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = settled(_small_star(_large_star(links)))
