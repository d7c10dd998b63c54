"""Matrices stored as tiles, for products of two matrices of any size.

A tile holds the cells of a square of ``side`` rows and columns; empty tiles don't
exist. A product joins the tiles that share an inner index, so a cell travels once
per tile of the other matrix and not once per cell. Each task multiplies pairs of
tiles with NumPy and adds up the products per result tile before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDE = 256        # rows and columns of a tile
TILES_HELD = 128  # result tiles that a task adds up at once, 64 MB


def to_tiles(cells: DataFrame, side: int = SIDE) -> DataFrame:
    """Tiles (ti, tj, rows, columns, values) of a cell table (i, j, v); cells of 0 are left out."""
    kept = F.collect_list(F.struct((F.col("i") % side).cast("int").alias("r"),
                                   (F.col("j") % side).cast("int").alias("c"), "v"))
    tiles = (cells.where("v != 0").groupBy(F.floor(F.col("i") / side).alias("ti"), F.floor(F.col("j") / side).alias("tj"))
             .agg(kept.alias("cells")))
    return tiles.select("ti", "tj", F.col("cells.r").alias("rows"), F.col("cells.c").alias("columns"),
                        F.col("cells.v").alias("values"))


def multiply_tiles(a: DataFrame, b: DataFrame, side: int = SIDE) -> DataFrame:
    """A B as a cell table (i, j, v) without zeros, from the tiles of A and B.

    Repeated cells of an input count as their sum.
    """
    pairs = (a.select("ti", F.col("tj").alias("tk"), *[F.col(c).alias(f"a_{c}") for c in ("rows", "columns", "values")])
             .join(b.select(F.col("ti").alias("tk"), "tj", *[F.col(c).alias(f"b_{c}") for c in ("rows", "columns", "values")]),
                   "tk"))

    def dense(batch: pa.RecordBatch, name: str, at: int) -> np.ndarray:
        rows, columns, values = (batch.column(f"{name}_{c}")[at].values.to_numpy() for c in ("rows", "columns", "values"))
        out = np.zeros((side, side))
        np.add.at(out, (rows, columns), values)
        return out

    def cells(sums: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (ti, tj), tile in sums.items():
            r, c = np.nonzero(tile)
            yield pa.RecordBatch.from_arrays([pa.array(ti * side + r), pa.array(tj * side + c), pa.array(tile[r, c])],
                                             names=["i", "j", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for at, key in enumerate(zip(batch.column("ti").to_pylist(), batch.column("tj").to_pylist())):
                sums[key] = sums.get(key, 0) + dense(batch, "a", at) @ dense(batch, "b", at)
                if len(sums) >= TILES_HELD:
                    yield from cells(sums)
                    sums = {}
        yield from cells(sums)

    return pairs.mapInArrow(run, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).where("v != 0")
