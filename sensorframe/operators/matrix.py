"""Distributed matrices as cell tables ``(i, j, v)``.

Cell tables suit sparse or thin matrices and every operator here keeps them
distributed. Products that reduce over the long dimension (the Gram matrix
AᵀA of a tall matrix) are computed per partition with NumPy on dense row
blocks and summed across partitions, so the shuffle carries one small
partial matrix per task instead of one row per multiplied pair.

``weighted_product_sum`` uses sum(Aᵀ H) = sum_j rowsum(A)_j * rowsum(H)_j,
which avoids forming the tall product at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sensorframe.operators.ordering import row_index

CELL_SCHEMA = StructType([StructField("i", LongType()), StructField("j", LongType()),
                          StructField("v", DoubleType())])


def full_rows(array_col: str, width: int) -> Column:
    """True when the array holds exactly ``width`` non-null values."""
    a = F.col(array_col)
    return (F.size(a) == width) & (F.size(F.filter(a, lambda e: e.isNull())) == 0)


def rows_to_cells(df: DataFrame, key: str, array_col: str, width: int) -> DataFrame:
    """Matrix rows from ``array_col`` (rows with ``width`` non-null values),
    ordered by ``key`` and numbered i = 0..r-1; cells (i, j, v, key)."""
    kept = df.where(full_rows(array_col, width)).select(key, array_col)
    numbered = row_index(kept, [key], "i")
    return numbered.select(F.col("i").cast("long"), key,
                           F.posexplode(array_col).alias("j", "v")).select(
        "i", F.col("j").cast("long").alias("j"), F.col("v").cast("double").alias("v"), key)


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def elementwise(a: DataFrame, b: DataFrame, scale: float = 1.0) -> DataFrame:
    """scale * A ⊙ B on the cells both matrices hold."""
    return (a.select("i", "j", F.col("v").alias("va"))
            .join(b.select("i", "j", F.col("v").alias("vb")), ["i", "j"])
            .select("i", "j", (F.lit(float(scale)) * F.col("va") * F.col("vb")).alias("v")))


def cbind(a: DataFrame, b: DataFrame, a_cols: int) -> DataFrame:
    """[A | B]: B's columns follow A's ``a_cols`` columns."""
    return a.select("i", "j", "v").unionByName(
        b.select("i", (F.col("j") + F.lit(a_cols)).alias("j"), "v"))


def gram(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """AᵀA for the matrix whose rows are the ``width``-long arrays of
    ``array_col``: every cell (i, j) in 0..width-1, zeros included.

    Each task multiplies its own block of rows with NumPy and emits one
    width x width partial; the partials are summed per cell.
    """
    def partial(batches):
        acc = np.zeros((width, width))
        seen = False
        for pdf in batches:
            if len(pdf):
                m = np.stack(pdf[array_col].to_numpy()).astype(float)
                acc += m.T @ m
                seen = True
        if seen:
            ii, jj = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
            yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "v": acc.ravel()})

    rows = df.where(full_rows(array_col, width)).select(array_col)
    partials = rows.mapInPandas(partial, CELL_SCHEMA)
    grid = counting_cells(df.sparkSession, width, width).select("i", "j", F.lit(0.0).alias("v"))
    return partials.unionByName(grid).groupBy("i", "j").agg(F.sum("v").alias("v"))


def column_sums(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """(j, c) with c the sum of column j over the matrix rows."""
    rows = df.where(full_rows(array_col, width))
    sums = rows.agg(*[F.coalesce(F.sum(F.col(array_col)[j]), F.lit(0.0)).alias(f"c{j}")
                      for j in range(width)])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(j).cast("long").alias("j"), F.col(f"c{j}").alias("c"))
        for j in range(width)])).alias("s")).select("s.*")


def counting_cells(spark: SparkSession, rows: int, cols: int) -> DataFrame:
    """Cells of the rows x cols matrix holding 0, 1, 2, ... row by row."""
    ids = spark.range(0, rows * cols)
    return ids.select((F.col("id") / cols).cast("long").alias("i"),
                      (F.col("id") % cols).alias("j"), F.col("id").cast("double").alias("v"))


def uniform_cells(spark: SparkSession, rows: int, cols: int, seed: int) -> DataFrame:
    """Cells with values in [0, 1) from a hash of (seed, i, j): the same on any
    cluster or partitioning, and different for another seed."""
    cells = counting_cells(spark, rows, cols).drop("v")
    h = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("i"), F.col("j")), 11)
    return cells.withColumn("v", h.cast("double") / F.lit(float(2 ** 53)))


def index_outer(spark: SparkSession, n: int) -> DataFrame:
    """a bᵀ for the counting vectors a = b = (0, 1, ..., n-1): cell (i, j) = i * j.

    Cells are generated straight from a distributed range, so the n x n
    output is produced in parallel without pairing rows of two tables.
    """
    ids = spark.range(0, n * n)
    i, j = (F.col("id") / n).cast("long"), F.col("id") % n
    return ids.select(i.alias("i"), j.alias("j"), (i * j).cast("double").alias("v"))


def weighted_product_sum(g: DataFrame, c: DataFrame, w: DataFrame, variant: bool = False
                         ) -> DataFrame:
    """sum of all cells of Eᵀ... products without the tall factor.

    With P = EᵀE (``g``), Q = W ⊙ P and c the column sums of E (``c``):
    sum(E Q) = sum_j c_j rowsum(Q)_j. The variant sum((W Eᵀ)ᵀ Q) uses
    d_j = sum_l W[j][l] c_l in place of c_j. All inputs are width x width or
    width long.
    """
    q = elementwise(g, w)
    row_q = q.groupBy("i").agg(F.sum("v").alias("rq"))
    if variant:
        weights = (w.join(c.withColumnRenamed("j", "l"), F.col("j") == F.col("l"))
                   .groupBy("i").agg(F.sum(F.col("v") * F.col("c")).alias("c")))
    else:
        weights = c.withColumnRenamed("j", "i")
    return (row_q.join(weights, "i")
            .agg(F.coalesce(F.sum(F.col("rq") * F.col("c")), F.lit(0.0)).alias("total")))
