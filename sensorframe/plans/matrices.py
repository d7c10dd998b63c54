"""Matrix jobs over the sonar table and the vibration runs.

The sonar matrix E has one row per sonar return with exactly 60 non-null band
energies, in sample_id order (row i = 0..r-1), and one column per band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import matrix as mx
from sensorframe.sources.tables import read_table

BANDS = 60


def _sonar(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sonar_returns")


def sonar_cells(spark: SparkSession, base: str) -> DataFrame:
    return mx.rows_to_cells(_sonar(spark, base), "sample_id", "energies", BANDS)


def _row_count(spark: SparkSession, base: str) -> int:
    return _sonar(spark, base).where(mx.full_rows("energies", BANDS)).count()


def sonar_matrix_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells (i, j, v) of E with the sample_id of row i and the row count r."""
    cells = sonar_cells(spark, base)
    r = cells.where(F.col("j") == 0).agg(F.count(F.lit(1)).alias("n_rows"))
    return (cells.withColumn("_g", F.lit(0))
            .join(F.broadcast(r.withColumn("_g", F.lit(0))), "_g")  # one row
            .select("i", "j", "v", "sample_id", "n_rows"))


def matrix_transpose(spark: SparkSession, base: str) -> DataFrame:
    return mx.transpose(sonar_cells(spark, base))


def sonar_gram_matrix(spark: SparkSession, base: str) -> DataFrame:
    """EᵀE, 60 x 60, from per-task NumPy partials summed per cell."""
    return mx.gram(_sonar(spark, base), "energies", BANDS)


def matrix_sum(spark: SparkSession, base: str) -> DataFrame:
    """Number of cells and the sum of all cells of E, from one aggregate."""
    rows = _sonar(spark, base).where(mx.full_rows("energies", BANDS))
    row_total = F.aggregate("energies", F.lit(0.0), lambda acc, e: acc + e)
    return rows.agg((F.count(F.lit(1)) * BANDS).cast("long").alias("n_cells"),
                    F.coalesce(F.sum(row_total), F.lit(0.0)).alias("total"))


def matrix_elementwise(spark: SparkSession, base: str, scale: float = 2.0) -> DataFrame:
    """scale * E ⊙ (1 - E)."""
    a = sonar_cells(spark, base).select("i", "j", "v")
    b = a.select("i", "j", (F.lit(1.0) - F.col("v")).alias("v"))
    return mx.elementwise(a, b, scale)


def matrix_cbind(spark: SparkSession, base: str) -> DataFrame:
    """[E | E ⊙ E]."""
    a = sonar_cells(spark, base).select("i", "j", "v")
    b = a.select("i", "j", (F.col("v") * F.col("v")).alias("v"))
    return mx.cbind(a, b, BANDS)


def matrix_random(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Uniform [0, 1) matrix shaped like E, repeatable from the seed."""
    return mx.uniform_cells(spark, _row_count(spark, base), BANDS, seed)


def matrix_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Counting matrix shaped like E: v = i * 60 + j."""
    return mx.counting_cells(spark, _row_count(spark, base), BANDS)


def matrix_outer(spark: SparkSession, base: str) -> DataFrame:
    """Outer product of (0..N-1) with itself, N the longest vibration run
    (distinct positions)."""
    samples = read_table(spark, base, "vibration_samples").select("run_id", "n")
    longest = (samples.groupBy("run_id").agg(F.count_distinct("n").alias("m"))
               .agg(F.max("m")).first()[0])
    return mx.index_outer(spark, int(longest or 0))


def _weighted(spark: SparkSession, base: str, variant: bool) -> DataFrame:
    sonar = _sonar(spark, base)
    g = mx.gram(sonar, "energies", BANDS)
    c = mx.column_sums(sonar, "energies", BANDS)
    w = mx.counting_cells(spark, BANDS, BANDS)
    return mx.weighted_product_sum(g, c, w, variant)


def matrix_weighted_product_sum(spark: SparkSession, base: str) -> DataFrame:
    """sum(Uᵀ (W ⊙ U S)) with U = Eᵀ, S = E and W the 60 x 60 counting matrix."""
    return _weighted(spark, base, False)


def matrix_weighted_product_sum_variant(spark: SparkSession, base: str) -> DataFrame:
    """sum((W U)ᵀ (W ⊙ U S)), the second form of the expression."""
    return _weighted(spark, base, True)
