"""Reading the corpus tables and cutting lineage between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.config import ensure_checkpoint_dir
from sensorframe.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` (documents, labels or benchmark) below ``base``."""
    return spark.read.parquet(table_path(base, name))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the kept rows, so a lost executor costs one re-read and
    not the work before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fold(key: Column, folds: int) -> Column:
    """Fold of a row, 0 to ``folds`` - 1, from the crc32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds
