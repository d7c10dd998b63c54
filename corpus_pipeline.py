"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes (spark, docs, base folder) and returns a DataFrame, which is
stored and read again as the next stage's documents. All stages but the last
keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.config import run_dir
from sensorframe.llm.decontamination import leaked_items
from sensorframe.llm.exact_dedup import exact_duplicates
from sensorframe.llm.near_dedup import near_duplicates
from sensorframe.llm.packing import pack
from sensorframe.llm.quality import quality
from sensorframe.llm.tables import read_corpus


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rejected = quality(docs, read_corpus(spark, base, "labels"), F.lit(True)).filter("predicted = 0")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each text."""
    dropped = exact_duplicates(docs).filter("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = near_duplicates(docs).filter("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaked = leaked_items(docs, read_corpus(spark, base, "benchmark"))
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("decontamination", keep_unleaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``; results of stages go to the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = read_corpus(spark, base, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
