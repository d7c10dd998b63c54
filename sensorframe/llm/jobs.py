"""Ready-made corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.collocations import collocations
from sensorframe.llm.decontamination import leaked_items
from sensorframe.llm.exact_dedup import exact_duplicates
from sensorframe.llm.language import languages
from sensorframe.llm.language_model import log_probabilities
from sensorframe.llm.licenses import license_notices, notices
from sensorframe.llm.near_dedup import near_duplicates
from sensorframe.llm.packing import pack
from sensorframe.llm.personal_data import KINDS, personal_data
from sensorframe.llm.quality import quality
from sensorframe.llm.tables import fold, read_corpus
from sensorframe.llm.toxicity import toxicity
from sensorframe.llm.whitening import whiten


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; labels of one fold of five are held out."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scores = toxicity(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; one fold of four is held out of training."""
    held_out = fold(F.col("doc_id"), 4) == 2
    found = languages(read_corpus(spark, base, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score",
                        "bits", "rejected")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; labels of one fold of three are held out."""
    held_out = fold(F.col("doc_id"), 3) == 1
    scores = quality(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens.

    The environment variable TOKENIZER_DIR names the folder of vocabulary files.
    """
    return pack(read_corpus(spark, base, "documents"), os.environ["TOKENIZER_DIR"])


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Component of documents linked by a shingle similarity of 0.85 or more."""
    return near_duplicates(read_corpus(spark, base, "documents"), percent=85)


def document_log_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document; one fold of seven is held out of training."""
    docs = read_corpus(spark, base, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = log_probabilities(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """The row that stays for every document whose text is repeated."""
    return exact_duplicates(read_corpus(spark, base, "documents"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in every document."""
    return license_notices(read_corpus(spark, base, "documents"), notices(spark))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items in every document."""
    return leaked_items(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read_corpus(spark, base, "documents"))
    strict = F.filter("found", lambda s: s["strict"])

    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(places(strict), 256).alias("base_sha256"),
                        places(F.col("found")).alias("spans"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on its eight leading components, scaled to unit variance."""
    white = whiten(read_corpus(spark, base, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def language_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(read_corpus(spark, base, "documents"), least=100, best=2000)
