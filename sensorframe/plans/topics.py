"""Newswire topics: vocabulary, binary bag of words, one-hot topics, a dense
network over word presence and wires whose words fit another topic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import hash_below
from sensorframe.operators.features import (
    one_hot, present_ranks, vocabulary, vocabulary_ranks,
)
from sensorframe.operators.ordering import row_index
from sensorframe.operators.tiles import multiply_tiles, to_tiles
from sensorframe.sources.tables import read_table

VOCAB_SIZE = 1000
FIRST_WORD = 3  # smaller tokens start an item or stand for rare words


def _wires(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "newswires")


def topic_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The 1,000 most frequent word tokens (token >= 3), ties to the smaller."""
    return vocabulary(_wires(spark, base), "tokens", VOCAB_SIZE)


def topic_bag_of_words(spark: SparkSession, base: str) -> DataFrame:
    """Per wire, the ascending vocabulary ranks of the words it contains.

    The vocabulary (at most 1,000 entries) travels with the query as a map,
    so each task looks its wires' tokens up without a join or shuffle.
    """
    wires = _wires(spark, base)
    ranks = vocabulary_ranks(vocabulary(wires, "tokens", VOCAB_SIZE))
    return wires.select("wire_id", present_ranks(F.col("tokens"), ranks).alias("present"))


def word_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each word occurs in the newswires of each topic: (word, topic, n) where n is not 0.

    This is the product of the word-by-wire and the wire-by-topic matrix.
    """
    wires = row_index(_wires(spark, base), ["wire_id"], "wire")
    words = (wires.select("wire", F.explode("tokens").alias("word")).where(F.col("word") >= FIRST_WORD)
             .groupBy(F.col("word").alias("i"), F.col("wire").alias("j")).agg(F.count("*").cast("double").alias("v")))
    topics = wires.select(F.col("wire").alias("i"), F.col("topic").alias("j"), F.lit(1.0).alias("v"))
    product = multiply_tiles(to_tiles(words), to_tiles(topics))
    return product.select(F.col("i").cast("int").alias("word"), F.col("j").cast("int").alias("topic"),
                          F.col("v").cast("long").alias("n"))


def topic_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Indicator vector over all topics (K = largest topic + 1)."""
    wires = _wires(spark, base).select("wire_id", "topic")
    k = wires.agg(F.max("topic")).first()[0]
    size = F.lit(int(k or 0) + 1)
    return wires.select("wire_id", "topic", one_hot(F.col("topic"), size).alias("one_hot"))


def topic_classifier(spark: SparkSession, base: str, hidden: int = 512,
                     max_iter: int = 60) -> DataFrame:
    """Network 1000 -> hidden -> 46 over binary word presence; predictions for
    wires whose id hashes below 20%."""
    wires = _wires(spark, base)
    vocab = [str(r[0]) for r in vocabulary(wires, "tokens", VOCAB_SIZE)
             .orderBy("rank").select("token").collect()]
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="words", outputCol="features",
                                              binary=True)
    words = F.transform(F.coalesce(F.col("tokens"), F.array().cast("array<int>")),
                        lambda t: t.cast("string"))
    # Small files of many wires would leave most cores without work in every pass.
    spread = wires.select("wire_id", "topic", words.alias("words")).repartition(spark.sparkContext.defaultParallelism)
    data = cv.transform(spread).select(
        "wire_id", "topic", "features", F.col("topic").cast("double").alias("label")).persist()
    test = hash_below("wire_id", 0.2, 42)
    n_topics = 46
    # Rows of a block are multiplied at once; every block adds up a gradient of all weights.
    net = MultilayerPerceptronClassifier(layers=[len(vocab), hidden, n_topics], maxIter=max_iter,
                                         seed=1, blockSize=128)
    model = net.fit(data.where(~test))
    return model.transform(data.where(test)).select(
        "wire_id", "topic", F.col("prediction").cast("int").alias("prediction"))


def topic_misfits(spark: SparkSession, base: str) -> DataFrame:
    """Newswires whose words fit another topic better than their own: candidates for a wrong label.

    A topic is the count of its wires that hold each vocabulary word, without the wire that is
    compared with it. Fit is the cosine of these counts and the wire's words. Of topics
    that fit alike, a wire's own comes first, then the smallest. Wires without vocabulary words
    have no fit and are no misfits.
    """
    wires = _wires(spark, base)
    ranks = vocabulary_ranks(vocabulary(wires, "tokens", VOCAB_SIZE))
    present = wires.select("wire_id", "topic", present_ranks(F.col("tokens"), ranks).alias("present"))
    # One number per topic and vocabulary word, whatever the number of wires.
    counts = present.select("topic", F.explode_outer("present").alias("rank")).groupBy("topic", "rank").count().toPandas()
    topics = np.sort(counts["topic"].unique())
    held = np.zeros((len(topics), VOCAB_SIZE))
    some = counts.dropna(subset="rank")
    held[np.searchsorted(topics, some["topic"]), some["rank"].astype(int)] = some["count"]
    squares = (held ** 2).sum(axis=1)

    def fits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for wires in batches:
            rows = []
            for topic, words in zip(wires["topic"], wires["present"]):
                if words is None or not len(words):
                    rows.append((None, None, None, False))
                    continue
                own, inside = np.searchsorted(topics, topic), held[:, words]
                shared, lengths = inside.sum(axis=1), squares.copy()
                shared[own] -= len(words)
                lengths[own] -= (2 * inside[own] - 1).sum()
                cosine = shared / np.sqrt(np.maximum(lengths, 1) * len(words))
                alike = cosine >= cosine.max() - 1e-9
                best = own if alike[own] else int(np.argmax(alike))
                rows.append((cosine[own], topics[best], cosine.max(), best != own))
            fit = pd.DataFrame(rows, columns=["own_similarity", "best_topic", "best_similarity", "misfit"], index=wires.index)
            yield pd.concat([wires[["wire_id", "topic"]], fit.astype({"best_topic": "Int32"})], axis=1)

    return present.mapInPandas(fits, "wire_id long, topic int, own_similarity double, best_topic int, "
                                     "best_similarity double, misfit boolean")
