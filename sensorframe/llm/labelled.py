"""Bounded samples of labelled texts and hashed features for text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Features = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def distinct(features: np.ndarray, owners: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each of ``count`` texts, and the texts' bounds in them."""
    keys = np.unique((owners.astype(np.uint64) << np.uint64(32)) | features.astype(np.uint64))
    bounds = np.searchsorted(keys, np.arange(count + 1, dtype=np.uint64) << np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), bounds


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, dtype=np.float64, out=total[1:])
    return np.diff(total[bounds])


def sample(docs: DataFrame, labels: DataFrame, wanted: Column, most: int, label: str,
           features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, bounds and labels of at most ``most`` labelled texts.

    Texts are taken in the order of a hash of their id, so that the sample does
    not depend on how tables are stored. Rows without a label are left out.
    """
    picked = (labels.filter(wanted & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in features(batch.column("text")):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(lists)), lists],
                                                 names=["label", "features"])

    # The sample has a fixed size, so it can be sent to every task.
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select(F.col("label").cast("int").alias("label"), "text")
            .mapInArrow(run, "label int, features array<int>").toArrow())
    lists = rows.column("features").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    return (lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes))),
            rows.column("label").to_numpy())


def scored(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], features: Features) -> DataFrame:
    """Apply ``score`` to the features of every text; returns doc_id and score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in features(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(bounds) - 1), pa.array(score(values, bounds))],
                    names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
