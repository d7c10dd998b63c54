"""Exact duplicate removal by sorting the texts themselves.

Texts are compared after each run of blanks (space and the controls 9 to 13)
became one space. Spark samples splitters and range-partitions the normalised
texts, each partition is sorted externally, and one pass compares every text
in full with the one before it. Splitters are taken from (start of the
text, hash, doc_id): they stay short however long texts are, and a text that
holds a large share of all rows spreads over many partitions. Runs
that touch the edge of a partition may go on in the next one; only these, two
per partition at most, are joined by their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.tables import settled

_RUNS = "doc_id long, keep_id long, group_size long, text_sha256 string, edge boolean"


def normalised(text: str = "text") -> F.Column:
    """Text with each run of blanks replaced by one space; null becomes empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def _run_rows(runs: list[tuple[np.ndarray, str, bool]]) -> pa.RecordBatch:
    """One row per document of finished runs (doc_ids, digest, at an edge)."""
    sizes = np.array([len(docs) for docs, _, _ in runs])
    heads = np.array([docs[0] for docs, _, _ in runs])
    of = np.repeat(np.arange(len(runs)), sizes)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([docs for docs, _, _ in runs])), pa.array(heads[of]),
         pa.array(sizes[of]), pa.array([digest for _, digest, _ in runs]).take(pa.array(of)),
         pa.array(np.array([edge for _, _, edge in runs])[of])],
        names=["doc_id", "keep_id", "group_size", "text_sha256", "edge"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal texts in rows sorted by (text, doc_id)."""
    ids: list[np.ndarray] = []  # of the run that is still open
    text, first = None, True
    for batch in batches:
        texts = batch.column("body").cast(pa.large_binary())
        docs = batch.column("doc_id").to_numpy()
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:].tolist()
        raw = memoryview(texts.buffers()[2] or b"").cast("B")
        start, done = 0, []
        for i in range(len(docs)):
            body = raw[offsets[i]:offsets[i + 1]]
            if text is not None and body == text:
                continue
            ids.append(docs[start:i].copy())
            if text is not None:
                done.append((np.concatenate(ids), hashlib.sha256(text).hexdigest(), first))
                first = False
            ids, text, start = [], bytes(body), i
        ids.append(docs[start:].copy())
        if done:
            yield _run_rows(done)
    if text is not None:
        yield _run_rows([(np.concatenate(ids), hashlib.sha256(text).hexdigest(), True)])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Name the row that stays for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, keep_id (smallest doc_id with an equal
    text), group_size, kept, text_sha256 of the normalised text. Null texts
    count as empty and equal each other. An empty table gives no rows. Rows
    that repeat a doc_id are returned as often as they came.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("body"))
    key = [F.substring("body", 1, 32), F.xxhash64("body")]
    runs = settled(
        rows.repartitionByRange(*key, "doc_id").sortWithinPartitions(*key, "body", "doc_id")
        .mapInArrow(_neighbours, _RUNS))
    # A run at an edge has one summary per partition, however many rows it holds.
    edges = (runs.filter("edge").groupBy("text_sha256", "keep_id").agg(F.first("group_size").alias("n"))
             .groupBy("text_sha256").agg(F.min("keep_id").alias("first_id"), F.sum("n").alias("total")))
    joined = runs.join(F.broadcast(edges), "text_sha256", "left")
    keep = F.coalesce("first_id", "keep_id")
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("total", "group_size").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), "text_sha256")
