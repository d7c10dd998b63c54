"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct word shingles. Two permutations yield
the whole signature: shingle codes pass through the first, and coordinate k
reads the second one circularly shifted by k. Documents that agree on all
coordinates of a band are candidates; every candidate link is confirmed on the
full shingle sets.

Groups of equal sets collapse to one representative first. A band bucket never
emits all its pairs: each member meets one leader per band, confirmed links
merge into components, and only members outside the largest component of their
bucket then meet the rest of it, unless their counts of shared shingles rule a
link out. Every pair that is skipped lies inside one component or can't be
linked, so no component is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.components import components
from sensorframe.llm.tables import settled
from sensorframe.llm.words import hashed_words, mix, shingles

COORDINATES = 180
MISS = 2e-6  # accepted chance that a pair right at the threshold shares no band
GROUPS = 16  # hash ranges in which shared shingles are counted
_BLOCK = 1 << 15
_RANGES = np.arange(GROUPS, dtype=np.uint64) << np.uint64(64 - GROUPS.bit_length() + 1)


def band_rows(similarity: float, coordinates: int = COORDINATES) -> int:
    """Most coordinates per band for which a pair at the threshold is missed with chance ``MISS``."""
    rows = [r for r in range(1, 20)
            if (coordinates // r) * math.log1p(-min(similarity, 1 - 1e-9) ** r) <= math.log(MISS)]
    return max(rows, default=1)


def _shifted(codes: np.ndarray, k: int, out: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Second permutation of 32-bit values, circularly shifted by ``k``."""
    np.add(codes, np.uint32(k), out=out)
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        np.right_shift(out, np.uint32(shift), out=side)
        np.bitwise_xor(out, side, out=out)
        np.multiply(out, np.uint32(factor), out=out)
    return out


def signatures(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """Circulant MinHash signatures of non-empty shingle sets, one row each."""
    result = np.empty((len(sets), coordinates), np.uint32)
    sizes = np.array([len(s) for s in sets], np.int64)
    first = 0
    while first < len(sets):
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), _BLOCK, "right")))
        # The first permutation: hashes are already bijective mixes, so their upper half serves.
        codes = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.r_[0, np.cumsum(sizes[first:last])[:-1]]
        out, side = np.empty_like(codes), np.empty_like(codes)
        for k in range(coordinates):
            result[first:last, k] = np.minimum.reduceat(_shifted(codes, k, out, side), starts)
        first = last
    return result


def _bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of the key."""
    bands = signature.shape[1] // rows
    parts = signature[:, :bands * rows].astype(np.uint64).reshape(len(signature), bands, rows)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys + parts[:, :, i])
    return keys.view(np.int64)


def _sketch(size: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc_id")
            for part in hashed_words(batch.column("text")):
                sets = [shingles(part.hashes[a:b], size) for a, b in zip(part.bounds[:-1], part.bounds[1:])]
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = _bands(signatures([sets[i] for i in full]), rows)
                offsets = np.zeros(len(sets) + 1, np.int32)
                offsets[1:][full] = keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [docs.slice(part.first, part.count), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                               for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(keys.ravel())),
                     pa.array([np.diff(np.searchsorted(s, _RANGES), append=len(s)) for s in sets],
                              pa.list_(pa.int32()))],
                    names=["doc_id", "n_shingles", "digest", "bands", "ranges"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, part.count),
                     pa.array([shingles(part.hashes[a:b], size).tobytes()
                               for a, b in zip(part.bounds[:-1], part.bounds[1:])], pa.binary())],
                    names=["id", "shingles"])
    return run


def _shingle_lists(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sets(size)(batches):
            lists = [np.frombuffer(v.as_buffer(), np.int64) for v in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lists, pa.list_(pa.int64()))],
                                             names=["id", "shingles"])
    return run


def _shareable(wanted: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Shingles of each document that any other of them has too, counted in ``GROUPS`` hash ranges.

    Two documents share at most the smaller count of each range. That rules out
    most pairs of copies that were each edited in places of their own.
    """
    group = F.shiftrightunsigned("shingle", 64 - GROUPS.bit_length() + 1)
    common = [F.coalesce(F.count_if(F.col("group") == g), F.lit(0)).cast("int") for g in range(GROUPS)]
    shingle_rows = (docs.join(wanted, "doc_id").select(F.col("doc_id").alias("id"), "text")
                    .mapInArrow(_shingle_lists(size), "id long, shingles array<long>"))
    alone = (shingle_rows.select("id", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("docs")).filter("docs = 1")
             .select("id", group.alias("group")).groupBy("id").agg(F.array(*common).alias("own")))
    none = F.array(*[F.lit(0)] * GROUPS)
    return settled(wanted.join(alone, wanted.doc_id == alone.id, "left")
                   .select("doc_id", F.coalesce("own", none).alias("own")))


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Candidate pairs (a, b) whose full shingle sets reach the threshold."""
    pairs = settled(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = settled(docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id")
                   .mapInArrow(_sets(size), "id long, shingles binary"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .mapInArrow(_confirm(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Component of near-duplicates of every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Two documents are linked if 100 * |shared shingles| >= ``percent`` * |all
    shingles|. Returns one row per document: doc_id, n_shingles, component_id
    (smallest doc_id reachable over links) and kept (the document has that id).
    A text with fewer words than a shingle is one shingle; a null, empty or
    blank text has none and is linked with nothing. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = band_rows(percent / 100)
    sketches = settled(docs.mapInArrow(
        _sketch(shingle_words, rows), "doc_id long, n_shingles long, digest binary, bands array<long>, ranges array<int>"))

    classes = sketches.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("rep"))
    members = settled(sketches.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
                      .select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep")))

    bands = (sketches.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.count("*").alias("size"),
                                       F.min_by("doc_id", F.xxhash64("band", "doc_id")).alias("leader"))
    bands = settled(bands.join(shared.filter("size > 1"), "band"))
    led = (bands.filter("doc_id <> leader")
           .select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct())
    links = settled(_confirmed(led, docs, percent, shingle_words))

    # Members outside the largest component of their bucket meet everyone outside their own.
    placed = (bands.join(components(links), bands.doc_id == F.col("node"), "left")
              .select("band", "doc_id", "n", F.coalesce("root", "doc_id").alias("part")))
    parts = placed.groupBy("band", "part").agg(F.count("*").alias("size"))
    main = (parts.groupBy("band").agg(F.max_by("part", F.struct("size", "part")).alias("main"),
                                      F.count("*").alias("parts")).filter("parts > 1"))
    mixed = placed.join(main, "band")
    own = _shareable(mixed.select("doc_id").distinct(), docs, shingle_words)
    mixed = settled(mixed.join(own.join(sketches.select("doc_id", "ranges", "bands"), "doc_id"), "doc_id").select(
        "band", "doc_id", "n", "part", "main", "bands", *[(F.col("ranges")[g] - F.col("own")[g]).alias(f"c{g}")
                                                 for g in range(GROUPS)]))
    rest = mixed.filter("part <> main").select("band", F.col("doc_id").alias("a"), F.col("n").alias("an"),
                                               F.col("part").alias("ap"), F.col("bands").alias("abands"),
                                               *[F.col(f"c{g}").alias(f"a{g}") for g in range(GROUPS)])
    others = mixed.withColumnRenamed("doc_id", "b")
    most = sum((F.least(f"a{g}", f"c{g}") for g in range(GROUPS)), F.lit(0))
    met = (rest.join(others, "band")
           .filter((F.col("ap") != F.col("part")) & ((F.col("part") == F.col("main")) | (F.col("a") > F.col("b")))
                   & (100 * F.least("an", "n") >= percent * F.greatest("an", "n"))
                   & ((100 + percent) * most >= percent * (F.col("an") + F.col("n")))
                   & (F.array_min(F.array_intersect("abands", "bands")) == F.col("band")))  # one band tells of a pair
           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    late = _confirmed(met.join(led, ["a", "b"], "left_anti"), docs, percent, shingle_words)

    roots = components(links.union(late))
    component = F.coalesce("root", "rep")
    return (members.join(roots, members.rep == roots.node, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))
