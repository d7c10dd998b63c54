"""Whitening of embeddings by exact integer covariances.

Entries become whole numbers. A task cuts each dimension, less its smallest
value in a block of rows, into bit planes: word k of a plane holds that bit for
rows 64k to 64k + 63. The sum of products of two dimensions is then the number
of common ones of each pair of planes, weighted by the planes' places. Sums of
tasks are added by Spark in limbs of 32 bits, so no figure is ever rounded
before the covariance is centred. Only the covariance itself, one number per pair
of dimensions, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.tables import settled

SCALE = 1024     # steps per unit of an entry
SHIFT = 100_000  # added to every whole number
BLOCK = 4096     # rows whose planes are compared at once
LIMB = 32        # bits of a partial sum per exchanged row


class Whitening(NamedTuple):
    """Count, sums and leading eigenvectors of whole-number vectors."""

    rows: int
    sums: np.ndarray         # exact, as Python integers
    components: np.ndarray   # one unit eigenvector per row
    variances: np.ndarray    # eigenvalue of each component
    explained: np.ndarray    # share of each component in the total variance
    identity_error: float


def _vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and whole-number rows of the usable vectors, for each length that occurs."""
    lists = column.cast(pa.large_list(pa.float64()))
    offsets = np.frombuffer(lists.buffers()[1], np.int64)[lists.offset:lists.offset + len(lists) + 1]
    values = lists.values.to_numpy(zero_copy_only=False)  # null entries become NaN
    lengths = np.diff(offsets)
    good = np.asarray(lists.is_valid()) & (lengths > 0)
    for size in np.unique(lengths[good]):
        at = np.flatnonzero(good & (lengths == size))
        rows = values[offsets[at][:, None] + np.arange(size)]
        finite = np.isfinite(rows).all(axis=1)
        top = float(2 ** 62)
        whole = np.clip(np.floor(SCALE * rows[finite]), -top, top).astype(np.int64) + SHIFT
        yield at[finite], whole


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of ``x``, as Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    y = x.astype(np.uint64) - low.astype(np.uint64)  # exact modulo 2^64, and never negative
    padded = np.zeros((-(-rows // 64) * 64, dims), np.uint64)
    padded[:rows] = y
    top = max(int(y.max()).bit_length(), 1)
    dim, bit = np.divmod(np.arange(dims * top), top)
    bits = ((padded[:, dim] >> bit.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    planes = np.ascontiguousarray(np.packbits(bits, axis=0).T).view(np.uint64)
    weight = np.array([1 << int(b) for b in bit], np.int64 if top <= 24 else object)
    total = np.zeros((dims, dims), object)
    for d in range(dims):
        first = d * top
        for b in range(top):
            common = np.bitwise_count(planes[first:] & planes[first + b]).sum(axis=1, dtype=np.int64)
            total[d, d:] += np.add.reduceat(common * weight[first:], np.arange(0, len(common), top)) * (1 << b)
    total = np.triu(total) + np.triu(total, 1).T
    halves = [part.sum(axis=0).astype(object) for part in (y >> np.uint64(32), y & np.uint64(2 ** 32 - 1))]
    low, sums = low.astype(object), (halves[0] << 32) + halves[1]
    return total + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _limbs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Place, limb and signed content of whole numbers; empty limbs are left out."""
    for place, value in enumerate(values):
        rest, sign, limb = abs(int(value)), -1 if value < 0 else 1, 0
        while rest:
            if part := rest & ((1 << LIMB) - 1):
                yield place, limb, sign * part
            rest, limb = rest >> LIMB, limb + 1


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of one task per vector length: the count, the sums and the products of dimensions."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, whole in _vectors(batch.column(0)):
            size = whole.shape[1]
            for first in range(0, len(whole), BLOCK):
                part = whole[first:first + BLOCK]
                ones = np.ones((len(part), 1), np.int64)  # its products are the sums and the count
                found = products(np.hstack((ones, part)))[np.triu_indices(size + 1)]
                totals[size] = totals.get(size, 0) + found
    for size, total in totals.items():
        place, limb, part = zip(*_limbs(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array([size] * len(place), pa.int32()), pa.array(place, pa.int64()), pa.array(limb, pa.int32()),
             pa.array(part, pa.int64())], names=["size", "place", "limb", "part"])


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn a whitening from the only column of ``vectors``; None if no vector is usable.

    Where vectors differ in length, the length that most of them have is used,
    the longest of equally frequent ones.
    """
    parts = settled(vectors.mapInArrow(_scatter, "size int, place long, limb int, part long")
                    .groupBy("size", "place", "limb").agg(F.sum("part").alias("part")))
    sizes: dict[int, int] = {}
    for r in parts.filter("place = 0").collect():
        sizes[r["size"]] = sizes.get(r["size"], 0) + (r.part << LIMB * r.limb)
    if not sizes:
        return None
    size = max(sizes, key=lambda s: (sizes[s], s))
    flat = np.zeros((size + 1) * (size + 2) // 2, object)
    for r in parts.filter(F.col("size") == size).toLocalIterator():
        flat[r.place] += r.part << LIMB * r.limb
    both = np.zeros((size + 1, size + 1), object)
    both[np.triu_indices(size + 1)] = flat
    rows, sums = both[0, 0], both[0, 1:]
    centred = rows * both[1:, 1:] - np.outer(sums, sums)  # exact: rows^2 times the covariance
    covariance = np.array([[int(v) / (rows * rows) for v in row] for row in centred])
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    values, vectors_ = np.linalg.eigh(covariance)
    best = np.argsort(values)[::-1][:components]
    # A direction in which all vectors agree has no variance to scale to one.
    best = best[values[best] > values.max(initial=0) * size * np.finfo(float).eps]
    axes, values = vectors_[:, best].T, values[best]
    scaled = axes / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(best))).max(initial=0)
    return Whitening(rows, sums, axes, values, values / np.trace(covariance) if len(best) else values, float(error))


def _deviations(whole: np.ndarray, rows: int, sums: np.ndarray) -> pa.Array:
    """Exact sum over dimensions of (rows * x - sum)^2; null beyond 38 digits."""
    far = max(abs(int(v) * rows - int(s)) for v, s in zip(
        np.concatenate((whole.min(axis=0), whole.max(axis=0))), np.concatenate((sums, sums)))) if len(whole) else 0
    if far * far * whole.shape[1] < 1 << 63:
        away = whole * rows - np.array([int(s) % 2 ** 64 for s in sums], np.uint64).view(np.int64)  # modulo 2^64
        return pa.array((away * away).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((whole.astype(object) * rows - sums) ** 2).sum(axis=1)
    return pa.array([Decimal(v) if v < 10 ** 38 else None for v in exact], pa.decimal128(38, 0))


def _project(model: Whitening):
    scaled = model.components / np.sqrt(model.variances)[:, None]
    mean = np.array([int(s) // model.rows for s in model.sums], np.int64)
    rest = np.array([int(s) % model.rows / model.rows for s in model.sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, whole in _vectors(batch.column(1)):
                if whole.shape[1] != len(model.sums) or not len(at):
                    continue
                white = ((whole - mean) - rest) @ scaled.T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), _deviations(whole, model.rows, model.sums),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * white.shape[1]),
                                              pa.array(white.ravel()))],
                    names=["vec_id", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project every vector on the leading components, scaled to unit variance.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Entries c become the whole numbers floor(1024 c) +
    100000; beyond +-2^62 they are cut to it. Vectors that are null, empty, hold
    null, NaN or infinite entries, or differ in length from most others are left
    out. Repeated rows count and come back as often as they occur, also under a
    null id. Returns one row per vector and component: vec_id, component (from 1,
    by falling variance), n (vectors used), deviation (decimal, the squared
    distance from the mean times n^2, null beyond 38 digits), whitened, explained
    (the component's share of all variance) and identity_error (largest deviation
    of the whitened covariance from the identity). Components without variance
    are left out, so equal vectors, like an empty table, give no rows.
    """
    model = fit(vectors.select("embedding"), components)
    out = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    key = vectors.select("vec_id").schema
    if model is None or not len(model.variances):
        return vectors.select("vec_id", *(F.lit(None).cast(t.split(" ", 1)[1]).alias(t.split(" ", 1)[0])
                                          for t in out.split(", "))).limit(0)
    kind = key["vec_id"].dataType.simpleString()
    white = vectors.select("vec_id", "embedding").mapInArrow(
        _project(model), f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*map(F.lit, model.explained.tolist()))
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
