"""Whitening against Python integers and NumPy's covariance."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from sensorframe.llm.whitening import products, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 0) for i, v in enumerate(vectors)], SCHEMA).repartition(5)


@pytest.mark.parametrize("top", [1, 40, 10 ** 6, 2 ** 45, 2 ** 62])
def test_products_are_exact(top):
    rng = random.Random(top)
    x = [[rng.randrange(-top, top + 1) for _ in range(5)] for _ in range(131)]
    want = [[sum(r[i] * r[j] for r in x) for j in range(5)] for i in range(5)]
    assert products(np.array(x, np.int64)).tolist() == want


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 0.1).astype(np.float32)
    good[600:] = good[0]  # repeated rows
    vectors = [*good.tolist(), None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [0.5] * 3]
    rows = whiten(table(spark, vectors)).collect()
    x = np.floor(1024 * good.astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(rows) == n * 8
    got = np.zeros((n, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance)) and r.identity_error < 1e-9
    for k in range(8):
        want = (x - x.mean(axis=0)) @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        assert np.allclose(got[:, k], want, atol=1e-6) or np.allclose(got[:, k], -want, atol=1e-6)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(8), atol=1e-9)


def test_huge_entries_stay_exact(spark):
    vectors = [[1e30, 0.0], [-1e30, 1.0], [3e15, 2.0]]
    rows = {r.vec_id: r for r in whiten(table(spark, vectors)).filter("component = 1").collect()}
    x = [[min(max(math.floor(1024 * float(np.float32(c))), -2 ** 62), 2 ** 62) + 100_000 for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*x)]
    want = [sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    assert [rows[i].deviation for i in range(3)] == [w if w < 10 ** 38 else None for w in want]


def test_vectors_without_variance_give_no_rows(spark):
    for vectors in ([], [None, []], [[0.25, 0.5]] * 4):
        assert whiten(table(spark, vectors)).collect() == []
