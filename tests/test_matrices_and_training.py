"""Tiled products, sessions with their frames, and mini-batch training, against NumPy and plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorframe.operators import minibatch, sessions, tiles
from sensorframe.plans import shake, topics
from sensorframe.sources.tables import SCHEMAS, read_table


def cells(spark, m):
    rows = [(int(i), int(j), float(m[i, j])) for i, j in zip(*np.indices(m.shape).reshape(2, -1))]
    return spark.createDataFrame(rows or [], "i long, j long, v double").repartition(4)


@pytest.mark.parametrize("rows, inner, columns, side", [(1, 1, 1, 4), (9, 13, 6, 4), (8, 4, 12, 4), (5, 30, 3, 64)])
def test_tiled_product_equals_numpy(spark, monkeypatch, rows, inner, columns, side):
    monkeypatch.setattr(tiles, "TILES_HELD", 2)
    rng = np.random.default_rng(rows)
    a, b = rng.integers(-3, 4, (rows, inner)).astype(float), rng.integers(-3, 4, (inner, columns)).astype(float)
    a[:4], b[4:8] = 0, 0  # empty tiles
    got = np.zeros((rows, columns))
    for r in tiles.multiply_tiles(tiles.to_tiles(cells(spark, a), side), tiles.to_tiles(cells(spark, b), side), side).collect():
        got[r.i, r.j] = r.v
    assert (got == a @ b).all()


def test_word_topic_counts(spark, sf001):
    want = Counter((w, r.topic) for r in read_table(spark, sf001, "newswires").collect() for w in r.tokens or [] if w >= 3)
    assert {(r.word, r.topic): r.n for r in topics.word_topic_counts(spark, sf001).collect()} == want


def session_starts(numbers):
    out = {}
    for n in sorted(set(numbers)):
        out[n] = out.get(n - 1, n)
    return out


def test_sessions_over_block_borders(spark, monkeypatch):
    monkeypatch.setattr(sessions, "BLOCK", 5)
    rng = random.Random(3)
    rows = [("long", n) for n in range(-7, 40)] + [("gaps", n) for n in range(0, 60) if n % 11] + [("single", 5)] * 2
    rows += [("random", n) for n in rng.sample(range(200), 150)] + [("blocks", n) for n in (3, 4, 10, 14, 15, 19, 20, 21)]
    want = {}
    for device in {d for d, _ in rows}:
        want |= {(device, n): s for n, s in session_starts([n for d, n in rows if d == device]).items()}
    df = spark.createDataFrame([*rows, ("none", None)], "device string, number long")
    got = sessions.sessions(df, "device", "number").collect()
    assert len(got) == len(rows) + 1
    assert {(r.device, r.number): r.session for r in got} == want | {("none", None): None}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_frames_equal_numpy(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = shake.current_docs(spark, base).toPandas()
    starts = {s: session_starts(g.seq) for s, g in docs.groupby("sensor_id")}
    series = defaultdict(list)
    for r in docs.dropna(subset=["class", "x", "y", "z"]).sort_values(["seq", "doc_id"]).itertuples():
        series[r.sensor_id, starts[r.sensor_id][r.seq], int(docs["class"][r.Index])].append((r.x, r.y, r.z))
    want = {}
    for key, samples in series.items():
        for frame in range(0, len(samples), 32):
            spectrum = np.fft.fft(np.array(samples[frame:frame + 32]), axis=0)
            for k, (x, y, z) in enumerate(spectrum):
                want[(*key, frame // 32, k)] = (len(spectrum), x.real, -x.imag, y.real, -y.imag, z.real, -z.imag)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in shake.shake_spectral_frames(spark, base).collect()}
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], list(want.values()), atol=1e-6)


def test_network_gradient():
    rng, layers = np.random.default_rng(1), [4, 5, 3]
    weights, x, y = minibatch.initial_weights(layers, 2), rng.normal(size=(9, 4)), rng.integers(0, 3, 9)

    def loss(w):
        return -np.log(minibatch.class_chances(w, layers, x)[-1][np.arange(9), y]).mean()

    moved = weights.copy()
    assert minibatch.descend(moved, layers, x, y, 1.0) == pytest.approx(loss(weights))
    steps = np.eye(len(weights)) * 1e-6
    numeric = [(loss(weights + s) - loss(weights - s)) / 2e-6 for s in steps]
    assert np.allclose(weights - moved, numeric, atol=1e-6)


def test_training_goes_on_where_it_stopped(spark, tmp_path):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 4))
    rows = [(v.tolist(), int(v[0] * v[1] > 0)) for v in x]
    spark.createDataFrame(rows, "features array<double>, label int").repartition(4).write.parquet(f"{tmp_path}/rows")
    data = spark.read.parquet(f"{tmp_path}/rows")
    whole = minibatch.train(data, [4, 16, 2], f"{tmp_path}/whole", 12, 8, 0.3).collect()
    minibatch.train(data, [4, 16, 2], f"{tmp_path}/parts", 5, 8, 0.3)
    parts = minibatch.train(data, [4, 16, 2], f"{tmp_path}/parts", 12, 8, 0.3).collect()
    assert len(whole) == len(parts) and np.allclose(sorted(map(tuple, whole)), sorted(map(tuple, parts)))
    assert sum(r.n_rows for r in whole if r["pass"] == 1) == 600 and max(r.n_rows for r in whole) == 8
    weights = minibatch.last_weights(spark, f"{tmp_path}/parts")[1]
    found = minibatch.class_chances(weights, [4, 16, 2], x)[-1].argmax(axis=1)
    assert (found == [r[1] for r in rows]).mean() > 0.9


def test_topic_network_trains_on_all_cores(spark, sf0001, monkeypatch):
    from sensorframe.plans import topics

    parts = []

    class Network(topics.MultilayerPerceptronClassifier):
        def fit(self, rows):
            parts.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    monkeypatch.setattr(topics, "MultilayerPerceptronClassifier", Network)
    assert topics.topic_classifier(spark, sf0001, hidden=4, max_iter=1).count()
    assert parts == [spark.sparkContext.defaultParallelism]


def test_large_forests_grow_in_parts_on_all_cores(spark, sf0001, monkeypatch):
    from sensorframe.plans import cardio

    fits = []

    class Forest(cardio.RandomForestClassifier):
        def fit(self, rows):
            fits.append((self.getMaxDepth(), self.getNumTrees(), self.getSeed(), rows.rdd.getNumPartitions()))
            return self._set(numTrees=2).__class__.__base__.fit(self, rows)

    monkeypatch.setattr(cardio, "RandomForestClassifier", Forest)
    for other in ("_svm", "_mlp"):
        monkeypatch.setattr(cardio, other, Forest(numTrees=2, maxDepth=1).fit)
    monkeypatch.setattr(cardio, "ROWS_PER_TASK", read_table(spark, sf0001, "cardio_records").count() // 2, raising=False)
    assert cardio.cardio_model_comparison(spark, sf0001).count() == 8
    deep = [trees for depth, trees, _, _ in fits if depth == 10]
    assert sum(deep) == 2000 and max(deep) <= 200
    assert len({seed for depth, _, seed, _ in fits if depth == 10}) == len(deep) // 2
    assert min(tasks for *_, tasks in fits) > 1
