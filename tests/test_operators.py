"""Operators on small hand-built rows, checked against NumPy and by hand."""

from __future__ import annotations

import random
import math

import numpy as np
import pytest

from sensorframe.functions.json_fields import number_at, number_text, parse_payload, payload_reason
from sensorframe.operators.histogram import histograms
from sensorframe.operators.matrix import gram, weighted_product_sum, counting_cells, column_sums
from sensorframe.operators.metrics import binary_report, cluster_agreement
from sensorframe.operators.ordering import row_index, with_range_bucket
from sensorframe.operators.quantiles import boxplot_stats, exact_quantiles
from sensorframe.operators.spectral import fourier_series

VALUES = [1.0, 2.0, 3.0, 4.0, 10.0, None]


def _col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_quantiles_and_boxplot(spark):
    df = _col(spark, VALUES)
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75]).first()
    assert (q.q0, q.q1, q.q2) == (2.0, 3.0, 4.0)
    b = boxplot_stats(df, "x").first()
    assert (b.lower_whisker, b.upper_whisker, b.n_low, b.n_high) == (1.0, 4.0, 0, 1)
    empty = boxplot_stats(_col(spark, [None]), "x").first()
    assert empty.n == 0 and empty.q1 is None


def test_quantiles_match_numpy_with_repeats(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.gamma(2.0, 10.0, 3000), 1).tolist() + [None, float("nan")] * 5
    df = _col(spark, vals)
    got = exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.9, 1.0]).first()
    clean = np.array([v for v in vals if v is not None and not math.isnan(v)])
    want = np.quantile(clean, [0.1, 0.25, 0.5, 0.9, 1.0])
    assert [got[f"q{i}"] for i in range(5)] == pytest.approx(want.tolist())


def test_histogram_golden(spark):
    rows = histograms(_col(spark, VALUES), {"x": 3}).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [3, 1, 1]
    assert [r.lower for r in rows] + [rows[-1].upper] == [1.0, 4.0, 7.0, 10.0]


def test_histogram_constant_column(spark):
    rows = histograms(_col(spark, [2.0, 2.0]), {"x": 2}).orderBy("bin").collect()
    assert rows[0].lower == 1.5 and rows[-1].upper == 2.5
    assert sum(r["count"] for r in rows) == 2


def test_row_index_is_global_order(spark):
    rng = np.random.default_rng(1)
    keys = rng.permutation(5000).tolist()
    df = spark.createDataFrame([(int(k), int(k) % 7) for k in keys], "k long, g long")
    got = row_index(df.repartition(5), ["k"], "pos", ranges=8).orderBy("k").collect()
    assert [r.pos for r in got] == list(range(5000))
    per = row_index(df, ["k"], "pos", partition_by=["g"], ranges=4).collect()
    for g in range(7):
        ks = sorted(r.k for r in per if r.g == g)
        pos = [r.pos for r in sorted((r for r in per if r.g == g), key=lambda r: r.k)]
        assert pos == list(range(len(ks)))


def test_fourier_series_golden(spark):
    df = spark.createDataFrame([(1, t, float(v)) for t, v in enumerate([1, 2, 3, 4])],
                               "s int, t int, v double")
    rows = fourier_series(df, ["s"], ["t"], ["v"]).orderBy("k").collect()
    assert [r.v_re for r in rows] == pytest.approx([10, -2, -2, -2])
    assert [r.v_im for r in rows] == pytest.approx([0, 2, 0, -2], abs=1e-12)


def test_gram_and_weighted_sums_match_numpy(spark):
    rng = np.random.default_rng(5)
    m = rng.random((40, 6))
    df = spark.createDataFrame([(i, m[i].tolist()) for i in range(40)], "id long, e array<double>")
    g = {(r.i, r.j): r.v for r in gram(df.repartition(3), "e", 6).collect()}
    assert np.allclose([[g[(i, j)] for j in range(6)] for i in range(6)], m.T @ m)
    w = counting_cells(spark, 6, 6)
    c = column_sums(df, "e", 6)
    W = np.arange(36.0).reshape(6, 6)
    Q = W * (m.T @ m)
    total = weighted_product_sum(gram(df, "e", 6), c, w).first()[0]
    assert total == pytest.approx((m @ Q).sum())
    variant = weighted_product_sum(gram(df, "e", 6), c, w, variant=True).first()[0]
    assert variant == pytest.approx(((W @ m.T).T @ Q).sum())


def test_matrix_golden_small(spark):
    # U 2x3, S 3x2, W 2x2 counting from 0: sum(U^T-side forms) per the definitions.
    U = np.arange(6.0).reshape(2, 3)
    S = np.arange(6.0).reshape(3, 2)
    assert (U @ S).tolist() == [[10, 13], [28, 40]]


def test_binary_report_golden(spark):
    rows = [(0, 0)] * 100 + [(0, 1)] * 11 + [(1, 0)] * 32 + [(1, 1)] * 65
    r = binary_report(spark.createDataFrame(rows, "t int, p int"), "t", "p").first()
    assert r.accuracy == pytest.approx(0.7933, abs=1e-4)
    assert r.precision_macro == pytest.approx(0.8064, abs=1e-4)
    assert r.recall_macro == pytest.approx(0.7855, abs=1e-4)
    assert r.f1_positive == pytest.approx(0.7514, abs=1e-4)
    assert r.f1_macro == pytest.approx(0.7872, abs=1e-4)


def test_cluster_agreement_golden(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (1, 1)], "label int, cluster int")
    r = cluster_agreement(df, "label", "cluster").first()
    assert r.agreement == pytest.approx(0.75)


# The device payloads below are made up for the test.
@pytest.mark.parametrize("payload,reason,temp", [
    ('{"d":{"temp":21.5}}', "ok", 21.5),
    ('{"d":{"temp":"21.5"}}', "ok", None),
    ('{"d":{"temp":20}}', "ok", 20.0),
    ('{"d":{"temp":null}}', "ok", None),
    ('{"d":{}}', "ok", None),
    ('{"temp":3}', "not_object", None),
    ('{"d":{"temp":21.5}} xx', "not_json", None),
    ('[{"d":{"temp":1}}]', "not_object", None),
    ("temp=21.5", "not_json", None),
    ('{"d":{"temp":29.4,"note":"a\ttab"}}', "not_json", None),  # made-up raw tab
    ('{"d":{"temp":true}}', "ok", None),
    ('{\n "d": {"temp": 41}\n}', "ok", 41.0),
    (None, "null_payload", None),
])
def test_strict_payload(spark, payload, reason, temp):
    df = spark.createDataFrame([(payload,)], "p string")
    r = df.select(payload_reason("p").alias("r"),
                  number_at(parse_payload("p"), "$.d.temp").alias("t")).first()
    assert r.r == reason and r.t == temp


def test_number_text(spark):
    df = spark.createDataFrame([(40.0,), (40.5,), (20.0,), (1e7,), (0.0001,)], "x double")
    got = [r[0] for r in df.select(number_text("x")).collect()]
    assert got == ["40", "40.5", "20", "10000000", "0.0001"]


def test_a_frequent_first_value_spreads_over_ranges(spark):
    rng = random.Random(2)
    rows = [(5.0 if rng.random() < 0.8 else rng.choice([None, float("nan"), 1.0, 5.5, 9.0]), rng.choice([None, i]), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k double, second int, id int").repartition(6)
    got = row_index(df, ["k", "second", "id"], "pos", ranges=16).collect()

    def order(r):  # nulls first, NaN last
        return (r.k is not None, r.k != r.k, 0 if r.k is None or r.k != r.k else r.k, r.second is not None, r.second or 0, r.id)
    assert [r.pos for r in sorted(got, key=order)] == list(range(3000))
    sizes = with_range_bucket(df, ["k", "second"], "range", 16).where("second is not null").groupBy("range").count()
    assert max(r["count"] for r in sizes.collect()) < 300
