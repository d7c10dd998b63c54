"""Jobs over the standard tables, checked against brute-force pandas/NumPy
versions of their definitions. Runs on sf0.01 and on the small table set
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import hashlib
import json
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from sensorframe.plans import cardio, devices, matrices, shake, sonar, topics, vibration

DIRS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def base(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def table(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def hash_test(key, fraction=0.2, seed=42):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) < fraction * 2 ** 32


def clean_health_pd(df):
    df = df.copy()
    bad = ((df.weight < 38) | (df.ap_hi < 50) | (df.ap_hi > 300) | (df.ap_lo < 50) | (df.ap_lo > 130))
    df = df[~bad.fillna(False).astype(bool)].copy()
    df["age_year"] = np.floor(df.age / 365).astype(int)
    return df


def strict_temp(p):
    if p is None:
        return None
    try:
        v = json.loads(p, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None
    if not isinstance(v, dict) or not isinstance(v.get("d"), dict):
        return None
    t = v["d"].get("temp")
    if isinstance(t, bool) or not isinstance(t, (int, float)):
        return None
    return float(t)


def test_describe_matches_pandas(spark, base):
    got = {r.column: r for r in cardio.cardio_describe(spark, base).collect()}
    df = clean_health_pd(table(base, "cardio_records"))
    for c in ["age_year", "height", "weight", "ap_hi"]:
        s = df[c].dropna().astype(float)
        assert got[c]["count"] == len(s)
        assert got[c]["mean"] == pytest.approx(s.mean())
        assert got[c]["q25"] == pytest.approx(s.quantile(0.25))
        assert got[c]["q75"] == pytest.approx(s.quantile(0.75))
        assert got[c]["std"] == pytest.approx(s.std())


def test_adjusted_moments_match_pandas(spark, base):
    got = {r.column: r for r in cardio.cardio_moments_adjusted(spark, base).collect()}
    df = clean_health_pd(table(base, "cardio_records"))
    for c in ["weight", "ap_hi", "cholesterol"]:
        s = df[c].dropna().astype(float)
        assert got[c].skewness == pytest.approx(s.skew(), rel=1e-6)
        assert got[c].kurtosis == pytest.approx(s.kurt(), rel=1e-6)


def test_correlation_matrix_symmetric_and_pairwise(spark, base):
    rows = cardio.cardio_correlation_matrix(spark, base).collect()
    r = {(x.a, x.b): x for x in rows}
    assert len(rows) == 144
    df = clean_health_pd(table(base, "cardio_records"))
    pair = df[["weight", "ap_hi"]].dropna()
    assert r[("weight", "ap_hi")].n_pairs == len(pair)
    assert r[("weight", "ap_hi")].r == pytest.approx(pair.weight.corr(pair.ap_hi))
    assert r[("ap_hi", "weight")].r == pytest.approx(r[("weight", "ap_hi")].r)
    want = df[sorted({a for a, _ in r})].astype(float).corr()
    assert all(x.r == pytest.approx(want.loc[x.a, x.b], abs=1e-9) for x in rows)


def test_quality_audit_repeats(spark, base):
    got = {r.column: r for r in cardio.cardio_quality_audit(spark, base).collect()}
    df = table(base, "cardio_records").drop(columns=["id"])
    assert got["*"].n_invalid == int(df.astype(str).duplicated().sum())
    assert got["weight"].n_missing == int(df.weight.isna().sum())
    assert {c: got[c].n_distinct for c in df} == df.nunique().to_dict()


def test_split_and_scale(spark, base):
    split = {r.id: r.split for r in cardio.cardio_train_test_split(spark, base).collect()}
    assert all((s == "test") == hash_test(i) for i, s in split.items())
    scaled = cardio.cardio_minmax_scale(spark, base).toPandas()
    train = scaled[scaled.split == "train"]
    for c in ["age_year", "weight", "ap_hi"]:
        v = train[c].dropna()
        assert v.min() >= -1e-12 and v.max() <= 1 + 1e-12


def test_impute_fills_everything(spark, base):
    df = cardio.cardio_impute(spark, base).toPandas()
    assert not df[["height", "weight", "ap_hi", "ap_lo", "gender", "cholesterol"]].isna().any().any()


def test_temperature_extract_matches_python(spark, base):
    got = {(r.msg_id, r.received_at.replace(tzinfo=None)): r.temp for r in
           devices.thermostat_temperature_extract(spark, base).collect()}
    ev = table(base, "device_events")
    ev = ev[ev.device_type == "thermostat"]
    assert len(got) <= len(ev)
    for row in ev.itertuples():
        key = (row.msg_id, row.received_at.to_pydatetime().replace(tzinfo=None))
        assert got[key] == strict_temp(row.payload) or (got[key] is None and strict_temp(row.payload) is None)


def test_alert_counts_match_pandas(spark, base):
    got = {(r.device_id, r.day): (r.n_safe, r.n_critical) for r in
           devices.thermostat_alert_counts(spark, base).collect()}
    ev = table(base, "device_events").sort_values("received_at").drop_duplicates("msg_id")
    ev["temp"] = [strict_temp(p) for p in ev.payload]
    ev = ev[ev.temp.notna()]
    ev["day"] = ev.received_at.dt.tz_convert("UTC").dt.date
    want = ev.groupby(["device_id", "day"]).temp.agg(
        lambda s: (int((s <= 40).sum()), int((s > 40).sum())))
    assert got == want.to_dict()


def test_latest_revision_and_balance(spark, base):
    docs = table(base, "shake_docs")
    docs["n"] = docs.rev.str.split("-").str[0].astype(int)
    latest = docs.sort_values(["n", "rev"]).groupby("doc_id").tail(1)
    got = {r["class"]: r.n_rows for r in shake.shake_class_balance(spark, base).collect()}
    want = Counter(None if pd.isna(c) else int(c) for c in latest["class"])
    assert got == dict(want)


def test_spectral_features_direct_dft(spark, base):
    rows = shake.shake_spectral_features(spark, base).where("class = 0").orderBy("k").collect()
    docs = table(base, "shake_docs")
    docs["n"] = docs.rev.str.split("-").str[0].astype(int)
    d = docs.sort_values(["n", "rev"]).groupby("doc_id").tail(1)
    d = d[d["class"].notna() & d.x.notna() & d.y.notna() & d.z.notna()]
    d = d[(d["class"] == 0)].sort_values(["seq", "doc_id"])
    x = d.x.to_numpy()
    n = len(x)
    assert len(rows) == n
    t = np.arange(n)
    for k in (0, 1, n // 3):
        assert rows[k].xa == pytest.approx(np.sum(x * np.cos(2 * np.pi * t * k / n)), abs=1e-6 * np.abs(x).sum())
        assert rows[k].xb == pytest.approx(np.sum(x * np.sin(2 * np.pi * t * k / n)), abs=1e-6 * np.abs(x).sum())


def _sonar_matrix(base):
    s = table(base, "sonar_returns").sort_values("sample_id")
    ok = [e is not None and len(e) == 60 and all(v is not None and not (isinstance(v, float) and math.isnan(v) and False) for v in e)
          for e in s.energies]
    rows = [np.array(e, dtype=float) for e, k in zip(s.energies, ok) if k and not any(v is None for v in e)]
    return np.vstack(rows) if rows else np.zeros((0, 60))


def test_matrix_jobs_match_numpy(spark, base):
    E = _sonar_matrix(base)
    total = matrices.matrix_sum(spark, base).first()
    assert total.n_cells == E.size and total.total == pytest.approx(E.sum())
    g = {(r.i, r.j): r.v for r in matrices.sonar_gram_matrix(spark, base).collect()}
    assert np.allclose([[g[(i, j)] for j in range(60)] for i in range(60)], E.T @ E)
    W = np.arange(3600.0).reshape(60, 60)
    Q = W * (E.T @ E)
    assert matrices.matrix_weighted_product_sum(spark, base).first()[0] == pytest.approx((E @ Q).sum())
    v = matrices.matrix_weighted_product_sum_variant(spark, base).first()[0]
    assert v == pytest.approx(((W @ E.T).T @ Q).sum())
    cells = {(r.i, r.j): r.v for r in matrices.matrix_transpose(spark, base).collect()}
    assert all(cells[(j, i)] == E[i, j] for i in range(E.shape[0]) for j in range(60))


def test_random_matrix_is_repeatable(spark, base):
    a = sorted(map(tuple, matrices.matrix_random(spark, base).collect()))
    b = sorted(map(tuple, matrices.matrix_random(spark, base).collect()))
    assert a == b and all(0 <= r[2] < 1 for r in a)


def test_sonar_label_encode(spark, base):
    rows = sonar.sonar_label_encode(spark, base).collect()
    assert {(r.label, r.label_index) for r in rows} <= {("M", 0), ("R", 1)}


def test_vocabulary_and_bag(spark, base):
    wires = table(base, "newswires")
    cnt = Counter(t for ts in wires.tokens if ts is not None for t in ts if t >= 3)
    want = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:1000]
    got = sorted((r.rank, r.token, r["count"]) for r in topics.topic_vocabulary(spark, base).collect())
    assert [(t, c) for _, t, c in got] == want
    rank = {t: i for i, (t, _) in enumerate(want)}
    bag = {r.wire_id: r.present for r in topics.topic_bag_of_words(spark, base).collect()}
    for w in wires.itertuples():
        toks = [] if w.tokens is None else w.tokens
        assert bag[w.wire_id] == sorted({rank[t] for t in toks if t in rank})


def test_vibration_spectrum_direct(spark, base):
    s = table(base, "vibration_samples").drop_duplicates(["run_id", "n"])
    run = s.run_id.min()
    r = s[s.run_id == run].sort_values("n")
    x = np.nan_to_num(r.x.to_numpy(dtype=float))
    rows = (vibration.vibration_spectrum(spark, base)
            .where(f"run_id = {run} and axis = 'x' and k < 3").orderBy("k").collect())
    t = np.arange(len(x))
    for row in rows:
        assert row.re == pytest.approx(np.sum(x * np.cos(2 * np.pi * t * row.k / len(x))), abs=1e-6)
        assert row.im == pytest.approx(-np.sum(x * np.sin(2 * np.pi * t * row.k / len(x))), abs=1e-6)


def test_fft_rows_law(spark, base):
    rows = vibration.vibration_fft_rows(spark, base).collect()
    assert all(r.re1 == pytest.approx(r.re2, abs=1e-9) for r in rows)
