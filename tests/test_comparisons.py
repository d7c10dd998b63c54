"""Jobs that compare readings with their surroundings, against plain Python and NumPy."""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorframe.operators.asof import latest_known
from sensorframe.plans import fleet, topics, vibration


@pytest.fixture(params=["sf0.01", "odd"])
def base(request) -> str:
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"{path} is absent")


def rows(spark, base, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{base}/{table}.parquet").select(*columns).collect()]


@pytest.mark.parametrize("slot", [1, 7, 3600])
def test_latest_known_with_ties_and_nulls(spark, slot):
    rng = np.random.default_rng(slot)
    facts = [(str(k) if k else None, int(t) if t else None, i, float(i))
             for i, (k, t) in enumerate(zip(rng.integers(0, 4, 80), rng.integers(0, 60, 80)))]
    asked = [(i, str(k) if k else None, int(t) if t else None)
             for i, (k, t) in enumerate(zip(rng.integers(0, 5, 120), rng.integers(0, 70, 120)))]
    known = latest_known(
        spark.createDataFrame(asked, "id int, site string, s int").selectExpr("id", "site", "timestamp_seconds(s) ts"),
        spark.createDataFrame(facts, "site string, s int, number int, v double")
        .selectExpr("site", "timestamp_seconds(s) at", "number", "v"), "site", "ts", ["at", "number"], slot)
    got = {r.id: r.known and r.known.number for r in known.collect()}
    want = {i: max(((t, n) for f, t, n, _ in facts if k and f == k and s and t and t <= s), default=(0, None))[1]
            for i, k, s in asked}
    assert got == want and len(got) == known.count()


def test_ambient_temperature(spark, base):
    site = dict(rows(spark, base, "devices", "device_id", "site"))
    first = {}
    for number, at, device, payload in rows(spark, base, "device_events", "msg_id", "received_at", "device_id", "payload"):
        if number not in first or at < first[number][0]:
            first[number] = (at, device, payload)
    reports = defaultdict(list)
    for number, (at, device, payload) in first.items():
        try:
            temp = json.loads(payload or "")["d"]["temp"]
        except (ValueError, TypeError, KeyError):
            continue
        if isinstance(temp, int | float) and not isinstance(temp, bool) and site.get(device):
            reports[site[device]].append((at, number, float(temp)))
    times = {s: sorted(r) for s, r in reports.items()}
    readings = {r[0]: r for r in rows(spark, base, "washing_readings", "reading_id", "machine_id", "ts")}
    got = {r.reading_id: r for r in fleet.washing_ambient_temperature(spark, base).collect()}
    assert got.keys() == readings.keys()
    for key, machine, ts in readings.values():
        of = times.get(site.get(machine), [])
        at = bisect_right(of, (ts, float("inf"))) if ts else 0
        want = of[at - 1] if at else (None, None, None)
        assert (got[key].ambient_at, got[key].ambient_msg_id, got[key].ambient_temp) == want


def test_fault_frequencies(spark, base):
    runs = {r[0]: r[1:] for r in rows(spark, base, "vibration_runs", "run_id", "label", "sample_hz")}
    series = defaultdict(dict)
    for run, n, *values in rows(spark, base, "vibration_samples", "run_id", "n", "x", "y", "z"):
        if run in runs:
            series[run][n] = values
    powers = defaultdict(lambda: ([], []))
    for run, samples in series.items():
        places = np.arange(min(samples), max(samples) + 1)
        for i, axis in enumerate("xyz"):
            known = sorted((n, v[i]) for n, v in samples.items() if v[i] is not None and v[i] == v[i])
            if known:
                v = np.interp(places, *zip(*known))
                power = np.abs(np.fft.fft(v - v.mean())) ** 2 / len(v) ** 2
                per_hertz = defaultdict(float)
                for k in range(len(v) // 2 + 1):
                    per_hertz[k * runs[run][1] // len(v)] += power[k]
                for hz, p in per_hertz.items():
                    powers[axis, hz][runs[run][0]].append(p)
    got = {(r.axis, r.hz): r for r in vibration.vibration_fault_frequencies(spark, base).collect()}
    assert got.keys() == powers.keys()
    for key, (broken, healthy) in powers.items():
        assert (got[key].n_broken, got[key].n_healthy) == (len(broken), len(healthy))
        for mean, values in ((got[key].broken_power, broken), (got[key].healthy_power, healthy)):
            assert mean == (pytest.approx(np.mean(values), rel=1e-7, abs=1e-12) if values else None)


def test_gaps_lie_between_their_neighbours(spark):
    samples = spark.createDataFrame([(1, 0, None), (1, 2, 4.0), (1, 5, 10.0), (1, 6, float("nan")), (2, 3, None)],
                                    "run int, n int, v double")
    got = sorted((r.run, r.n, r.value) for r in vibration.gapless(samples, "run", "n", ["v"]).collect())
    assert got == [(1, n, v) for n, v in enumerate([4.0, 4.0, 4.0, 6.0, 8.0, 10.0, 10.0])]


def test_topic_misfits(spark, base):
    wires = rows(spark, base, "newswires", "wire_id", "topic", "tokens")
    count = Counter(t for _, _, tokens in wires for t in tokens or [] if t is not None and t >= 3)
    vocabulary = sorted(count, key=lambda t: (-count[t], t))[:1000]
    place = {t: i for i, t in enumerate(vocabulary)}
    held = np.zeros((len(wires), len(vocabulary)))
    for i, (_, _, tokens) in enumerate(wires):
        held[i, [place[t] for t in tokens or [] if t in place]] = 1
    labels = np.array([t for _, t, _ in wires])
    names = sorted(set(labels.tolist()))
    got = {r.wire_id: r for r in topics.topic_misfits(spark, base).collect()}
    assert len(got) == len(wires)
    sums = {t: held[labels == t].sum(axis=0) for t in names}
    for (key, topic, _), words in zip(wires, held):
        if not words.any():
            assert tuple(got[key])[2:] == (None, None, None, False)
            continue
        fit = {}
        for t in names:
            other = sums[t] - words if t == topic else sums[t]
            fit[t] = other @ words / np.sqrt((other @ other) * words.sum()) if other.any() else 0.0
        most = max(fit.values())
        best = min((t for t in names if fit[t] >= most - 1e-9), key=lambda t: (t != topic, t))
        assert (got[key].best_topic, got[key].misfit) == (best, best != topic)
        assert (got[key].own_similarity, got[key].best_similarity) == pytest.approx((fit[topic], most))
