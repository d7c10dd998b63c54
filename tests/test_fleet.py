"""Fleet activity and alert episodes against plain Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from sensorframe.plans import fleet


@pytest.fixture(params=["sf0.01", "odd"])
def base(request) -> str:
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"{path} is absent")


def rows(spark, base, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{base}/{table}.parquet").select(*columns).collect()]


def test_fleet_activity(spark, base):
    keys, times = defaultdict(set), defaultdict(list)
    for feed, columns in {"device_events": ("device_id", "msg_id", "received_at"),
                          "washing_readings": ("machine_id", "reading_id", "ts"),
                          "shake_docs": ("sensor_id", "doc_id"),
                          "vibration_runs": ("device_id", "run_id", "started_at")}.items():
        for device, key, *time in rows(spark, base, feed, *columns):
            keys[device, feed].add(key)
            times[device] += [t for t in time if t]
    known = {r[0]: r[1:] for r in rows(spark, base, "devices", "device_id", "device_type", "site", "retired_at")}
    want = set()
    for device in {*known, *(d for d, _ in keys)}:
        kind, site, retired = known.get(device, (None, None, None))
        last = max(times[device], default=None)
        counts = [len(keys[device, f]) for f in ("device_events", "washing_readings", "shake_docs", "vibration_runs")]
        want.add((device, device in known, kind and kind.strip(" ").lower(), site, *counts, last,
                  bool(last and retired and last > retired)))
    got = [tuple(r) for r in fleet.device_fleet_activity(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want
    silent = spark.sql("SELECT count(*) FROM device_fleet_activity WHERE last_seen IS NULL AND n_documents = 0")
    assert silent.first()[0] == sum(r[8] is None and r[6] == 0 for r in want)


def temperature(payload):
    def refuse(name):
        raise ValueError(name)
    try:
        found = json.loads(payload or "", parse_constant=refuse)["d"]["temp"]
    except (ValueError, KeyError, TypeError):
        return None
    return float(found) if type(found) in (int, float) else None


def test_alert_episodes(spark, base):
    first = {}
    for msg, at, device, payload in rows(spark, base, "device_events", "msg_id", "received_at", "device_id", "payload"):
        if msg not in first or at < first[msg][0]:
            first[msg] = (at, device, temperature(payload))
    want, running = [], {}
    for at, msg, device, temp in sorted((at, msg, d, t) for msg, (at, d, t) in first.items() if t is not None):
        if temp > 40:
            if device not in running:
                running[device] = [device, msg, at, at, 0, temp, None]
                want.append(running[device])
            episode = running[device]
            episode[3:6] = at, episode[4] + 1, max(episode[5], temp)
        elif device in running:
            running.pop(device)[6] = at
    got = [tuple(r) for r in fleet.thermostat_alert_episodes(spark, base).collect()]
    assert want and len(got) == len(want) and set(got) == set(map(tuple, want))
