"""Streams that arrive late, repeated, out of order and over several runs. All messages are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from sensorframe.plans.washing import machine_sensor_summary
from sensorframe.sources.tables import SCHEMAS
from sensorframe.streaming import  rules

START = datetime(2026, 3, 1, 22)
SITES = {"a": "plant-north", "b": "plant-north", "c": None, "d": "süd"}


def event(number: int, minutes: float, device: str, payload) -> tuple:
    text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    return (number, START + timedelta(minutes=minutes), None, "thermostat", device, "update", "json", text)


@pytest.fixture(scope="module")
def messages():
    rng = random.Random(4)
    values = [20, 40, 40.5, 41, "40", None, True, -3.25]
    rows = []
    for i in range(400):
        d = {k: rng.choice(values) for k in ("temp", "humidity") if rng.random() < 0.8}
        payload = rng.choice([{"d": d}] * 9 + [None, "{broken", "[1]"])
        minutes = rng.uniform(0, 3000)
        copies = [minutes] + [minutes + rng.uniform(0, 1500) for _ in range(rng.choice([0, 0, 0, 1, 2]))]
        rows += [event(i, m, "abcdx"[i % 5], payload) for m in copies]
    rng.shuffle(rows)
    return rows + rows[:30]


@pytest.fixture(scope="module")
def devices(spark):
    return spark.createDataFrame(
        [(d, None, None, s, None, None, None, None) for d, s in SITES.items()], SCHEMAS["devices"])


def arrive(spark, rows, table: str, folder, number: int) -> None:
    (spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}{number}.parquet"))


def value(payload: str | None, field: str):
    try:
        v = json.loads(payload or "")["d"].get(field)
    except (ValueError, TypeError, KeyError):
        return None
    return float(v) if isinstance(v, int | float) and not isinstance(v, bool) else None


def test_repeated_json_keys_are_accepted(spark, devices):
    rows = [event(1, 0, "a", '{"d":{"temp":1,"temp":50}}')]
    found = rules.matches(spark.createDataFrame(rows, SCHEMAS["device_events"]), devices,
                          spark.createDataFrame(rules.DEFAULT_RULES, rules.RULES)).collect()
    assert {(r.rule, r.value) for r in found} == {("danger", 50.0), ("north_warm", 50.0)}


def test_detector_needs_enough_samples(spark):
    from sensorframe.operators.vibration_detector import AXES, fit_detector, judge

    rng = np.random.default_rng(0)
    healthy = [(1, n, *map(float, rng.normal(size=3))) for n in range(2000)]
    detector = fit_detector(spark.createDataFrame(healthy, "run_id long, n int, x double, y double, z double"))
    loud = [(n, *map(float, 100 * rng.normal(size=3))) for n in range(100)]
    windows = spark.createDataFrame([(1, loud), (2, loud[:5]), (3, [(n, math.nan, None, 1.0) for n in range(9)])],
                                    f"id int, samples array<struct<n:int,{','.join(f'{a}:double' for a in AXES)}>>")
    assert {r.id: r.anomalous for r in judge(windows, detector).collect()} == {1: True, 2: False, 3: True}
