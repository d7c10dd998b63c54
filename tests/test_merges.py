"""Tables kept by batches survive repeats and reordering; the revisions are made up for the tests."""

from __future__ import annotations

import random

from sensorframe.plans import shake

SCHEMA = "doc_id string, rev string, sensor_id string, seq long, class int, x double, y double, z double"


def test_current_documents_after_repeats_and_reordering(spark, tmp_path):
    rows = [(f"d{i % 40}", f"{1 + i // 40}-{i:04x}", "s", i, 0, float(i), None, 0.0) for i in range(200)]
    latest = {row[0]: row for row in rows}
    random.Random(1).shuffle(rows)
    batches = [spark.createDataFrame(rows[i::4], SCHEMA) for i in range(4)]
    table = str(tmp_path / "table")
    for i in (2, 3, 0, 1, 0, 2):
        shake.upsert_latest(batches[i], table, i)
    assert {tuple(r) for r in shake.read_current(spark, table).collect()} == set(latest.values())
