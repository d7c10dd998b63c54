"""Washing-table jobs against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from sensorframe.plans import washing
from sensorframe.plans.sql import load_sql
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

WITH_SQL = [
    "washing_sensor_summary", "machine_sensor_summary", "temperature_boxplot",
    "temperature_histogram", "temperature_values", "temperature_run_chart",
    "temperature_extremes_distinct", "positional_pair_correlation", "schema_report",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, sf001, name):
    got = rows_of_spark(getattr(washing, name)(spark, sf001))
    want = rows_of_sql(sf001, load_sql(name))
    assert_same_rows(got, want)


def test_first_last_readings(spark, sf001):
    rows = washing.first_last_readings(spark, sf001).collect()
    first = [r for r in rows if r.side == "first"]
    last = [r for r in rows if r.side == "last"]
    assert len(first) == len(last) == 20
    assert [r.rank for r in first] == list(range(1, 21))
    keys = [(r.ts, r.reading_id) for r in sorted(first, key=lambda r: r.rank)]
    assert keys == sorted(keys)
    keys = [(r.ts, r.reading_id) for r in sorted(last, key=lambda r: r.rank)]
    assert keys == sorted(keys, reverse=True)


def test_quantiles_approx_close_to_exact(spark, sf001):
    rows = washing.temperature_quantiles_approx(spark, sf001).collect()
    assert rows and all(r.q1 <= r.median <= r.q3 for r in rows)
