"""Run reference SQL with DuckDB and compare it with a Spark DataFrame."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_sql(base: str, sql: str):
    return duck(base).execute(sql).fetchall()


def close(a, b, rel=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return _norm(a, 0) == _norm(b, 0)
    return a == b


def assert_same_rows(spark_rows, sql_rows, rel=1e-6):
    """Order-insensitive comparison with a relative float tolerance."""
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))

    def key(r):
        return tuple((0, "") if v is None else (1, str(_norm(v, 4))) for v in r)

    a = sorted(spark_rows, key=key)
    b = sorted(sql_rows, key=key)
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        assert all(close(p, q, rel) for p, q in zip(x, y)), (x, y)
