"""Daily machine profiles and device clocks against pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from sensorframe.plans import devices, washing


@pytest.fixture(params=["sf0.01", "odd"])
def base(request) -> str:
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"{path} is absent")


def same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    got, want = (x.assign(**{k: x[k].astype(str) for k in keys}).sort_values(keys).reset_index(drop=True)
                 for x in (got, want))
    assert len(got) == len(want)
    for c in want.columns:
        if c in keys:
            assert got[c].tolist() == want[c].tolist()
        else:
            assert np.allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, equal_nan=True), c


def test_daily_profile(spark, base):
    rows = spark.read.parquet(f"{base}/washing_readings.parquet").dropDuplicates(["reading_id"]).selectExpr(
        "machine_id", "to_date(ts) day", "temperature t", "voltage = -1 as sentinel",
        "temperature is null and hardness is null and flowrate is null and speed is null as idle").toPandas()
    want = rows.groupby(["machine_id", "day"], dropna=False).agg(
        n_readings=("idle", "size"), idle_share=("idle", "mean"), mean_temperature=("t", "mean"),
        max_temperature=("t", "max"), n_voltage_sentinel=("sentinel", lambda s: s.fillna(False).sum())).reset_index()
    got = washing.washing_machine_daily_profile(spark, base).toPandas()
    got["day"], want["day"] = (x["day"].where(x["day"].notna(), None) for x in (got, want))
    same(got, want, ["machine_id", "day"])


def test_clock_skew(spark, base):
    rows = (spark.read.parquet(f"{base}/device_events.parquet").selectExpr(
        "msg_id", "device_id", "unix_micros(received_at) r", "unix_micros(published_at) p").toPandas()
        .sort_values("r", kind="stable").drop_duplicates("msg_id"))
    rows["lag"] = (rows.r - rows.p) / 1e6
    lags = rows.groupby("device_id").lag
    want = pd.DataFrame({
        "n_messages": lags.size(), "n_lags": lags.count(), "n_ahead": lags.apply(lambda x: (x < 0).sum()),
        "min_lag": lags.min(), "q25_lag": lags.quantile(0.25), "median_lag": lags.median(),
        "q75_lag": lags.quantile(0.75), "max_lag": lags.max()}).reset_index()
    want["clock_off"] = np.where(want.min_lag.isna(), np.nan, want.min_lag.abs() > 60)
    same(devices.device_clock_skew(spark, base).toPandas(), want, ["device_id"])
