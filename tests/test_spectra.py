"""Transforms of long series, cut up over tasks, against NumPy."""

from __future__ import annotations

import re

import numpy as np

from sensorframe.operators.long_spectra import long_fourier_series
from sensorframe.operators.spectral import fourier_series


def test_long_series_equal_numpy(spark):
    random = np.random.default_rng(4)
    series = {"one": 1, "two": 2, "prime": 997, "power": 1024, "odd": 1500}
    data = {name: random.normal(size=(n, 2)) for name, n in series.items()}
    rows = [(name, t, float(v[0]), float(v[1]) if t else None) for name, z in data.items() for t, v in enumerate(z)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "s string, t long, v double, w double")
    for limit in (0, 900):
        got = fourier_series(df, ["s"], ["t"], ["v", "w"], one_task=limit).toPandas()
        assert len(got) == sum(series.values())
        for name, z in data.items():
            mine = got[got.s == name].sort_values("k")
            z = z.copy()
            z[0, 1] = 0.0
            want = np.fft.fft(z, axis=0)
            assert mine.k.tolist() == list(range(len(z)))
            assert np.allclose(mine.v_re + 1j * mine.v_im, want[:, 0], atol=1e-8)
            assert np.allclose(mine.w_re + 1j * mine.w_im, want[:, 1], atol=1e-8)


def test_long_series_are_joined_without_a_broadcast(spark):
    df = spark.range(3000).selectExpr("'one' AS s", "id AS t", "id % 7.0D AS v")
    plan = long_fourier_series(df, ["s"], ["t"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[series#\d+, i#\d+L\]", plan)
    assert not re.search(r"BroadcastHashJoin \[series#\d+, i#", plan)
