"""Discrete Fourier transforms of ordered series.

``fourier_series`` transforms short series whole, one per group, with NumPy
(error near 1e-12 against the direct sum, O(N log N)). Series beyond
``ONE_TASK`` samples are cut up by ``long_fourier_series``, so that no task
holds more than a part of them.

``fft_across_axes`` is the per-sample three-point transform across the x, y
and z axes, written as column arithmetic.

Sign convention: for k = 0..N-1, re_k = sum v_t cos(2 pi t k / N) and
im_k = -sum v_t sin(2 pi t k / N) (NumPy's forward transform).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sensorframe.operators.long_spectra import long_fourier_series

# The longest series that one task transforms whole (rows of one group).
ONE_TASK = 500_000


def fourier_series(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   values: Sequence[str], one_task: int = ONE_TASK) -> DataFrame:
    """Spectrum of each series: one row per key and frequency ``k`` with
    ``<v>_re`` and ``<v>_im`` for every value column.

    Rows of a series are ordered by ``order_by`` and numbered t = 0..N-1;
    null and NaN values count as 0.
    """
    keys, order_by, values = list(keys), list(order_by), list(values)
    sizes = df.groupBy(*keys).count()
    if sizes.filter(F.col("count") > one_task).isEmpty():
        return _short_series(df, keys, order_by, values)
    same = [df[key].eqNullSafe(F.col(f"_{key}")) for key in keys]
    long = sizes.filter(F.col("count") > one_task).select(*[F.col(key).alias(f"_{key}") for key in keys])
    return _short_series(df.join(long, same, "left_anti"), keys, order_by, values).unionByName(
        long_fourier_series(df.join(long, same, "left_semi"), keys, order_by, values))


def _short_series(df: DataFrame, keys: list[str], order_by: list[str], values: list[str]) -> DataFrame:
    fields = [f for f in df.schema.fields if f.name in keys]
    out_fields = fields + [StructField("k", LongType())]
    for v in values:
        out_fields += [StructField(f"{v}_re", DoubleType()), StructField(f"{v}_im", DoubleType())]
    schema = StructType(out_fields)

    def transform(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_by, kind="mergesort")
        n = len(pdf)
        out = {k: np.repeat(pdf[k].iloc[0], n) for k in keys}
        out["k"] = np.arange(n, dtype=np.int64)
        for v in values:
            x = pd.to_numeric(pdf[v], errors="coerce").to_numpy(dtype=float)
            spec = np.fft.fft(np.nan_to_num(x, nan=0.0))
            out[f"{v}_re"] = spec.real
            out[f"{v}_im"] = spec.imag
        return pd.DataFrame(out, columns=[f.name for f in out_fields])

    cols = list(dict.fromkeys(keys + order_by + values))
    return df.select(*cols).groupBy(*keys).applyInPandas(transform, schema)


def fft_across_axes(x: str = "x", y: str = "y", z: str = "z") -> list:
    """Real parts of the three-point DFT of (x, y, z); null and NaN count as 0.

    re_k = x + y cos(2 pi k / 3) + z cos(4 pi k / 3), so re_1 = re_2.
    """
    def zero(c):
        col = F.col(c)
        return F.when(col.isNull() | F.isnan(col), F.lit(0.0)).otherwise(col)

    vx, vy, vz = zero(x), zero(y), zero(z)
    out = []
    for k in range(3):
        c1, c2 = math.cos(2 * math.pi * k / 3), math.cos(4 * math.pi * k / 3)
        out.append((vx + vy * F.lit(c1) + vz * F.lit(c2)).alias(f"re{k}"))
    return out
