"""Fourier transforms of series that are too long for one task.

A series of N samples becomes a convolution with a chirp (Bluestein), padded to
M, a power of two. A transform of M values runs in four steps: M values form a
grid, every column is transformed, turned by a phase, and every row transformed
(Bailey). A task holds one column or row, so about the square root of M values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.config import ensure_checkpoint_dir
from sensorframe.operators.ordering import row_index

_BLOCK = 1 << 16
_ROWS = "series string, n long, bits int, i long, re array<double>, im array<double>"


def _chirp(i: np.ndarray, n: int) -> np.ndarray:
    """exp(pi * 1j * i^2 / n), with the square reduced modulo 2n in whole numbers."""
    i = i.astype(np.int64) % (2 * n)
    if n > 1 << 30:
        i = i.astype(object)  # the square exceeds 64 bits
    return np.exp(1j * np.pi * (i * i % (2 * n)).astype(float) / n)


def _values(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["re"].to_numpy()) + 1j * np.stack(pdf["im"].to_numpy())


def _rows(pdf: pd.DataFrame, i: np.ndarray, z: np.ndarray) -> pd.DataFrame:
    """Values ``z`` at places ``i`` of the series that ``pdf`` belongs to."""
    return pd.DataFrame({"series": pdf["series"].iloc[0], "n": pdf["n"].iloc[0], "bits": pdf["bits"].iloc[0],
                         "i": i, "re": list(z.real.copy()), "im": list(z.imag.copy())})


def _step(columns: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bits, part = int(pdf["bits"].iloc[0]), int(pdf["part"].iloc[0])
        height, width = 1 << bits // 2, 1 << bits - bits // 2
        given = _values(pdf)
        z = np.zeros((height if columns else width, given.shape[1]), complex)
        z[pdf["place"].to_numpy()] = given
        z = np.fft.fft(z, axis=0)
        at = np.arange(len(z))
        if columns:
            return _rows(pdf, at * width + part, z * np.exp(-2j * np.pi * (at * part) / (1 << bits))[:, None])
        return _rows(pdf, part + height * at, z)
    return run


def _power_of_two(rows: DataFrame) -> DataFrame:
    """Forward transform of 2^bits values; places without a row are zero."""
    width = F.expr("shiftleft(1L, bits - bits div 2)").cast("long")
    column, row = F.col("i") % width, F.floor(F.col("i") / width)
    first = (rows.withColumns({"part": column, "place": row}).groupBy("series", "part")
             .applyInPandas(_step(True), _ROWS))
    return (first.withColumns({"part": row, "place": column}).groupBy("series", "part")
            .applyInPandas(_step(False), _ROWS))


def _chirped(inverse: bool):
    """Turn values by the conjugate chirp; after the inverse transform, keep n of them and undo its scaling."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pdf in batch.groupby("series"):
                n, i = int(pdf["n"].iloc[0]), pdf["i"].to_numpy()
                z = _values(pdf)
                if inverse:
                    z = np.conj(z) / (1 << int(pdf["bits"].iloc[0]))
                yield _rows(pdf, i, z * np.conj(_chirp(i, n))[:, None])
    return run


def _chirp_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The chirp around zero, its left half wrapped to the end."""
    for batch in batches:
        for j in range(len(batch)):
            pdf = batch.iloc[j:j + 1]
            n, size, start = int(pdf["n"].iloc[0]), 1 << int(pdf["bits"].iloc[0]), int(pdf["block"].iloc[0]) * _BLOCK
            i = np.arange(start, min(start + _BLOCK, size))
            distance = np.minimum(i, size - i)
            i, distance = i[distance < n], distance[distance < n]
            if len(i):
                yield _rows(pdf, i, _chirp(distance, n)[:, None])


def long_fourier_series(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                        values: Sequence[str]) -> DataFrame:
    """As ``fourier_series``, for series of any length. The first of ``order_by`` must be numeric or a time."""
    ensure_checkpoint_dir(df.sparkSession)
    clean = [F.coalesce(F.nanvl(F.col(v).cast("double"), F.lit(0.0)), F.lit(0.0)) for v in values]
    rows = row_index(df.withColumn("series", F.to_json(F.struct(*keys))), order_by, "i", ["series"])
    sizes = df.groupBy(*keys).agg(F.count("*").alias("n")).select(
        *keys, F.to_json(F.struct(*keys)).alias("series"), "n", F.length(F.bin(2 * F.col("n") - 2)).alias("bits")
    ).checkpoint()
    samples = (rows.select("series", "i", F.array(*clean).alias("re"), F.array(*[F.lit(0.0)] * len(values)).alias("im"))
               .join(sizes.select("series", "n", "bits"), "series")
               .select("series", "n", "bits", F.col("i").cast("long").alias("i"), "re", "im"))
    blocks = sizes.select("series", "n", "bits", F.explode(F.sequence(
        F.lit(0).cast("long"), F.expr(f"(shiftleft(1L, bits) - 1) div {_BLOCK}"))).alias("block"))

    left = _power_of_two(samples.mapInPandas(_chirped(False), _ROWS))
    right = _power_of_two(blocks.repartition("series", "block").mapInPandas(_chirp_rows, _ROWS))
    right = right.select("series", "i", F.col("re")[0].alias("c"), F.col("im")[0].alias("d"))
    # The conjugate of the product, so that a forward transform inverts it.
    # Both sides are as long as the series, whatever their estimated size.
    product = left.join(right.hint("merge"), ["series", "i"]).select(
        "series", "n", "bits", "i",
        F.transform(F.arrays_zip("re", "im"), lambda z: z["re"] * F.col("c") - z["im"] * F.col("d")).alias("re"),
        F.transform(F.arrays_zip("re", "im"), lambda z: -z["re"] * F.col("d") - z["im"] * F.col("c")).alias("im"))
    spectrum = _power_of_two(product).filter("i < n").mapInPandas(_chirped(True), _ROWS)
    parts = [F.col(part)[j].alias(f"{v}_{part}") for j, v in enumerate(values) for part in ("re", "im")]
    return (spectrum.join(sizes.select("series", *keys), "series")
            .select(*keys, F.col("i").alias("k"), *parts))
