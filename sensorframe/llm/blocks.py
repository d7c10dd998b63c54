"""Whole numbers in few bytes, for sorted hashes and small counts that tasks exchange in blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

RANGE_BYTES = 1 << 23  # bytes of text whose hashes one task adds up


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes as the largest needs, compressed."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return bytes([width]) + (pa.compress(planes, codec="zstd", asbytes=True) if len(values) else b"")


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``packed`` was given, as unsigned 64-bit ones."""
    out = np.zeros((size, 8), np.uint8)
    if size:
        planes = pa.decompress(data[1:], decompressed_size=size * data[0], codec="zstd", asbytes=True)
        out[:, :data[0]] = np.frombuffer(planes, np.uint8).reshape(data[0], size).T
    return out.view("<u8").ravel()
