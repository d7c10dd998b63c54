"""Word hashing over whole Arrow string columns.

A word is a run of bytes other than space and the controls 9 to 13. Texts are
never split into Python strings: the byte buffer of a column is scanned with
NumPy, and each word becomes a 64-bit polynomial hash of its bytes. Two
different words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text handled at once; longer texts are handled whole

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.arange(256, dtype=np.uint8)
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any subset of bits is a good hash."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Words(NamedTuple):
    """Words of ``count`` texts: text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    count: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``SLICE_BYTES`` together, at least one text each."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = max(first + 1, last)
        yield first, last
        first = last


def hashed_words(texts: pa.Array, lower: bool = True, blank: np.ndarray = BLANK) -> Iterator[Words]:
    """Hash every word of every text, slice by slice. ``blank`` tells for each byte whether it parts words."""
    data, offsets = buffers(texts)
    fold = _LOWER if lower else _KEEP
    for first, last in slices(offsets):
        part = fold[data[offsets[first]:offsets[last]]]
        edges = offsets[first:last + 1] - offsets[first]
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = ~blank[part]
        opens = word[1:-1] & ~word[:-2]
        inner = edges[(edges > 0) & (edges < len(part))]
        opens[inner] = word[1:-1][inner]
        closes = word[1:-1] & ~word[2:]
        closes[inner - 1] = word[1:-1][inner - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = _power(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[:len(part)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts])
        yield Words(first, last - first, hashes, np.searchsorted(starts, edges), part, starts, ends)


def tallies(keys: Iterator[np.ndarray], held: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys in order, with their counts, for about every ``held`` keys."""
    parts, waiting = [], 0
    for part in keys:
        parts.append(part)
        waiting += len(part)
        if waiting >= held:
            yield np.unique(np.concatenate(parts), return_counts=True)
            parts, waiting = [], 0
    if waiting:
        yield np.unique(np.concatenate(parts), return_counts=True)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; a shorter text is one shingle."""
    if not len(words):
        return words
    span = min(size, len(words))
    h = np.zeros(len(words) - span + 1, np.uint64)
    for k in range(span):
        h = h * np.uint64(0xD1342543DE82EF95) + words[k:k + len(h)]
    h = np.sort(mix(h + np.uint64(span)))
    return h[np.r_[True, h[1:] != h[:-1]]]
