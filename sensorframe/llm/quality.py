"""Text quality by a naive Bayes support vector machine.

Features are the words of a text and n-grams of word shapes. In a shape, letters
of one kind and digits in a row count once, other signs stay as they are, and a
word that repeats the one before it is a shape of its own. Shapes tell shouting,
debris and repetition from prose in any language, words tell what a text is
about. A feature's indicator is scaled by the log ratio of its frequency in good
and bad texts; a linear hinge-loss model over the scaled indicators is fitted by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.labelled import distinct, row_sums, sample, scored
from sensorframe.llm.words import hashed_words, mix

PER_CLASS = 8_000  # most texts of each class learned from
BUCKETS = 1 << 18
LONGEST = 3        # words in an n-gram

# Kinds of (lower-cased) bytes: a letter is 1, a digit 2, any other sign itself.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 3
_KIND[48:58] = 2


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct hashed words and n-grams of word shapes of each text."""
    for part in hashed_words(texts, lower=False):
        kinds = _KIND[part.data]
        first = np.zeros(len(kinds) + 1, bool)
        first[part.starts] = True
        kept = np.empty(len(kinds), bool)
        kept[:1] = True
        kept[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] > 3)
        kept |= first[:-1]
        order = np.concatenate(([0], np.cumsum(kept)))
        word = np.repeat(np.arange(len(part.starts)), part.ends - part.starts)
        inside = np.flatnonzero(np.isin(kinds, (9, 10, 11, 12, 13, 32), invert=True))
        inside, word = inside[kept[inside]], word[kept[inside]]
        place = np.minimum(order[inside] - order[part.starts[word]], 15)
        codes = mix(kinds[inside].astype(np.uint64) * np.uint64(16) + place.astype(np.uint64) + np.uint64(1))
        shape = np.zeros(len(part.starts), np.uint64)
        if len(inside):
            shape = np.add.reduceat(codes, np.searchsorted(word, np.arange(len(part.starts))))
        again = np.zeros(len(shape), bool)
        again[1:] = part.hashes[1:] == part.hashes[:-1]
        shape[again] = 7
        of = np.repeat(np.arange(part.count), np.diff(part.bounds))
        found, owners, gram = [shape, part.hashes], [of, of], shape
        for n in range(2, LONGEST + 1):
            gram = mix(gram[:-1] + np.uint64(n)) + shape[n - 1:] if len(shape) >= n else shape[:0]
            whole = of[:len(gram)] == of[n - 1:]
            found.append(gram[whole])
            owners.append(of[:len(gram)][whole])
        yield part.first, *distinct(mix(np.concatenate(found)) % np.uint64(BUCKETS), np.concatenate(owners), part.count)


def _ratios(values: np.ndarray, of: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's smoothed frequency in good and bad texts."""
    counts = [np.bincount(values[good[of] == side], minlength=BUCKETS) for side in (True, False)]
    p, q = ((c + 1.0) / (n + 2.0) for c, n in zip(counts, (good.sum(), (~good).sum())))
    return np.where(counts[0] + counts[1] >= 3, np.log(p / q), 0.0)


def fit(values: np.ndarray, bounds: np.ndarray, good: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weight of every n-gram and, last, the intercept: dual coordinate descent on the hinge loss.

    Classes weigh alike however many texts each has.
    """
    good = good.astype(bool)
    of = np.repeat(np.arange(len(good), dtype=np.int32), np.diff(bounds))
    if good.all() or not good.any():
        return np.append(np.zeros(BUCKETS), 1.0 if good.any() or not len(good) else -1.0)
    ratio = _ratios(values, of, good).astype(np.float32)
    scaled = ratio[values]
    norms = np.sqrt(np.maximum(row_sums(scaled ** 2, bounds), 1e-12)).astype(np.float32)
    scaled /= norms[of]
    limit = np.where(good, cost * len(good) / (2 * good.sum()), cost * len(good) / (2 * (~good).sum()))
    sign, alpha, w = np.where(good, 1.0, -1.0), np.zeros(len(good)), np.zeros(BUCKETS + 1)
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(good)):
            at, x = values[bounds[i]:bounds[i + 1]], scaled[bounds[i]:bounds[i + 1]]
            gap = sign[i] * (w[at] @ x + w[-1]) - 1
            moved = min(max(alpha[i] - gap / 2.0, 0.0), limit[i])  # every row's squared length is 2
            if moved != alpha[i]:
                step = (moved - alpha[i]) * sign[i]
                w[at] += step * x
                w[-1] += step
                alpha[i] = moved
    return np.append(ratio, w)


def margins(model: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Signed distance of each text from the boundary."""
    ratio, w = model[:BUCKETS], model[BUCKETS:]
    scaled = ratio[values]
    norms = np.sqrt(np.maximum(row_sums(scaled ** 2, bounds), 1e-12))
    return row_sums(scaled * w[values], bounds) / norms + w[-1]


def quality(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Score every text for quality.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``; labels are read only where ``training`` holds. Returns doc_id,
    score (0 to 1, the logistic of twice the margin) and predicted (1 from 0.5
    on). Null and empty texts get the score of the intercept. With labels of
    one class only, every text gets that class; without labels, every text
    counts as good. An empty table gives no rows, and repeated rows are scored
    as often as they come.
    """
    parts = [sample(docs, labels, training & (F.col("quality") == side), PER_CLASS, "quality", features)
             for side in (0, 1)]
    values = np.concatenate([p[0] for p in parts])
    bounds = np.concatenate((parts[0][1], parts[1][1][1:] + parts[0][1][-1]))
    good = np.concatenate([p[2] for p in parts]) == 1
    del parts
    model = fit(values, bounds, good)
    del values
    if len(model) == BUCKETS + 1:
        model = np.concatenate((np.zeros(BUCKETS), model))

    def score(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * np.clip(margins(model, values, bounds), -15, 15)))

    return scored(docs, score, features).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
