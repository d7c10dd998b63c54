"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic texts carry a label. All other texts count as unlabelled,
a mixture in which toxic ones hold a known share, the class prior. The risk of
taking unlabelled texts for clean is corrected by that share of the risk on
confirmed toxic ones; where the corrected part falls below zero, the model is
overfitting, and that step is taken back.

Two kinds of stems have a weight. A telling one makes a text toxic by itself, however
long the text is. Mild ones are merely more frequent in toxic texts that hold no telling
one; they count together, and in long texts by their share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.labelled import distinct, row_sums, sample, scored
from sensorframe.llm.words import hashed_words, mix

CONFIRMED = 6_000    # most toxic texts learned from
UNLABELLED = 12_000  # most unlabelled texts learned from
STEMS = (4, 5, 6)    # a word's first bytes, so that inflected forms meet; shorter words count whole
BUCKETS = 1 << 20
PLAIN = 100          # stems up to which mild ones count in full


def stems(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct hashed stems of the words of each text, case-folded."""
    for part in hashed_words(texts):
        of = np.repeat(np.arange(part.count), np.diff(part.bounds))
        found, owners = [], []
        sizes = part.ends - part.starts
        for length in range(1, STEMS[-1] + 1):
            long = sizes >= length if length in STEMS else sizes == length
            code = np.full(int(long.sum()), length, np.uint64)
            for k in range(length):
                code = (code << np.uint64(8)) | part.data[part.starts[long] + k]
            found.append(mix(code) % np.uint64(BUCKETS))
            owners.append(of[long])
        yield part.first, *distinct(np.concatenate(found), np.concatenate(owners), part.count)


def _softplus_slope(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def occurrences(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each stem occurs, and the number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, values, _ in stems(batch.column("text")):
                counts += np.bincount(values, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, BUCKETS)), pa.array(np.append(counts[used], texts))],
                                         names=["stem", "n"])

    # At most one row for each bucket, and one for the number of texts.
    rows = docs.select("text").mapInArrow(run, "stem long, n long").groupBy("stem").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[rows.column("stem").to_numpy()] = rows.column("n").to_numpy()
    return counts[:-1], int(counts[-1])


def share(bounds: np.ndarray) -> np.ndarray:
    """How much a mild stem counts in each text."""
    return PLAIN / np.maximum(np.diff(bounds), PLAIN)


def choose(values: np.ndarray, bounds: np.ndarray, everywhere: tuple, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Telling and mild stems of confirmed toxic texts, compared with the counts in all texts.

    A telling stem makes a text toxic with a chance of three in four and occurs in one of
    200 toxic texts. Among toxic texts without one, a mild stem is half as frequent again as in all
    texts, by six deviations.
    """
    (in_all, n_all), n = everywhere, len(bounds) - 1
    found = np.bincount(values, minlength=BUCKETS)
    telling = (found >= max(3, 0.005 * n)) & (prior * found / n > 0.75 * in_all / n_all)
    unexplained = row_sums(telling[values].astype(float), bounds) == 0
    rest = np.bincount(values[np.repeat(unexplained, np.diff(bounds))], minlength=BUCKETS)
    usual, n_rest = np.minimum(in_all / n_all, 1), max(int(unexplained.sum()), 1)
    above = rest - n_rest * usual
    mild = ~telling & (rest >= 10) & (above > 0.5 * n_rest * usual) & (above ** 2 > 36 * n_rest * usual * (1 - usual))
    return np.flatnonzero(telling), np.flatnonzero(mild)


def fit(toxic: tuple, unlabelled: tuple, everywhere: tuple, prior: float, steps: int = 600, rate: float = 0.1,
        penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of telling stems, of mild stems and the intercept, by Adam on the non-negative risk.

    Other stems have no weight, so that long clean texts add up no noise. Stems are chosen by
    their counts in all texts, as a sample holds too few toxic texts where these are rare.
    """
    (pv, pb), (uv, ub) = toxic, unlabelled
    n_p, n_u = len(pb) - 1, len(ub) - 1
    weights = np.zeros((2, BUCKETS))
    if not n_p or not n_u:
        return *weights, -10.0
    telling, mild = choose(pv, pb, everywhere, prior)
    chosen = np.concatenate((telling, mild))
    place = np.full(BUCKETS, len(chosen))
    place[chosen] = np.arange(len(chosen))

    def entries(values, bounds):
        of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        kept = place[values] < len(chosen)
        at, of = place[values][kept], of[kept]
        return at, of, np.where(at < len(telling), 1.0, share(bounds)[of])

    positive, mixed = entries(pv, pb), entries(uv, ub)
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)

    def margin(rows, n):
        at, of, x = rows
        return np.bincount(of, w[at] * x, n) + w[-1]

    def slope(rows, per_text):
        at, of, x = rows
        return np.append(np.bincount(at, per_text[of] * x, len(chosen)), per_text.sum())

    for step in range(1, steps + 1):
        gp, gu = margin(positive, n_p), margin(mixed, n_u)
        as_clean = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        clean = slope(mixed, _softplus_slope(gu)) / n_u - slope(positive, _softplus_slope(gp)) * prior / n_p
        if as_clean < 0:
            grad = -clean
        else:
            grad = clean - slope(positive, _softplus_slope(-gp)) * prior / n_p
        grad[:-1] += penalty * prior * w[:-1]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights[0, telling], weights[1, mild] = w[:len(telling)], w[len(telling):-1]
    return *weights, float(w[-1])


def toxicity(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Score every text for toxicity.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic``; labels are read only where ``training`` holds. The class prior is
    the share of toxic labels there. Returns doc_id, score (0 to 1) and
    predicted (1 from 0.5 on). Null and empty texts get the score of a text
    without any known stem. Without toxic labels every score is near 0. An
    empty table gives no rows, and repeated rows are scored as often as they come.
    """
    known = labels.filter(training & F.col("toxic").isNotNull())
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    pv, pb, _ = sample(docs, labels, training & (F.col("toxic") == 1), CONFIRMED, "toxic", stems)
    uv, ub, _ = sample(docs, labels, training, UNLABELLED, "toxic", stems)
    telling, mild, intercept = fit((pv, pb), (uv, ub), occurrences(docs), min(max(prior, 1e-9), 0.9999))
    telling, mild = telling.astype(np.float32), mild.astype(np.float32)

    def score(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _softplus_slope(row_sums(telling[values], bounds) + row_sums(mild[values], bounds) * share(bounds) + intercept)

    return scored(docs, score, stems).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
