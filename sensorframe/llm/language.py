"""Language identification with interpolated Kneser-Ney models of characters.

Each language has its own smoothed model. The n-grams of all models share one
sorted array of hashes per order, with a column of log-probabilities for each
language, so a lookup serves every language at once. A text gets the language
whose model needs the fewest bits per character, and is rejected if it needs
more than nearly all texts that were set aside in that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.words import mix

ORDER = 4
PER_LANGUAGE = 2_000  # texts learned from in each language, about
SET_ASIDE = 5         # one of so many of them calibrates rejection
DISCOUNT = 0.75
CHARACTERS = 50_000   # characters that an unseen one is drawn from
_SLICE = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Grams(NamedTuple):
    """The n-grams that end at each character of ``count`` texts.

    ``keys[n]`` hashes the n characters up to it and ``before[n]`` the n
    characters in front of it; ``of`` names the character's text.
    """

    first: int
    count: int
    keys: list[np.ndarray]
    before: list[np.ndarray]
    of: np.ndarray


def grams(texts: pa.Array) -> Iterator[Grams]:
    """Hash lower-case letters, with one blank for whatever stands between words."""
    first = 0
    while first < len(texts):
        last, size, part = first, 0, []
        while last < len(texts) and size < _SLICE:
            part.append((texts[last].as_py() or "").lower() + "\n")
            size += len(part[-1])
            last += 1
        codes = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32)
        of = np.repeat(np.arange(len(part)), [len(t) for t in part])
        letter = _letters()[codes]
        kept = letter.copy()
        kept[1:] |= letter[:-1]  # the first sign after a word stands for the blank
        codes, of = np.where(letter, codes, 32)[kept].astype(np.uint64), of[kept]
        starts = np.searchsorted(of, np.arange(len(part)))
        padded = np.insert(codes, np.repeat(starts, ORDER), np.uint64(32))
        at = np.arange(len(codes)) + ORDER * (of + 1)
        key, keys, before = np.zeros(len(padded), np.uint64), [], []
        for n in range(ORDER + 1):
            keys.append(key[at])
            before.append(key[at - 1])
            key = mix(key * np.uint64(3) + np.roll(padded, n) + np.uint64(1))
        yield Grams(first, len(part), keys, before, of)
        first = last


class Model(NamedTuple):
    """Per order: sorted keys with log2 probabilities, sorted contexts with log2 backoff weights."""

    languages: list[str]
    keys: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    limits: np.ndarray


_COLUMNS = ["language", "n", *(f"key{n}" for n in range(1, ORDER + 1)), *(f"before{n}" for n in range(1, ORDER))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams of the highest order in each language; they determine all shorter ones."""
    for batch in batches:
        languages = batch.column("language").to_numpy()
        for part in grams(batch.column("text")):
            language = languages[part.first + part.of]
            _, at, n = np.unique(part.keys[ORDER] + mix(language.astype(np.uint64) + np.uint64(1)),
                                 return_index=True, return_counts=True)
            columns = [language[at].astype(np.int32), n, *(k[at].view(np.int64) for k in part.keys[1:]),
                       *(k[at].view(np.int64) for k in part.before[1:ORDER])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_COLUMNS)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted array, and whether they are there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def fit(counts: dict[str, np.ndarray], languages: list[str]) -> Model:
    """Interpolated Kneser-Ney smoothing.

    The highest order uses counts of n-grams, lower orders the number of
    different characters seen in front of them.
    """
    size = len(languages)
    levels: list[list[tuple]] = [[] for _ in range(ORDER + 1)]
    for language in range(size):
        mine = counts["language"] == language
        columns = {name: column[mine] for name, column in counts.items()}
        seen = columns["n"].astype(float)
        for n in range(ORDER, 0, -1):
            context = columns[f"before{n - 1}"] if n > 1 else np.zeros(len(seen), np.uint64)
            lower = columns[f"key{n - 1}"] if n > 1 else np.zeros(len(seen), np.uint64)
            levels[n].append((columns[f"key{n}"], context, lower, seen))
            _, at, follows = np.unique(lower, return_index=True, return_counts=True)
            columns, seen = {name: column[at] for name, column in columns.items()}, follows.astype(float)

    keys, chances, contexts, weights = [np.zeros(1, np.uint64)], [np.full((1, size), 1 / CHARACTERS)], [None], [None]
    for n in range(1, ORDER + 1):
        union, at = np.unique(np.concatenate([level[0] for level in levels[n]]), return_index=True)
        context, lower = (np.concatenate([level[i] for level in levels[n]])[at] for i in (1, 2))
        known = np.unique(context)
        weight, own = np.ones((len(known), size)), np.zeros((len(union), size))
        for language, (key, before, _, seen) in enumerate(levels[n]):
            place = np.searchsorted(known, before)
            total = np.bincount(place, seen, len(known))
            kinds = np.bincount(place, minlength=len(known))
            weight[:, language] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            own[np.searchsorted(union, key), language] = (seen - DISCOUNT) / total[place]
        below = chances[-1][np.searchsorted(keys[-1], lower)]
        keys.append(union)
        chances.append(own + weight[np.searchsorted(known, context)] * below)
        contexts.append(known)
        weights.append(weight)
    return Model(languages, keys, [np.log2(c).astype(np.float32) for c in chances], contexts,
                 [None, *(np.log2(w).astype(np.float32) for w in weights[1:])], np.full(size, np.inf))


def bits(model: Model, part: Grams) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy of each text in each language, in bits per character, and the texts' lengths."""
    total = np.zeros((len(part.of), len(model.languages)), np.float32)
    open_at = np.arange(len(part.of))
    for n in range(ORDER, -1, -1):
        at, hit = _find(model.keys[n], part.keys[n][open_at])
        total[open_at[hit]] += model.chances[n][at[hit]]
        open_at = open_at[~hit]
        if n and len(open_at):
            at, hit = _find(model.contexts[n], part.before[n - 1][open_at])
            total[open_at[hit]] += model.weights[n][at[hit]]
    lengths = np.bincount(part.of, minlength=part.count)
    sums = np.stack([np.bincount(part.of, column, part.count) for column in total.T], axis=1)
    return -sums / np.maximum(lengths, 1)[:, None], lengths


def _identify(model: Model):
    names = np.array([*model.languages, "und"], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in grams(batch.column("text")):
                if model.languages:
                    entropy, lengths = bits(model, part)
                    best = np.argmin(entropy, axis=1)
                    least = entropy.min(axis=1)
                    # Neighbouring characters depend on each other, so evidence stops growing early.
                    evidence = (entropy - least[:, None]) * np.minimum(lengths, 40)[:, None]
                    score = np.where(lengths > 0, 1 / np.exp2(-evidence).sum(axis=1), 0.0)
                    rejected = (lengths == 0) | (least > model.limits[best])
                    best = np.where(lengths > 0, best, len(model.languages))
                else:
                    best, least, score = (np.zeros(part.count, t) for t in (np.int64, float, float))
                    rejected = np.ones(part.count, bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.count), pa.array(names[best], pa.string()),
                     pa.array(score), pa.array(least), pa.array(rejected)],
                    names=["doc_id", "language", "score", "bits", "rejected"])
    return run


def languages(docs: DataFrame, training: Column) -> DataFrame:
    """Identify the language of every text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``lang`` is read only
    where ``training`` holds, from about ``PER_LANGUAGE`` texts per language.
    Returns doc_id, language (the best one, or ``und`` for a text without a
    letter), score (0 to 1, its share of the evidence), bits (per character)
    and rejected (the text is unlike the language's own texts). Null texts
    count as empty. Without training rows every language is ``und``. An empty
    table gives no rows; repeated rows are answered as often as they come.
    """
    known = docs.filter(training & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    model = Model(names, [], [], [], [], np.zeros(0))
    if names:
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
        table = F.create_map(*[F.lit(v) for i, name in enumerate(names) for v in (name, i)])
        share = F.create_map(*[F.lit(v) for name in names for v in (name, 1e6 * PER_LANGUAGE / sizes[name])])
        sample = known.filter(draw < share[F.col("lang")]).select(table[F.col("lang")].alias("language"), "text", "doc_id")
        aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(SET_ASIDE)) == 0
        shape = ", ".join(f"{c} {'int' if c == 'language' else 'long'}" for c in _COLUMNS)
        rows = (sample.filter(~aside).select("language", "text").mapInArrow(_count, shape)
                .groupBy("language", f"key{ORDER}")
                .agg(F.sum("n").alias("n"), *[F.first(c).alias(c) for c in _COLUMNS[2:] if c != f"key{ORDER}"])
                .toArrow())
        model = fit({c: rows.column(c).to_numpy() if c in ("language", "n")
                     else rows.column(c).to_numpy().view(np.uint64) for c in _COLUMNS}, names)
        own = (sample.filter(aside).select("doc_id", "text").mapInArrow(
            _identify(model), "doc_id long, language string, score double, bits double, rejected boolean")
            .groupBy("language").agg(F.percentile("bits", F.lit(0.995)).alias("most")).collect())
        most = {row.language: row.most for row in own}
        model = model._replace(limits=np.array([1.1 * most.get(name, np.inf) for name in names]))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _identify(model), "doc_id long, language string, score double, bits double, rejected boolean")
