"""Collocations against a brute-force count, on texts invented here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorframe.llm import blocks
from sensorframe.llm.collocations import BITMAP_BITS, _counted_windows, _windows, collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, words string, n int"


def table(spark, rows):
    return spark.createDataFrame([(i, *r, "clash", 1) for i, r in enumerate(rows)], SCHEMA).repartition(7)


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def brute_force(rows, least: int, best: int):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        counts[lang, tuple(words[i:i + k])] += 1
    found = {p: c for p, c in counts.items() if len(p[1]) > 1 and c >= least}
    out = []
    for (lang, p), a in found.items():
        if any(lang == other and b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
               for (other, q), b in found.items()):
            continue
        n = totals[lang]
        score, _, le, r = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]],
                               counts[lang, p[k:]]) for k in range(1, len(p)))
        out.append((lang, -score, -a, " ".join(p).encode(), le, r, n))
    ranks, result = Counter(), []
    for lang, score, a, p, le, r, n in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= best:
            result.append((lang, ranks[lang], p.decode(), -a, le, r, n, -score))
    return result, counts, totals


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["A", "b", "b", "C", "dé", "É", "漢字", "e\x00f", "\x1f", "-", "new york", "once upon a time there"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", " ", " ", ", ", ".", "\n"])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None, "und"])) for _ in range(500)]
    return [*rows, *rows[:40], (None, "en"), ("", None), (" .,", "xx"), ("x " * 5000, "en"), ("lonely words", "xx")]


def test_collocations_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(blocks, "RANGE_BYTES", 9000)
    for least, best in ((20, 2000), (100, 7)):
        want, _, _ = brute_force(rows, least, best)
        got = sorted(map(tuple, collocations(table(spark, rows), least, best).collect()))
        assert want and got == sorted(want)


def test_counts_of_all_frequent_phrases(spark, rows):
    _, counts, totals = brute_force(rows, 50, 1)
    want = {k: c for k, c in counts.items() if c >= 50} | {(lang, ()): n for lang, n in totals.items() if n}
    assert {(r.lang, tuple(r.words)): r.f for r in phrase_counts(table(spark, rows), 50).collect()} == want


def test_scores_beyond_64_bits(spark, monkeypatch):
    from sensorframe.llm import collocations as module

    a, first, rest, n = 3_000_000_000_000, 3_000_000_000_007, 5_000_000_000_001, 9_000_000_000_000_000
    made_up = [("en", [], n), ("en", ["x"], first), ("en", ["y"], rest), ("en", ["x", "y"], a)]
    counts = spark.createDataFrame(made_up, "lang string, words array<string>, f long")
    monkeypatch.setattr(module, "phrase_counts", lambda docs, least: counts)
    assert collocations(counts).first().score == 1000 * a * n // (first * rest)


def test_no_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations(empty).collect() == [] and collocations(table(spark, [("a b", None)])).collect() == []


def test_tasks_merge_equal_windows():
    frequent = np.full(1 << BITMAP_BITS - 6, 2 ** 64 - 1, np.uint64)
    batch = pa.record_batch({"text": ["a b c"] * 3, "lang": ["en", "en", "fr"]})
    rows = [tuple(r.values()) for out in _windows(frequent, 64)(iter([batch] * 4)) for r in out.to_pylist()]
    assert sorted(rows) == sorted((lang, *words, "", "", n) for lang, n in (("en", 8), ("fr", 4))
                                  for words in (("a", "b", "c"), ("b", "c", ""), ("c", "", "")))


def test_windows_grow_no_faster_than_text(spark, rows):
    cores = spark.sparkContext.defaultParallelism
    docs = table(spark, [(text or "", lang or "und") for text, lang in rows]).select("text", "lang")
    few = _counted_windows(docs.repartition(cores), 50)
    distinct = few.drop("n").distinct().count()
    many = _counted_windows(docs.repartition(10 * cores), 50)
    assert distinct < many.count() <= cores * distinct and many.rdd.getNumPartitions() == cores
