"""Corpus operators against brute-force versions, on small texts invented here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorframe.llm import blocks, language_model, licenses
from sensorframe.llm.components import components
from sensorframe.llm.decontamination import leaked_items
from sensorframe.llm.exact_dedup import exact_duplicates
from sensorframe.llm.language import languages
from sensorframe.llm.language_model import log_probabilities
from sensorframe.llm.licenses import license_notices, notices
from sensorframe.llm.near_dedup import near_duplicates
from sensorframe.llm.packing import pack
from sensorframe.llm.personal_data import personal_data
from sensorframe.llm.quality import quality
from sensorframe.llm.toxicity import toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rep long, band string, words string"
BLANKS = re.compile("[\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "a", "Ünïcode — 漢字 😀", "x " * 3000, "+" * 40, "1" * 20000, "@" * 50]


def documents(spark, texts, langs=None):
    """Documents with all columns, some named like the operators' own."""
    rows = [(i, t, langs[i] if langs else None, None, None, i % 2, "band", "words") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def tokens(text: str | None) -> list[str]:
    return [w for w in BLANKS.split((text or "").lower()) if w]


def test_exact_duplicates_equal_brute_force(spark):
    texts = [*ODD, "a  b", "a b", "A b", "a\tb", *["same text"] * 50, "a b "]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[BLANKS.sub(" ", t or "")].append(i)
    want = {i: (g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(documents(spark, texts)).collect()} == want


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), [*ODD, "one two three", "One  two three"]
    for seed in range(4):
        base = prose(seed, 120)
        texts.append(" ".join(base))
        for _ in range(25):  # copies, each edited in up to four places
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = tokens(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = near_duplicates(documents(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_packing_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(1)
    texts = [*ODD, "x<|endoftext|>y", " " * 5000, *(" ".join(prose(i, rng.randrange(1, 900))) for i in range(60))]
    rows = pack(documents(spark, texts), folder, capacity=256).collect()
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 256)))
        at = 0
        for r in pieces:
            part = b"".join(t.to_bytes(4, "little") for t in ids[at:at + r.length])
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(part))
            at += r.length
        assert at == len(ids) and all(r.length == 256 for r in pieces[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= sum(r.length for r in rows) / 256 * 1.05 + 1


def test_log_probabilities_count_and_sum_up(spark):
    rng = random.Random(5)
    texts = [*ODD, *(" ".join(rng.choice(["new york city", "red wine", "rare%d" % rng.randrange(500)])
                              for _ in range(80)) for _ in range(60))]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in log_probabilities(docs, F.col("doc_id") % 7 != 2).collect()}
    counts = Counter()
    for i, t in enumerate(texts):
        if i % 7 != 2:
            counts.update([*tokens(t), "\n"])
    total = sum(counts.values())
    for i, t in enumerate(texts):
        own = [*tokens(t), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base)
    held_out = [i for i in range(len(ODD), len(texts)) if i % 7 == 2]
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


@pytest.mark.parametrize("order, chunk, span", [(2, 1 << 20, 1 << 23), (2, 300, 2000), (3, 500, 1000), (4, 1, 10_000)])
def test_log_probabilities_use_every_run(spark, monkeypatch, order, chunk, span):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", chunk)
    monkeypatch.setattr(blocks, "RANGE_BYTES", span)
    rng = random.Random(6)
    texts = [*ODD, *(" ".join(f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(50)) for _ in range(70))]
    texts += texts[-9:]
    scores = log_probabilities(documents(spark, texts), F.col("doc_id") % 7 != 2, order)
    got = {r.doc_id: r.score for r in scores.collect()}
    runs = Counter()  # a text starts after the end of another
    for i, t in enumerate(texts):
        if i % 7 != 2:
            own = ["\n", *tokens(t), "\n"]
            runs.update(tuple(own[a:b]) for b in range(2, len(own) + 1) for a in range(max(0, b - order), b))
    words = {w[0]: n for w, n in runs.items() if len(w) == 1}
    total, once, twice = sum(words.values()), *(sum(n == k for n in words.values()) for k in (1, 2))
    discount, strength = once / (once + 2 * twice), language_model.STRENGTH
    for i, t in enumerate(texts):
        own, want = ["\n", *tokens(t), "\n"], 0.0
        for b in range(2, len(own) + 1):
            p = ((words[own[b - 1]] - discount) if own[b - 1] in words else discount * len(words)) / total
            for a in range(b - 2, max(-1, b - order - 1), -1):
                context = words["\n"] if own[a:b - 1] == ["\n"] else runs[tuple(own[a:b - 1])]
                p = (runs[tuple(own[a:b])] + strength * p) / (context + strength)
            want += math.log10(p)
        assert got[i] == pytest.approx(want)


def test_personal_data_positions(spark):
    texts = [*ODD, "😀 write to ann@example.com, or bob@mail.example.org.", "10.0.0.1 and 10.0.0.999 é 010.1.1.255",
             "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "call +1 (415) 555-2671 now"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found if s.strict]
           for r in personal_data(documents(spark, texts)).collect()}
    named = {i: [(k, texts[i][a:b]) for k, a, b in spans] for i, spans in got.items() if spans}
    n = len(ODD)
    assert set(got) == set(range(len(texts)))
    assert named == {n: [("email", "ann@example.com"), ("email", "bob@mail.example.org")],
                     n + 1: [("ip", "10.0.0.1"), ("ip", "010.1.1.255")], n + 2: [("card", "4111 1111 1111 1111")],
                     n + 3: [("phone", "+1 (415) 555-2671")]}


def test_licence_notices(spark):
    filler = " ".join(prose(1, 300))
    texts = [*ODD, f"{filler} Released under the MIT License. {filler}", "Licensed under the Apache License, Version 2.0.",
             f"released under the mit {filler}"]
    got = {(r.doc_id, r.license) for r in license_notices(documents(spark, texts), notices(spark)).collect()}
    assert got == {(len(ODD), "MIT"), (len(ODD) + 1, "Apache-2.0")}


def test_whole_licences_and_headers(spark):
    filler = " ".join(prose(1, 300))
    folder = Path(licenses.__file__).with_name("license_texts")
    whole = {path.stem: path.read_text("utf-8") for path in folder.glob("*.txt")}
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} "
           "Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n"
           "# (at your option) any later version.\n")
    texts = {**{f"{filler}\n{text}\n{filler}": name for name, text in whole.items()},
             f'{filler} Licensed under the Apache License, Version 2.0 (the "License"); {filler}': "Apache-2.0",
             f"{filler} Released under the MIT License {filler}": "MIT",
             gnu.format("General", 3) + filler: "GPL-3.0", gnu.format("General", 2) + filler: "GPL-2.0",
             gnu.format("Lesser General", 3) + filler: "LGPL-3.0", gnu.format("Affero General", 3) + filler: "AGPL-3.0"}
    got = {(r.doc_id, r.license) for r in license_notices(documents(spark, list(texts)), notices(spark)).collect()}
    assert len(whole) == 11 and got == set(enumerate(texts.values()))


def test_leaked_items(spark):
    items = [" ".join(prose(100 + i, 20 + i)) for i in range(10)] + ["too short", None]
    edited = items[4].split()
    edited[0] = "changed"
    texts = [*ODD, *(" ".join([*prose(i, 200), items[i], *prose(i + 50, 200)]) for i in range(4)), " ".join(edited),
             " ".join(prose(7, 500))]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaked_items(documents(spark, texts), table).collect()}
    assert got == {(len(ODD) + i, i) for i in range(5)}


def test_edited_items_that_repeat_or_share_passages(spark):
    item, shared = prose(1, 59, 10**6), prose(2, 30, 10**6)
    others = [shared + prose(10 + i, 30, 10**6) for i in range(4)]
    texts = []
    for words in (item, others[0]):
        edited = [*words]
        edited[len(shared) // 2 if words is not item else 29] = "changed"
        texts.append(" ".join([*prose(5, 100), *edited, *prose(6, 100)]))
    table = spark.createDataFrame(list(enumerate(map(" ".join, [item, item, *others]))), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in leaked_items(documents(spark, texts), table).collect()}
    assert set(got) == {(0, 0), (0, 1), (1, 2)}
    assert got[0, 0] == pytest.approx(50 / 60)


def test_leaked_items_right_at_the_threshold(spark):
    items = [" ".join(prose(1000 + i, 14)) for i in range(200)]
    texts = [" ".join(item.split()[:12]) for item in items]  # 8 of 10 shingles
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaked_items(documents(spark, texts), table).collect()}
    assert got == {(i, i) for i in range(200)}


def test_language_of_held_out_texts(spark):
    english = "the weather was fine and they walked along the river with their friends before dinner".split()
    german = "das wetter war schön und sie gingen mit ihren freunden vor dem essen am fluss entlang".split()
    rng = random.Random(2)
    texts = [" ".join(rng.sample(w, 9)) for _ in range(60) for w in (english, german)] + ODD
    langs = ["en", "de"] * 60 + [None] * len(ODD)
    got = {r.doc_id: r for r in languages(documents(spark, texts, langs), F.col("doc_id") % 4 != 2).collect()}
    assert all(got[i].language == langs[i] for i in range(120))
    assert [got[120 + i].language for i in (0, 1, 2, 6, 7, 8)] == ["und"] * 6
    assert all(0 <= r.score <= 1 for r in got.values())


@pytest.mark.parametrize("operator, column, marked, flag", [
    (toxicity, "toxic", "you vile rotter", 1), (quality, "quality", "BUY!!! NOW!!! $$$", 0)])
def test_classifiers_on_held_out_texts(spark, operator, column, marked, flag):
    texts = [" ".join([*prose(i, 40), *([marked] * (i % 4 == 0))]) for i in range(400)] + ODD
    labels = spark.createDataFrame([(i, flag if i % 4 == 0 else 1 - flag) for i in range(400)] + [(401, None)],
                                   f"doc_id long, {column} int")
    got = {r.doc_id: r for r in operator(documents(spark, texts), labels, F.col("doc_id") % 5 != 0).collect()}
    right = sum(got[i].predicted == (flag if i % 4 == 0 else 1 - flag) for i in range(0, 400, 5))
    assert right >= 76 and len(got) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())


def test_rare_toxic_texts_with_rare_and_short_words(spark):
    # Insults made up for the test; each stands in a few of 20 toxic texts among 10,000.
    insults = ["vile", "rotter", "oaf", "git"]
    toxic = {i * 500 + 1: f"you {insults[i % 4]}" for i in range(20)}
    texts = [" ".join([*prose(i, 12), toxic.get(i, "")]) for i in range(10_000)]
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(10_000)], "doc_id long, toxic int")
    held_out = [i for i in toxic if i > 8_000]
    got = toxicity(documents(spark, texts), labels, F.col("doc_id") <= 8_000).filter("predicted = 1").collect()
    assert {r.doc_id for r in got} == set(toxic) and held_out


def test_mild_words_that_are_toxic_together(spark):
    # Made-up words: toxic texts hold six of ten, clean ones two.
    rng = random.Random(5)
    toxic = [rng.random() < 0.3 for _ in range(4000)]
    texts = [" ".join(prose(i, 30) + rng.sample([f"mild{k}" for k in "abcdefghij"], 6 if t else 2)) for i, t in enumerate(toxic)]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity(documents(spark, texts), labels, F.col("doc_id") % 5 != 0).collect()}
    held_out = range(0, 4000, 5)
    assert sum(got[i] == toxic[i] for i in held_out) >= 0.95 * len(held_out)
    assert sum(got[i] for i in held_out if toxic[i]) >= 0.9 * sum(toxic[i] for i in held_out)


def test_quality_that_shows_in_words_alone(spark):
    # Good and bad texts use different made-up words of the same length.
    texts = [" ".join(f"{'ab'[i % 2]}{w:0>4}" for w in prose(i, 30)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    got = quality(documents(spark, texts), labels, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 0.95 * len(got)


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    every = F.lit(True)
    for result in (exact_duplicates(none), near_duplicates(none), pack(none, os.environ["TOKENIZER_DIR"]),
                   log_probabilities(none, every), personal_data(none), languages(none, every),
                   toxicity(none, labels, every), quality(none, labels, every), license_notices(none, notices(spark)),
                   leaked_items(none, spark.createDataFrame([], "item_id long, text string"))):
        assert result.count() == 0
