"""Personal data written loosely, and numbers that are none. All names, addresses and numbers are made up."""

from __future__ import annotations

import random
import re

import pytest

from sensorframe.llm.personal_data import personal_data

SCHEMA = "doc_id long, text string, kind string, body string, start int"
STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind: str, body: str) -> bool:
    digits = re.sub("[^0-9]", "", body)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in body.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def found(spark, texts):
    df = spark.createDataFrame([(i, t, "clash", "clash", 0) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    return {r.doc_id: r.found for r in personal_data(df).collect()}


def test_strict_spans_equal_python(spark):
    rng = random.Random(8)
    pieces = ["1", "22", "255", "256", "4111 1111 1111 1111", "5500000000000004", ".", ".", "-", " ", "+", "+1", "(", ")", "@",
              "a", "ann", "b.org", "é", "😀", "\n", "@x.y", "10.0.0.1"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(1500)]
    got = found(spark, texts)
    for i, text in enumerate(texts):
        want = sorted((m.start(), m.end(), kind) for kind, p in STRICT.items() for m in re.finditer(p, text)
                      if passes(kind, m[0]))
        assert sorted((s.start, s.end, s.kind) for s in got[i] if s.strict) == want, text


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(9)
    words = ["the", "river", "is", "wide", "and", "people", "write", "to", "us", "about", "boats", "in", "spring"]
    return lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(5, 30)))


def test_loose_spans_are_added(spark, prose):
    rng = random.Random(10)

    def number(form: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), form)

    loose = {"email": lambda: f"{rng.choice(['ann', 'bo.li', 'c_d'])}{rng.randrange(99)} (at) example.org",
             "phone": lambda: number("(415) 555-01##"), "ip": lambda: f"10[.]{rng.randrange(256)}[.]0[.]{rng.randrange(1, 256)}",
             "card": lambda: "4111.1111.1111.1111"}
    clean = [lambda: f"20{rng.randrange(10, 30)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}",
             lambda: f"{rng.randrange(1, 29):02}.{rng.randrange(1, 13):02}.2026", lambda: number("order 47##-######"),
             lambda: number("version 2.#.1#"), lambda: number("order number 8#######")]
    wanted = [(kind, make()) for kind, make in loose.items() for _ in range(150)]
    texts = [f"{prose()} {body} {prose()}" for _, body in wanted]
    texts += [f"{prose()} {make()} {prose()}" for make in clean for _ in range(150)]
    got = found(spark, texts)
    for kind in loose:
        hits = [any(s.kind == kind and texts[i][s.start:s.end] == body for s in got[i])
                for i, (k, body) in enumerate(wanted) if k == kind]
        assert sum(hits) >= 0.9 * len(hits), kind
    wrong = [texts[i][s.start:s.end] for i in range(len(wanted), len(texts)) for s in got[i]]
    assert len(wrong) <= 0.02 * 750, wrong[:20]
