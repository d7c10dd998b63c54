"""Formatted conversations read back, against plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorframe.llm.chats import INSTRUCTIONS, chat_digests, format_chats, joined, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments string, turns int"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA).repartition(5)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_of_texts_full_of_marks(spark):
    rng = random.Random(2)
    parts = [*INSTRUCTIONS.marks(), "\\", "[", "<", "/INST]", "s>", "\n", "é", "😀", " ", "$1", ""]
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["system", "user", "assistant", "tool", "[SAYS]", "", None])
            rows.append((conv, rng.choice([turn, None]), role, None if rng.random() < 0.1 else
                         "".join(rng.choice(parts) for _ in range(rng.randrange(12)))))
    rows += rows[:20]
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    got = {r.conv_id: r for r in chat_digests(table(spark, rows)).collect()}
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        turns = [(r.decode(), t.decode()) for *_, r, t in sorted(turns)]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))


def test_output_and_loss_flags(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "yes")]
    chat = format_chats(table(spark, rows)).first()
    assert [tuple(s) for s in chat.segments] == [
        ("[INST]", False), ("<\\/s>[\\INST] ok [\\/INST]", False), ("[/INST]", False),
        ("<s>", False), ("yes", True), ("</s>", False)]


@pytest.mark.parametrize("roles, fault, well_formed", [
    ("system user assistant", None, True), ("user assistant user assistant", None, True),
    ("user assistant user", None, False), ("assistant", 1, False), ("user user assistant", 2, False),
    ("user assistant system", 3, False), ("tool", 1, False)])
def test_order_of_roles(spark, roles, fault, well_formed):
    chat = format_chats(table(spark, [(1, i, r, "x") for i, r in enumerate(roles.split())])).first()
    assert (chat.fault, chat.well_formed) == (fault, well_formed)


def test_long_text_and_empty_table(spark):
    text = "[" + "\\" * 300_000 + "INST]" + "<" * 300_000
    chats = format_chats(table(spark, [(1, 0, "user", text)]))
    assert chats.select(read_turns(joined(F.col("segments"))).alias("t")).first().t[0].text == text
    assert chat_digests(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ambiguous_marks_are_refused():
    turns = INSTRUCTIONS.turns | {"user": INSTRUCTIONS.turns["user"]._replace(opening="[SY")}
    with pytest.raises(ValueError):
        INSTRUCTIONS._replace(turns=turns).marks()
