"""Conversations as training text: marked turns with a loss flag per segment.

A template declares how each role's turns are marked, which ones a model learns
from, and in which order roles may speak. The order is a finite-state machine
whose transitions are looked up while the turns are folded from first to last.

Marks that occur inside a text are escaped by a backslash after their first
character, and marks that are escaped already get one more. So a mark in the
output is always a real one, and ``read_turns`` restores every text exactly.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    """Marks around a role's text, and whether a model learns from it."""

    opening: str
    closing: str
    learned: bool = False


class Template(NamedTuple):
    """Marks of each role, and the order in which roles may speak.

    ``order`` maps a state and a role to the next state, starting from
    "start"; conversations are well formed if they end in one of ``ends``.
    Turns of a role without marks of its own carry the role's name between
    ``other.opening`` and ``named``.
    """

    turns: dict[str, Turn]
    other: Turn
    named: str
    order: dict[tuple[str, str], str]
    ends: tuple[str, ...]

    def marks(self) -> list[str]:
        """All control strings. They must be distinguishable from any text around them."""
        marks = [m for t in (*self.turns.values(), self.other) for m in t[:2]] + [self.named]
        clear = all(re.fullmatch(r"[\[<][^\[<\\]+", m) for m in marks)
        if not clear or any(a != b and b.startswith(a) for a in marks for b in marks) or len({*marks}) < len(marks):
            raise ValueError("marks must differ, start with [ or <, hold no further [, < or backslash, "
                             "and none may begin another")
        return marks


INSTRUCTIONS = Template(
    turns={"system": Turn("[SYS]", "[/SYS]"),
           "user": Turn("[INST]", "[/INST]"),
           "assistant": Turn("<s>", "</s>", learned=True)},
    other=Turn("[ROLE]", "[/ROLE]"),
    named="[SAYS]",
    order={("start", "system"): "instructed",
           ("start", "user"): "asked",
           ("instructed", "user"): "asked",
           ("asked", "assistant"): "answered",
           ("answered", "user"): "asked"},
    ends=("answered",))


def _after_first(template: Template) -> str:
    """Pattern for what follows a mark's first character."""
    return "(?=" + "|".join(re.escape(m[1:]) for m in template.marks()) + ")"


def escape(text: Column, template: Template) -> Column:
    """``text`` without any mark in it."""
    return F.regexp_replace(text, r"([\[<])(\\*+)" + _after_first(template), r"$1\\$2")


def unescape(text: Column, template: Template) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([\[<])\\(\\*+)" + _after_first(template), r"$1$2")


def _segments(template: Template):
    def segment(text: Column, learned: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(learned).alias("learned"))

    def turn(t: Column) -> Column:
        text = escape(t["text"], template)
        name = F.concat(F.lit(template.other.opening), escape(t["role"], template), F.lit(template.named))
        out = F.array(segment(name, False), segment(text, template.other.learned),
                      segment(F.lit(template.other.closing), False))
        for role, marks in template.turns.items():
            own = F.array(segment(F.lit(marks.opening), False), segment(text, marks.learned),
                          segment(F.lit(marks.closing), False))
            out = F.when(t["role"] == role, own).otherwise(out)
        return out
    return turn


def _walk(turns: Column, template: Template) -> Column:
    """Final state of the order machine and the place of the first turn it has no transition for."""
    steps = F.create_map(*(F.lit(part) for (state, role), after in template.order.items()
                           for part in (f"{state}\n{role}", after)))

    def step(at: Column, turn: Column) -> Column:
        after = F.try_element_at(steps, F.concat(at["state"], F.lit("\n"), turn["role"]))
        return F.struct(F.coalesce(after, F.lit("broken")).alias("state"), (at["turns"] + 1).alias("turns"),
                        F.coalesce(at["fault"], F.when(after.isNull(), at["turns"] + 1)).alias("fault"))

    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("turns"), F.lit(None).cast("int").alias("fault"))
    return F.aggregate(turns, start, step)


def format_chats(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Format every conversation of ``conversations`` (conv_id, turn, role, text).

    Turns go by ``turn``, nulls first; equal ones by role and text, and repeated
    rows stay. Null roles and texts count as empty. Other columns are ignored. Rows
    without conv_id form one conversation. A whole conversation is one row, so it
    has to fit in memory. Returns conv_id, segments (the output in order, each with
    its text and whether it is learned), well_formed, and fault (the first turn,
    from 1, that the order of roles forbids; null if there is none). Conversations
    out of order are formatted all the same. An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    walked = chats.select("conv_id", F.flatten(F.transform("turns", _segments(template))).alias("segments"),
                          _walk(F.col("turns"), template).alias("end"))
    return walked.select("conv_id", "segments",
                         (F.col("end.fault").isNull() & F.col("end.state").isin(*template.ends)).alias("well_formed"),
                         F.col("end.fault").alias("fault"))


def joined(segments: Column) -> Column:
    """The text of all segments together."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns, as structs of role and text, of a formatted conversation."""
    closing = "|".join(re.escape(t.closing) for t in (*template.turns.values(), template.other))
    pieces = F.split(formatted, closing)

    def turn(piece: Column) -> Column:
        named = F.split(F.substr(piece, F.lit(len(template.other.opening) + 1)), re.escape(template.named))
        role, text = unescape(named[0], template), F.get(named, F.lit(1))
        for name, marks in template.turns.items():
            own = piece.startswith(marks.opening)
            role = F.when(own, F.lit(name)).otherwise(role)
            text = F.when(own, F.substr(piece, F.lit(len(marks.opening) + 1))).otherwise(text)
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, read the output back and digest what it says.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed
    of each turn), loss_chars and loss_sha256 (length and digest of what a model
    learns from), formatted_chars, well_formed and fault.
    """
    chats = format_chats(conversations).withColumn("formatted", joined(F.col("segments")))
    learned = F.transform(F.filter("segments", lambda s: s["learned"]),
                          lambda s: F.struct(unescape(s["text"], INSTRUCTIONS).alias("text")))
    read = chats.select("*", read_turns(F.col("formatted")).alias("turns"), joined(learned).alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "well_formed", "fault")
