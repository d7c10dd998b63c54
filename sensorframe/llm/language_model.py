"""Log-probabilities of texts under a backoff model of words.

The smoothed model is a weighted automaton. Its states are the runs of up to
``order`` - 1 words seen in training, an arc carries the next word, and a
state's failure arc leads to the state without the oldest word, at a weight.
After a context c, the next word w has the chance
(n(c w) + STRENGTH * p(w after shorter c)) / (n(c) + STRENGTH).

All runs of words seen in training count, however rare. No key travels once per
occurrence: a task gathers about 1.5 million tokens in a chunk and sends the
chunk's distinct runs in sorted order, cut into hash ranges. The task of a range
adds up the training counts and answers in the same order. With its answers a
chunk holds every state and arc that its texts can reach, and one pass over its
tokens scores them. Common runs come once per chunk, so no range is hot.

Runs of several words are told apart by as many bits as the corpus needs for one
run in a million to take another one's count; words are told apart by 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm import blocks
from sensorframe.llm.blocks import packed, unpacked
from sensorframe.llm.words import hashed_words, mix

ORDER = 3               # words of the longest run
STRENGTH = 100.0        # tokens that a shorter context counts for
CHUNK_TOKENS = 3 << 19  # tokens that share one automaton
END = np.uint64(0x5EED_0F_7E_47)  # the token after the last word of a text

_NEXT = np.uint64(0xD1342543DE82EF95)
_ROWS = {"chunk": pa.int64(), "part": pa.int32(), "span": pa.int64(), "size": pa.int64(), "keys": pa.binary(),
         "seen": pa.binary(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64())}
_COLUMNS = ("chunk long, part int, span long, size long, keys binary, seen binary, doc_ids array<long>, "
            "lengths array<long>")


class Layout(NamedTuple):
    """How runs are keyed: the longest one, bits of its key, and hash ranges."""

    order: int
    bits: int
    spans: int

    def low(self, part: int, span: int) -> np.uint64:
        """Smallest key of a range for runs of ``part`` words."""
        return np.uint64((span << (self.bits if part > 1 else 64)) // self.spans)


def _table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=pa.schema(list(_ROWS.items())))


class _Chunk(NamedTuple):
    """Tokens of some texts, one after the other, each ending in END."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    def runs(self, layout: Layout) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length of run: its key at every token, and where a text is long enough for it.

        A text starts after the END of another, so a run may begin with that.
        """
        place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        yield self.tokens, place >= 0
        key = self.tokens
        for size in range(2, layout.order + 1):
            key = mix(np.append(END, key[:-1]) * _NEXT + self.tokens)
            yield key >> np.uint64(64 - layout.bits), place >= size - 2


def _chunks(batches: Iterator[pa.RecordBatch], held: int) -> Iterator[tuple[_Chunk, np.ndarray]]:
    """Chunks of about ``held`` tokens with the training mark of each text."""
    parts, waiting = [], 0

    def chunk() -> tuple[_Chunk, np.ndarray]:
        docs, trained, lengths, tokens = (np.concatenate(c) for c in zip(*parts))
        return _Chunk(docs, lengths, tokens), trained

    for batch in batches:
        for part in hashed_words(batch.column("text")):
            tokens = np.insert(part.hashes, part.bounds[1:], END)
            ids, trained = (batch.column(c).slice(part.first, part.count).to_numpy(zero_copy_only=False)
                            for c in ("doc_id", "trained"))
            parts.append((ids, trained, np.diff(part.bounds) + 1, tokens))
            waiting += len(tokens)
            if waiting >= held:
                yield chunk()
                parts, waiting = [], 0
    if parts:
        yield chunk()


def _ask(layout: Layout, held: int):
    """Rows with the distinct runs of each chunk and range, and one with the chunk's tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (chunk, trained) in enumerate(_chunks(batches, held), first):
            learned = np.repeat(trained, chunk.lengths)
            rows = []
            for part, (keys, whole) in enumerate(chunk.runs(layout), 1):
                found, at = np.unique(keys[whole], return_inverse=True)
                seen = np.bincount(at, learned[whole], len(found)).astype(np.uint64)
                edges = np.array([layout.low(part, span) for span in range(layout.spans)])
                cuts = np.append(np.searchsorted(found, edges), len(found))
                for span in np.flatnonzero(np.diff(cuts)).tolist():
                    own = slice(cuts[span], cuts[span + 1])
                    rows.append({"chunk": number, "part": part, "span": span, "size": len(found[own]),
                                 "keys": packed(np.diff(found[own], prepend=edges[span])), "seen": packed(seen[own])})
                if part == 1:
                    rows.append({"chunk": number, "part": 0, "span": number % layout.spans, "size": len(at),
                                 "seen": packed(at), "doc_ids": chunk.doc_ids, "lengths": chunk.lengths})
            yield from _table(rows).to_batches()
    return run


def _answer(layout: Layout):
    """Add up the counts of one range; each chunk's part comes back with the sums for its keys."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [r for r in rows if not r["part"]]
        for part in {r["part"] for r in rows} - {0}:
            asked = [r for r in rows if r["part"] == part]
            keys = np.concatenate([np.cumsum(unpacked(r["keys"], r["size"])) for r in asked])
            _, at = np.unique(keys, return_inverse=True)
            sums = np.bincount(at, np.concatenate([unpacked(r["seen"], r["size"]) for r in asked])).astype(np.uint64)
            ends = np.cumsum([r["size"] for r in asked])
            for r, end in zip(asked, ends):
                # The keys of single words return as well: the chunk's tokens are places among them.
                out.append(r | {"keys": r["keys"] if part == 1 else None, "seen": packed(sums[at[end - r["size"]:end]])})
        return _table(out)
    return run


def _totals(table: pa.Table) -> pa.Table:
    """Tokens, types and types seen once and twice in one range of single words."""
    rows = table.to_pylist()
    keys = np.concatenate([np.cumsum(unpacked(r["keys"], r["size"])) for r in rows])
    _, at = np.unique(keys, return_inverse=True)
    sums = np.bincount(at, np.concatenate([unpacked(r["seen"], r["size"]) for r in rows])).astype(np.int64)
    return pa.table({name: pa.array([int(n)]) for name, n in (
        ("tokens", sums.sum()), ("types", len(sums)), ("once", (sums == 1).sum()), ("twice", (sums == 2).sum()))})


def _traverse(layout: Layout, tokens: int, types: int, discount: float):
    """Score the texts of one chunk, given the training counts of all its runs."""
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["part"], r["span"]))
        own = rows[0]
        words = np.concatenate([layout.low(1, r["span"]) + np.cumsum(unpacked(r["keys"], r["size"]))
                                for r in rows if r["part"] == 1])
        chunk = _Chunk(np.array(own["doc_ids"]), np.array(own["lengths"]),
                       words[unpacked(own["seen"], own["size"]).astype(np.int64)])
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        chance = context = single = None
        for size, (keys, whole) in enumerate(chunk.runs(layout), 1):
            answers = np.concatenate([np.zeros(0), *(unpacked(r["seen"], r["size"]) for r in rows if r["part"] == size)])
            seen = np.zeros(len(keys))
            seen[whole] = answers[np.unique(keys[whole], return_inverse=True)[1]]
            if size == 1:
                single = seen
                chance = np.where(seen > 0, seen - discount, discount * types) / tokens if tokens else np.ones(len(seen))
                # The END before the first text is as frequent as any other.
                ends = seen[starts[0] + chunk.lengths[0] - 1]
            else:
                # From the state of the words before: by its arc if there is one, by its failure arc otherwise.
                chance = np.where(whole, (seen + STRENGTH * chance) / (context + STRENGTH), chance)
            context = np.append(ends if size == 1 else 0.0, seen[:-1])
        sums = {"n_tokens": pa.array(chunk.lengths), "n_known": pa.array(np.add.reduceat(single > 0, starts, dtype=np.int64)),
                "added": pa.array(np.add.reduceat(np.log10(single + 1), starts)),
                "score": pa.array(np.add.reduceat(np.log10(chance), starts))}
        return pa.table({"doc_id": pa.array(chunk.doc_ids)} | sums)
    return run


def log_probabilities(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """Score every text of ``docs`` with a model of the rows where ``training`` holds.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored unless ``training`` reads them. A null, empty or blank text is its end
    token alone. Repeated rows count and are scored each time. ``order`` is the
    longest run of words that the model knows. Returns doc_id, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (add-one model of single
    words) and score (the automaton), both as log10. Without training rows both
    scores are those of an empty vocabulary, 0. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(training, F.lit(False)).alias("trained"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    layout = Layout(order, min(64, 20 + size.bit_length()), 1 + size // blocks.RANGE_BYTES)
    words = texts.filter("trained").mapInArrow(_ask(layout._replace(order=1), CHUNK_TOKENS), _COLUMNS)
    counts = words.filter("part = 1").groupBy("span").applyInArrow(
        _totals, "tokens long, types long, once long, twice long")
    total = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns)).first()
    discount = total.once / (total.once + 2 * total.twice) if total.once and total.twice else 0.5
    asked = texts.mapInArrow(_ask(layout, CHUNK_TOKENS), _COLUMNS)
    answers = asked.groupBy("span").applyInArrow(_answer(layout), _COLUMNS)
    scored = answers.groupBy("chunk").applyInArrow(
        _traverse(layout, total.tokens, total.types, discount),
        "doc_id long, n_tokens long, n_known long, added double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total.tokens).cast("long").alias("train_tokens"),
                         (F.col("added") - F.col("n_tokens") * float(np.log10(total.tokens + total.types + 1)))
                         .alias("base_score"), "score")
