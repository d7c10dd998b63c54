"""Phrases whose words occur together more often than chance has it.

Every word opens one window of up to five words of its piece of text, padded
where the piece ends. Only these windows are counted; a ROLLUP over their word
columns then sums them to the counts of all shorter phrases, down to single
words and whole languages.

Long windows hardly ever repeat, so a first pass finds out which runs of words
are frequent, and windows are padded from where their beginning is too rare for
any phrase. For that, tasks exchange sorted blocks of short hashes instead of
words, and learn of the frequent ones through a bitmap of fixed size. Runs that
share a hash or a bit make a window longer than need be and change no count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm import blocks
from sensorframe.llm.blocks import packed, unpacked
from sensorframe.llm.tables import settled
from sensorframe.llm.words import BLANK, Words, hashed_words, mix, tallies

LONGEST = 5        # words of a phrase
BITMAP_BITS = 28   # the bitmap of frequent runs takes 2^28 bits, 32 MB
HELD = 5_000_000   # runs that a task counts at once
WINDOWS_HELD = 1_000_000  # windows that a task merges at once
ROWS_SENT = 1 << 14       # windows of a batch that a task hands over
TOP_GROUPS = 64    # parts in which each language's best phrases are sought first
LANGUAGES_SENT = 100_000  # totals of so many languages at most go to every task; more are joined by key
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
_APART = BLANK | _BREAK
_NEXT = np.uint64(0xD1342543DE82EF95)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of each slice of a batch, and the text, the language and the piece of each word."""
    langs = batch.column("lang").dictionary_encode()
    codes = langs.indices.to_numpy()
    names = np.array([int.from_bytes(hashlib.blake2b(n.as_py().encode(), digest_size=8).digest())
                      for n in langs.dictionary], np.uint64)
    for part in hashed_words(batch.column("text"), blank=_APART):
        if len(part.hashes):
            text = np.repeat(np.arange(part.count), np.diff(part.bounds))
            yield part, part.first + text, names[codes[part.first + text]], np.cumsum(_BREAK[part.data])[part.starts]


def _runs(words: np.ndarray, text: np.ndarray, lang: np.ndarray, piece: np.ndarray
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one to five words: the key of the run that starts at each word, and whether one piece holds it."""
    key, whole = mix(words ^ lang), np.ones(len(words), bool)
    yield key, whole
    for k in range(1, min(LONGEST, len(words))):
        key = mix(key[:-1] * _NEXT + words[k:])
        yield key, (text[k:] == text[:-k]) & (piece[k:] == piece[:-k])


def _count(bits: int, spans: int):
    """Blocks of distinct keys, in order and by range, with their counts."""
    edges = np.array([(i << bits) // spans for i in range(spans)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (np.concatenate([key[whole] >> np.uint64(64 - bits) for key, whole in _runs(part.hashes, *where)])
                for batch in batches for part, *where in _slices(batch))
        for found, n in tallies(keys, HELD):
            cuts = np.append(np.searchsorted(found, edges), len(found))
            for span in np.flatnonzero(np.diff(cuts)).tolist():
                own = slice(cuts[span], cuts[span + 1])
                yield pa.RecordBatch.from_pylist([{
                    "span": span, "size": cuts[span + 1] - cuts[span], "n": packed(n[own] - 1),
                    "keys": packed(np.diff(found[own], prepend=edges[span]))}], pa.schema(
                        {"span": pa.int64(), "size": pa.int64(), "n": pa.binary(), "keys": pa.binary()}))
    return run


def _marks(least: int, bits: int, spans: int):
    """Words of the bitmap that hold a frequent run of one range."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        low = np.uint64((rows[0]["span"] << bits) // spans)
        keys, at = np.unique(np.concatenate([low + np.cumsum(unpacked(r["keys"], r["size"])) for r in rows]),
                             return_inverse=True)
        sums = np.bincount(at, np.concatenate([unpacked(r["n"], r["size"]) + np.uint64(1) for r in rows]))
        place = _place(keys[sums >= least] << np.uint64(64 - bits))
        words, first = np.unique(place >> np.uint64(6), return_index=True)
        marks = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), first) if len(first) else words
        return pa.table({"at": pa.array(words.view(np.int64)), "bits": pa.array(marks.view(np.int64))})
    return run


def _place(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - BITMAP_BITS)


def _frequent(docs: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """Bitmap of the runs that occur ``least`` times or more, and the bits of their keys."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # With so many bits, few runs share a key with another one.
    bits, spans = min(64, max(BITMAP_BITS, 10 + size.bit_length())), 1 + size // blocks.RANGE_BYTES
    marks = (docs.mapInArrow(_count(bits, spans), "span long, size long, n binary, keys binary").groupBy("span")
             .applyInArrow(_marks(least, bits, spans), "at long, bits long").toArrow())
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    np.bitwise_or.at(bitmap, marks.column("at").to_numpy(), marks.column("bits").to_numpy())
    return bitmap.view(np.uint64), bits


def _merged(parts: list[tuple[np.ndarray, pa.RecordBatch]]) -> tuple[np.ndarray, pa.RecordBatch]:
    """One row per key, with the sum of its counts."""
    keys, first, at = np.unique(np.concatenate([key for key, _ in parts]), return_index=True, return_inverse=True)
    rows = pa.concat_batches([rows for _, rows in parts])
    n = np.bincount(at, rows.column("n").to_numpy()).astype(np.int64)
    columns = [column.take(pa.array(first)) for column in rows.columns[:-1]]
    return keys, pa.RecordBatch.from_arrays([*columns, pa.array(n)], names=rows.schema.names)


def _windows(bitmap: np.ndarray, bits: int):
    """Longest windows with their counts; a rare word's window is all padding.

    Tasks merge equal windows before they hand them over, so that few rows with
    words leave Python.
    """
    kept = np.uint64(2 ** 64 - 2 ** (64 - bits))

    def found(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        langs = batch.column("lang")
        for part, text, lang, piece in _slices(batch):
            # Padding alone is told apart by language.
            size, window = np.zeros(len(text), np.int64), lang.copy()
            for k, (key, whole) in enumerate(_runs(part.hashes, text, lang, piece)):
                place = _place(key & kept)
                marked = (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                longer = np.flatnonzero(whole & marked & (size[:len(key)] == k))
                size[longer], window[longer] = k + 1, key[longer]
            keys, at, n = np.unique(window, return_index=True, return_counts=True)
            # Words and the gaps between them are the elements of one string array.
            edges = np.append(np.stack((part.starts, part.ends), axis=1).ravel(), len(part.data)).astype(np.int32)
            strings = pa.StringArray.from_buffers(
                len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(part.data)))
            columns = [strings.take(pa.array(2 * (at + k), mask=size[at] <= k)).fill_null("") for k in range(LONGEST)]
            yield keys, pa.RecordBatch.from_arrays([langs.take(pa.array(text[at])), *columns, pa.array(n)],
                                                   names=["lang", *WORDS, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0

        def sent(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(rows), ROWS_SENT):
                yield rows.slice(start, ROWS_SENT)

        for part in (part for batch in batches for part in found(batch)):
            parts.append(part)
            waiting += len(part[0])
            if waiting >= WINDOWS_HELD:
                parts = [_merged(parts)]
                if 2 * len(parts[0][0]) > WINDOWS_HELD:
                    yield from sent(parts.pop()[1])
                waiting = sum(len(keys) for keys, _ in parts)
        if parts:
            yield from sent(_merged(parts)[1])
    return run


def _counted_windows(docs: DataFrame, least: int) -> DataFrame:
    """Windows with their counts, merged within each task.

    Every task hands over each window that it meets. There are more of them in
    more text, so tasks must not become more as well: each core runs one.
    """
    bitmap, bits = _frequent(docs, least)
    columns = ", ".join(f"{w} string" for w in WORDS)
    return (docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(_windows(bitmap, bits), f"lang string, {columns}, n long"))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Count all phrases of one to five words that occur ``least`` times in a language.

    Returns lang, words (array) and f. The row without words counts all words of
    the language, whatever their number.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    windows = _counted_windows(docs, least).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    totals = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed"))
    # Columns that ROLLUP summed over are null; those that end in padding repeat a shorter phrase.
    words = F.filter(F.array(*WORDS), lambda w: w.isNotNull())
    whole = F.col("summed") == 2 ** LONGEST - 1
    return (totals.filter(F.col("lang").isNotNull() & (whole | (F.col("f") >= least)))
            .select("lang", words.alias("words"), "f").filter(~F.array_contains("words", "")))


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def _exact(column: str, digits: int) -> Column:
    return F.col(column).cast(f"decimal({digits},0)")


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by how much their words attract each other.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. Null texts are
    empty, a null language is ``und``. Words are lower-cased (A-Z) and parted by
    blanks and tabs; phrases don't reach over punctuation or line ends. Phrases of
    two to five words that occur ``least`` times are cut in two where their parts
    attract each other least: a phrase that occurs a times, in n words, whose parts
    occur l and r times, scores floor(1000 a n / (l r)). The earliest of equal cuts
    counts. Phrases that only occur inside a longer one are left out. Returns lang,
    rank, phrase, a, l, r, n and score; equal scores go by a, then by the phrase's
    bytes. Repeated rows count each time. Without frequent phrases there are no rows.
    """
    counts = settled(phrase_counts(docs, least))
    phrases = counts.filter(F.size("words") > 0).select("lang", _text(F.col("words")).alias("phrase"), "f")
    found = counts.filter(F.size("words") > 1)
    cut, size = F.col("cut"), F.size("words")
    cuts = (found.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("lang", _text(F.col("words")).alias("phrase"), "a", "cut",
                    _text(F.slice("words", F.lit(1), cut)).alias("first"),
                    _text(F.slice("words", cut + 1, size - cut)).alias("rest")))
    totals = counts.filter(size == 0).select("lang", F.col("f").alias("n"))
    if totals.count() <= LANGUAGES_SENT:
        totals = F.broadcast(totals)
    parts = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
             .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
             .join(totals, "lang"))
    together = (F.lit(1000).cast("decimal(4,0)") * _exact("a", 16)).cast("decimal(19,0)") * _exact("n", 18)
    scored = (parts.withColumn("together", together).withColumn("apart", _exact("l", 18) * _exact("r", 18))
              .withColumn("score", F.expr("together div apart"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "l", "r", "a", "n")).alias("s"))
              .select("lang", "phrase", "s.*"))
    # A longer phrase that is as frequent has one of one word more in between.
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    longer = (found.filter(size > 2).select("lang", "f", inner.alias("words"))
              .groupBy("lang", _text(F.col("words")).alias("phrase")).agg(F.max("f").alias("within")))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter("within is null or within < a")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(TOP_GROUPS))
    first = kept.withColumn("group", group).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).filter(F.col("place") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
