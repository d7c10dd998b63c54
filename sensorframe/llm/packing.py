"""Best-fit packing of documents into fixed-length token sequences.

Packing is hierarchical. Every partition tokenises its documents and packs the
pieces best-fit, longest first. Sequences that are nearly full are final. The
underfull rest, a small share of all pieces, moves on as items: they gather in
ever fewer partitions, where whole sequences are merged by best fit again. A
partition of a later round holds at most ``ITEMS_PER_TASK`` items, so no task
grows with the input.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.tables import settled

END_ID = 2
ITEMS_PER_TASK = 100_000
_BATCH = 50_000
# How the vocabulary splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoder(folder: str, name: str):
    """Function from a text to its token ids.

    The merge ranks beside the tokenizer file give the same ids about five
    times faster. Texts that exceed their pattern's stack (millions of blanks
    in a row) go through the tokenizer file itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    marks = {t.content: i for i, t in plain.get_added_tokens_decoder().items()}
    fast = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=marks)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)
    return encode


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Pack items longest first, each into the fullest bin that has room.

    Returns the bin and the place of every item, and the fill of every bin.
    """
    bins, places, fills = [0] * len(sizes), [0] * len(sizes), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin with room r is open
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], places[item] = chosen, fills[chosen]
        fills[chosen] += size
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins, places, fills


def _pieces(capacity: int, folder: str, name: str):
    """Tokenise a partition, cut long documents and pack its pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(folder, name)
        docs, numbers, starts, lengths, sums = [], [], [], [], []
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), END_ID).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for number, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                    docs.append(doc)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
        bins, places, fills = best_fit(lengths, capacity)
        first = TaskContext.get().partitionId() << 32
        bins = np.array(bins, np.int64)
        filled = np.array(fills, np.int64)[bins]
        for i in range(0, len(docs), _BATCH):
            j = slice(i, i + _BATCH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[j], pa.int64()), pa.array(numbers[j], pa.int32()), pa.array(starts[j], pa.int64()),
                 pa.array(lengths[j], pa.int64()), pa.array(sums[j], pa.int64()), pa.array(bins[j] + first),
                 pa.array(places[j], pa.int64()), pa.array(filled[j])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "bin", "place", "fill"])
    return run


_ITEM = "fill long, bins array<long>, bases array<long>"


def _merge(capacity: int):
    """Pack underfull sequences as items; a merged sequence lists the bins it holds and where."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [row for batch in batches for row in batch.to_pylist()]
        items.sort(key=lambda row: (row["fill"], row["bins"]))
        bins, places, fills = best_fit([row["fill"] for row in items], capacity)
        merged = [{"fill": fill, "bins": [], "bases": []} for fill in fills]
        for row, to, place in zip(items, bins, places):
            merged[to]["bins"] += row["bins"]
            merged[to]["bases"] += [base + place for base in row["bases"]]
        if merged:
            yield pa.RecordBatch.from_pylist(merged, schema=pa.schema(
                [("fill", pa.int64()), ("bins", pa.list_(pa.int64())), ("bases", pa.list_(pa.int64()))]))
    return run


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, slack: int = 4,
         tokenizer: str = "byte_bpe_50k") -> DataFrame:
    """Place every token of every document in a sequence of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its token ids and an end id; a null or empty text is the end id
    alone. Only documents longer than a sequence are cut, into full pieces
    after a first one that may be shorter. Sequences with at most ``slack``
    free tokens count as full. Returns one row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id and offset. An empty table gives no rows;
    repeated rows are packed as often as they come.
    """
    pieces = settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(capacity, tokenizer_dir, tokenizer),
        "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, place long, fill long"))

    underfull = F.col("fill") < capacity - slack
    items = pieces.filter((F.col("place") == 0) & underfull).select(
        "fill", F.array("bin").alias("bins"), F.array(F.lit(0).cast("long")).alias("bases"))
    done, count = None, items.count()
    while count:
        tasks = -(-count // ITEMS_PER_TASK)
        items = settled(items.repartition(tasks).mapInArrow(_merge(capacity), _ITEM))
        full = items.filter(~underfull)
        done = full if done is None else done.union(full)
        items = items.filter(underfull)
        left = items.count()
        if tasks == 1 or left > 0.98 * count:  # one task saw all, or nothing more fits together
            done, left = done.union(items), 0
        count = left
    if done is None:
        return pieces.select("doc_id", "piece", "start", "length", "ids_crc32",
                             F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))
    moved = (done.filter(F.size("bins") > 1)
             .select(F.col("bins")[0].alias("sequence"), F.explode(F.arrays_zip("bins", "bases")).alias("at"))
             .select("sequence", F.col("at.bins").alias("bin"), F.col("at.bases").alias("base")))
    return pieces.join(moved, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("sequence", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("base", F.lit(0))).alias("offset"))
