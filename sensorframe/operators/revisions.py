"""One row per key: latest revisions, first deliveries.

A document's revision text is ``<number>-<hash>``; the latest revision has
the largest number, ties broken by the larger text. Selection is a grouped
``max`` over a (number, text, row) struct: map-side partial aggregation keeps
one candidate per document per task, so hot documents or sensors cost no
extra shuffle.

Tables that grow by batches are kept as they arrive (``streaming.sinks``), and
the same selection on reading gives their current rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def revision_number(rev: str = "rev") -> Column:
    return F.substring_index(F.col(rev), "-", 1).try_cast("long")


def pick_one(df: DataFrame, key: str | list[str], order: Sequence[Column], keep: str = "max") -> DataFrame:
    """One row per ``key``: the row with the largest (``keep='max'``) or
    smallest (``keep='min'``) value of the ``order`` columns."""
    cols = df.columns
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*cols).alias("_row"))
    best = F.max(packed) if keep == "max" else F.min(packed)
    return df.groupBy(key).agg(best.alias("_b")).select("_b._row.*")


def latest_revision(df: DataFrame, key: str = "doc_id", rev: str = "rev") -> DataFrame:
    """One row per key: the row of its latest revision."""
    return pick_one(df, key, [revision_number(rev), F.col(rev)], "max")
