"""Small Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid(c: ColumnOrName) -> Column:
    """True when a value is present: not null and not NaN.

    ``isNotNull`` reaches the Parquet scan as a pushed filter, which
    ``dropna`` does not.
    """
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def valid_or_null(c: ColumnOrName) -> Column:
    """The value when valid, else null (NaN becomes null)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def hash_unit(key: ColumnOrName, seed: int = 42) -> Column:
    """Unsigned 32-bit number from the first 8 hex digits of md5('<seed>:<key>').

    Depends only on the key, so samples and splits built on it are the same
    for any partitioning, row order or re-execution.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_below(key: ColumnOrName, fraction: float, seed: int = 42) -> Column:
    """True when the key's hash falls below ``fraction`` of the 32-bit range."""
    return hash_unit(key, seed) < F.lit(float(fraction) * 4294967296.0)


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86400000000.0)).cast("int"))
