"""Rule-based cleaning that keeps missing values.

A row is dropped only where a rule is certainly broken: comparisons with a
null are unknown and keep the row, so ``~coalesce(violation, false)``. All
rules fuse into one predicate evaluated in the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import valid_or_null

Bounds = tuple[float | None, float | None]

# Plausible ranges of a health examination; rows outside them are
# recording errors. (low, high) are inclusive; None leaves a side open.
HEALTH_RULES: dict[str, Bounds] = {
    "weight": (38, None),
    "ap_hi": (50, 300),
    "ap_lo": (50, 130),
}

HEALTH_FEATURES = ["age_year", "gender", "height", "weight", "ap_hi", "ap_lo",
                   "cholesterol", "gluc", "smoke", "alco", "active"]
HEALTH_NUMERIC = HEALTH_FEATURES + ["cardio"]


def violation(rules: Mapping[str, Bounds]) -> Column:
    """True where some rule is broken; null where a compared value is missing."""
    parts = []
    for name, (lo, hi) in rules.items():
        c = F.col(name)
        if lo is not None:
            parts.append(c < F.lit(lo))
        if hi is not None:
            parts.append(c > F.lit(hi))
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def clean_ranges(df: DataFrame, rules: Mapping[str, Bounds]) -> DataFrame:
    """Drop rows where a rule is certainly broken; keep nulls and NaNs."""
    return df.where(~F.coalesce(violation(rules), F.lit(False)))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(valid_or_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def days_to_years(c: str) -> Column:
    """Whole years in a number of days, rounded down."""
    return F.floor(F.col(c) / F.lit(365)).cast("int")


def clean_health(df: DataFrame) -> DataFrame:
    """Clean health examinations: NaN to null, drop impossible measurements,
    replace age in days by ``age_year``."""
    cleaned = clean_ranges(nan_to_null(df), HEALTH_RULES)
    cols = [days_to_years("age").alias("age_year") if c == "age" else F.col(c)
            for c in df.columns]
    return cleaned.select(*cols)
