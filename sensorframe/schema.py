"""Declared schemas of the text exports read by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)


def cardio_csv_schema() -> StructType:
    """Health examinations as exported to a semicolon CSV with a header."""
    ints = ["gender", "height"]
    fields = [StructField("id", LongType()), StructField("age", IntegerType())]
    fields += [StructField(c, IntegerType()) for c in ints]
    fields.append(StructField("weight", DoubleType()))
    fields += [StructField(c, IntegerType()) for c in
               ["ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active", "cardio"]]
    return StructType(fields)


def sonar_csv_schema(width: int = 60) -> StructType:
    """Headerless sonar line: ``width`` band energies, then the label."""
    fields = [StructField(f"e{i}", DoubleType()) for i in range(width)]
    fields.append(StructField("label", StringType()))
    return StructType(fields)
