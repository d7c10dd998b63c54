"""Declared schemas of the standard tables and their readers.

Each table is stored as Parquet (one file or a folder of files) named
``<name>.parquet`` below a base folder. Reading with a declared schema keeps a
job independent of schema inference and lets the Parquet scan prune columns
and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_LOCATION = _s(("longitude", DoubleType()), ("latitude", DoubleType()))

SCHEMAS: dict[str, StructType] = {
    "devices": _s(
        ("device_id", StringType()), ("device_type", StringType()), ("model", StringType()),
        ("site", StringType()), ("location", _LOCATION), ("firmware", StringType()),
        ("installed_at", TimestampType()), ("retired_at", TimestampType())),
    "device_events": _s(
        ("msg_id", LongType()), ("received_at", TimestampType()), ("published_at", TimestampType()),
        ("device_type", StringType()), ("device_id", StringType()), ("event_type", StringType()),
        ("format", StringType()), ("payload", StringType())),
    "washing_readings": _s(
        ("reading_id", LongType()), ("machine_id", StringType()), ("ts", TimestampType()),
        ("temperature", DoubleType()), ("hardness", DoubleType()), ("flowrate", DoubleType()),
        ("speed", DoubleType()), ("voltage", DoubleType())),
    "shake_docs": _s(
        ("doc_id", StringType()), ("rev", StringType()), ("sensor_id", StringType()),
        ("seq", LongType()), ("class", IntegerType()), ("x", DoubleType()),
        ("y", DoubleType()), ("z", DoubleType())),
    "vibration_runs": _s(
        ("run_id", LongType()), ("device_id", StringType()), ("label", IntegerType()),
        ("started_at", TimestampType()), ("sample_hz", IntegerType())),
    "vibration_samples": _s(
        ("run_id", LongType()), ("n", IntegerType()), ("x", DoubleType()),
        ("y", DoubleType()), ("z", DoubleType())),
    "cardio_records": _s(
        ("id", LongType()), ("age", IntegerType()), ("gender", IntegerType()),
        ("height", IntegerType()), ("weight", DoubleType()), ("ap_hi", IntegerType()),
        ("ap_lo", IntegerType()), ("cholesterol", IntegerType()), ("gluc", IntegerType()),
        ("smoke", IntegerType()), ("alco", IntegerType()), ("active", IntegerType()),
        ("cardio", IntegerType())),
    "sonar_returns": _s(
        ("sample_id", LongType()), ("energies", ArrayType(DoubleType(), True)),
        ("label", StringType())),
    "newswires": _s(
        ("wire_id", LongType()), ("tokens", ArrayType(IntegerType(), True)),
        ("topic", IntegerType())),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    The stream reads every path below ``base`` that matches
    ``<name>*.parquet``, be it one file or a folder of part files. Files added
    later, next to the table or in its folder, arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base.rstrip('/')}/{name}*.parquet")
