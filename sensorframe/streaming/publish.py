"""Washing readings published as device messages while they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorframe.config import run_dir
from sensorframe.plans.devices import washer_messages
from sensorframe.sources.tables import stream_table
from sensorframe.streaming.sinks import Sink, read_sink, run_available, table_sink

MESSAGES = ("reading_id bigint, device_type string, device_id string, event_type string, format string, "
            "payload string")


def start_publishing(readings: DataFrame, out: str, sink: Sink | None = None) -> StreamingQuery:
    """Publish ``readings``, a stream of washing readings from any source, each reading once.

    Messages go to ``sink``, or else as JSON lines to a table below ``out``. Each
    carries its ``reading_id``, by which receivers can drop what a sink without
    overwriting repeats after a restart.
    """
    sink = sink or table_sink(f"{out}/messages", "json")
    return (washer_messages(readings.dropDuplicates(["reading_id"])).writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())


def read_published(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/messages", f"{MESSAGES}, batch long", "json")


def device_event_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish every washing reading as a stream of messages; return them read back."""
    out = run_dir(spark, "device_event_publish")
    run_available(start_publishing(stream_table(spark, base, "washing_readings"), out))
    return read_published(spark, out)
