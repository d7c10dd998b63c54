"""Restartable ingestion streams.

* Device messages: each micro-batch is validated; invalid rows go to a
  quarantine sink with their raw payload, valid rows are parsed and stored.
* Washing readings: new files are read with the declared schema and stored.

Every batch is a partition of its table under the batch's number, so a replayed
batch replaces itself. Batches drop their own repeats; those across batches are
dropped on reading, which takes one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorframe.config import run_dir
from sensorframe.functions.json_fields import number_at, parse_payload, payload_reason
from sensorframe.plans.devices import EVENTS, first_delivery
from sensorframe.sources.tables import SCHEMAS, stream_table
from sensorframe.streaming.sinks import read_sink, run_available, write_batch

CLEAN_COLUMNS = ["msg_id", "received_at", "published_at", "device_id", "device_type",
                 "event_type", "temp", "humidity", "temperature", "hardness", "flowrate",
                 "x", "y", "z", "longitude", "latitude"]
_FIELDS = {"temp": "$.d.temp", "humidity": "$.d.humidity", "temperature": "$.d.temperature",
           "hardness": "$.d.hardness", "flowrate": "$.d.flowrate", "x": "$.d.x", "y": "$.d.y",
           "z": "$.d.z", "longitude": "$.d.location.longitude",
           "latitude": "$.d.location.latitude"}


def parse_events(events: DataFrame) -> DataFrame:
    """Messages with their payload's numbers, and the ``reason`` why it is no valid one ('ok' if it is)."""
    value = F.col("_value")
    return events.withColumn("_value", parse_payload("payload")).select(
        "*", payload_reason("payload", value).alias("reason"),
        *[number_at(value, path).alias(name) for name, path in _FIELDS.items()]).drop("_value")


def start_event_ingest(events: DataFrame, out: str) -> StreamingQuery:
    """Ingest ``events``, a stream of device messages from any source, into tables below ``out``."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = parse_events(batch).persist()
        write_batch(tagged.where("reason != 'ok'").select(*batch.columns, "reason"), f"{out}/quarantine", batch_id)
        valid = tagged.where("reason = 'ok'").select(*CLEAN_COLUMNS)
        write_batch(first_delivery(valid), f"{out}/clean", batch_id)
        tagged.unpersist()

    return (events.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", f"{out}/checkpoint")
            .trigger(availableNow=True).start())


def read_clean_events(spark: SparkSession, out: str) -> DataFrame:
    return first_delivery(read_sink(spark, f"{out}/clean")).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_sink(spark, f"{out}/quarantine")


def device_event_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest every message file until drained; return the clean table."""
    out = run_dir(spark, "device_event_ingest")
    run_available(start_event_ingest(stream_table(spark, base, EVENTS), out))
    return read_clean_events(spark, out)


def washing_files(spark: SparkSession, landing: str) -> DataFrame:
    """Stream of the readings in all files below ``landing``."""
    return (spark.readStream.schema(SCHEMAS["washing_readings"])
            .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(landing))


def ingest_washing_files(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Append readings from new files in ``landing`` to the table at ``table``,
    and stop when the files present are drained."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(["reading_id"]), table, batch_id)

    run_available(washing_files(spark, landing).writeStream.foreachBatch(each_batch)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """The readings, each once, whichever batches brought it."""
    return read_sink(spark, table).dropDuplicates(["reading_id"])
