"""Hourly temperature and humidity per site, kept current by a stream of messages.

A message counts once, at its first delivery, whichever copy comes first. The
stream's state therefore holds, for each message, its first copy so far and
the days on which any copy was received. A batch touches only these days:
their messages are stored by day, and only touched days are counted anew.
When an earlier copy moves a message to another day, both days are touched.

The state grows with the number of messages, for a copy may come at any time; the
RocksDB state store in ``config.RECOMMENDED_CONF`` keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorframe.config import run_dir
from sensorframe.functions.columns import utc_day
from sensorframe.functions.json_fields import number_at, parse_payload
from sensorframe.operators.revisions import pick_one
from sensorframe.plans.devices import EVENTS
from sensorframe.sources.tables import read_table, stream_table
from sensorframe.streaming.sinks import Sink, read_newest, run_available, table_sink

HOUR = 3_600_000_000  # microseconds
TOTALS = ["site", "hour", "n_devices", "n_temp", "mean_temp", "min_temp", "max_temp", "n_humidity", "mean_humidity"]


def _hour(received_at: str) -> Column:
    """The full UTC hour of a time."""
    return F.timestamp_micros(F.floor(F.unix_micros(received_at) / HOUR) * HOUR)


def site_totals(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Totals per ``day``, site and hour of messages that each count once."""
    sites = devices.select("device_id", "site")
    return (messages.where("temp is not null or humidity is not null").join(sites, "device_id", "left")
            .groupBy("day", "site", _hour("received_at").alias("hour")).agg(
                F.count_distinct("device_id").alias("n_devices"), F.count("temp").alias("n_temp"),
                F.avg("temp").alias("mean_temp"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                F.count("humidity").alias("n_humidity"), F.avg("humidity").alias("mean_humidity")))


def start_site_climate(events: DataFrame, devices: DataFrame, out: str, sink: Sink | None = None) -> StreamingQuery:
    """Keep totals per site and hour current while ``events`` stream in.

    ``events`` is a stream of device messages from any source; ``devices`` is the
    registry, read again for each batch. ``sink`` gets all totals of every touched
    ``day``, which replace earlier ones of that day; a day that has lost its last
    message has one row with n_devices 0. Without a sink they go to a table that
    ``read_site_climate`` reads. Messages and the checkpoint lie below ``out``.
    """
    sink = sink or table_sink(f"{out}/totals")
    payload = parse_payload("payload")
    parsed = events.withColumn("d", payload).select(
        "msg_id", "received_at", "device_id", number_at(F.col("d"), "$.d.temp").alias("temp"),
        number_at(F.col("d"), "$.d.humidity").alias("humidity"))
    first = parsed.groupBy("msg_id").agg(
        F.min(F.struct("received_at", "device_id", "temp", "humidity")).alias("first"),
        F.collect_set(utc_day("received_at")).alias("days"))

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        spark, stored = changed.sparkSession, f"{out}/messages"
        copies = changed.select("msg_id", "first.*", F.explode("days").alias("day"), F.lit(batch_id).alias("batch"))
        (copies.hint("rebalance", "day").write.partitionBy("day", "batch")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(stored))
        messages = spark.read.parquet(stored)
        days = [r.day for r in messages.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        once = pick_one(messages.where(F.col("day").isin(days)).drop("batch"), ["day", "msg_id"],
                        [F.col("received_at")], "min").where(utc_day("received_at") == F.col("day"))
        totals = site_totals(once, devices)
        touched = spark.createDataFrame([(day,) for day in days], "day date")
        emptied = touched.join(totals, "day", "left_anti").withColumn("n_devices", F.lit(0).cast("long"))
        sink(totals.unionByName(emptied, allowMissingColumns=True), batch_id)

    return (first.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())


def read_site_climate(spark: SparkSession, out: str) -> DataFrame:
    """The current totals that a stream without a sink of its own keeps below ``out``."""
    return read_newest(spark, f"{out}/totals", "day").where("n_devices > 0").select(*TOTALS)


def site_climate_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Stream all device messages and return the totals per site and hour."""
    out = run_dir(spark, "site_climate_hourly")
    run_available(start_site_climate(stream_table(spark, base, EVENTS), read_table(spark, base, "devices"), out))
    return read_site_climate(spark, out)
