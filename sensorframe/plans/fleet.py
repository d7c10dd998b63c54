"""Jobs for those who run the devices: what each one sends, and when it is in trouble."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.config import run_dir
from sensorframe.operators.asof import latest_known
from sensorframe.operators.ordering import running_sum
from sensorframe.operators.revisions import pick_one
from sensorframe.plans.devices import EVENTS, SAFE_LIMIT, first_delivery, with_temperature
from sensorframe.sources.tables import read_table

# Count of each feed: its table, device column, key and time (documents carry none).
FEEDS = {
    "n_messages": (EVENTS, "device_id", "msg_id", "received_at"),
    "n_readings": ("washing_readings", "machine_id", "reading_id", "ts"),
    "n_documents": ("shake_docs", "sensor_id", "doc_id", None),
    "n_runs": ("vibration_runs", "device_id", "run_id", "started_at"),
}


def device_fleet_activity(spark: SparkSession, base: str) -> DataFrame:
    """What every device sent and when it was last seen, next to its registry entry.

    Silent devices and devices that the registry doesn't know have a row too.
    The result is also the temporary view ``device_fleet_activity``.
    """
    feeds = []
    for count, (table, device, key, time) in FEEDS.items():
        seen = F.col(time) if time else F.lit(None).cast("timestamp")
        feeds.append(read_table(spark, base, table).groupBy(F.col(device).alias("device_id")).agg(
            F.count_distinct(key).alias(count), F.max(seen).alias("last_seen")))
    activity = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
                .groupBy("device_id").agg(*[F.sum(count).alias(count) for count in FEEDS],
                                          F.max("last_seen").alias("last_seen")))
    registry = read_table(spark, base, "devices").select(
        "device_id", F.lit(True).alias("registered"), F.lower(F.trim("device_type")).alias("device_type"), "site",
        "retired_at")
    fleet = registry.join(activity, "device_id", "full").select(
        "device_id", F.coalesce("registered", F.lit(False)).alias("registered"), "device_type", "site",
        *[F.coalesce(count, F.lit(0)).cast("long").alias(count) for count in FEEDS], "last_seen",
        F.coalesce(F.col("last_seen") > F.col("retired_at"), F.lit(False)).alias("after_retirement"))
    fleet.createOrReplaceTempView("device_fleet_activity")
    return fleet


def thermostat_alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Runs of critical temperatures of a device, from the first to the safe message that ends them.

    Messages are told apart by how many safe ones came before: the critical
    ones of an episode and the safe one after it share that number. It is
    counted in time ranges, so a busy device is no single task's work.
    """
    events = with_temperature(read_table(spark, base, EVENTS).select("msg_id", "received_at", "device_id", "payload"))
    once = pick_one(events.drop("payload"), "msg_id", [F.col("received_at")], "min").where("temp is not null")
    # Counting reads the messages several times; payloads are parsed once.
    folder = run_dir(spark, "thermostat_alert_episodes")
    critical = F.col("temp") > SAFE_LIMIT
    once.withColumn("safe", (~critical).cast("long")).write.parquet(folder)
    counted = running_sum(spark.read.parquet(folder), ["received_at", "msg_id"], "safe", ["device_id"], "safe_before")
    at = F.when(critical, F.col("received_at"))
    return counted.groupBy("device_id", "safe_before").agg(
        F.min(F.when(critical, F.struct("received_at", "msg_id")))["msg_id"].alias("first_msg_id"),
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count_if(critical).alias("n_messages"),
        F.max(F.when(critical, F.col("temp"))).alias("max_temp"),
        F.max(F.when(~critical, F.col("received_at"))).alias("recovered_at"),
    ).where("n_messages > 0").drop("safe_before")


def washing_ambient_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Each washing reading with the temperature last reported at its machine's site.

    This tells hot machines from hot rooms. A reading and a message count once; a message
    counts from its first delivery on. The ambient columns are null where the site has
    reported nothing yet.
    """
    sites = read_table(spark, base, "devices").select("device_id", "site")
    readings = (read_table(spark, base, "washing_readings").select("reading_id", "machine_id", "ts", "temperature")
                .dropDuplicates(["reading_id"])
                .join(sites.withColumnRenamed("device_id", "machine_id"), "machine_id", "left"))
    messages = with_temperature(read_table(spark, base, EVENTS)).select("msg_id", "received_at", "device_id", "temp")
    reported = (first_delivery(messages).where("temp is not null").join(sites, "device_id")
                .select("site", "received_at", "msg_id", "temp"))
    return latest_known(readings, reported, "site", "ts", ["received_at", "msg_id"]).select(
        "reading_id", "machine_id", "ts", "temperature", "site", F.col("known.msg_id").alias("ambient_msg_id"),
        F.col("known.received_at").alias("ambient_at"), F.col("known.temp").alias("ambient_temp"))
