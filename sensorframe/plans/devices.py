"""Jobs over the device registry and the raw broker messages.

Payload fields are read strictly (``functions.json_fields``): only JSON
numbers count. Redelivered copies of a message are collapsed to the copy
with the earliest broker time through a grouped ``min`` with partial
aggregation, so a hot device costs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import hash_below, utc_day
from sensorframe.functions.json_fields import number_at, parse_payload, payload_reason
from sensorframe.operators.features import frequency_index
from sensorframe.operators.ordering import row_index
from sensorframe.operators.revisions import pick_one
from sensorframe.sources.tables import read_table

EVENTS = "device_events"
# Temperatures above this are critical; exactly this value is still safe.
SAFE_LIMIT = 40.0


def range_count(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Build 0..k-1 for every device as one distributed table and count it."""
    devices = read_table(spark, base, "devices").select("device_id")
    ints = devices.select(F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"))
    return ints.agg(F.count(F.lit(1)).alias("n"))


def device_type_index(spark: SparkSession, base: str) -> DataFrame:
    """Device types trimmed and lower-cased, numbered by descending frequency."""
    devices = read_table(spark, base, "devices").select(
        "device_id", F.lower(F.trim(F.col("device_type"))).alias("device_type"))
    return frequency_index(devices, "device_type", "type_index").select(
        "device_id", "device_type", "type_index")


def subscribe(events: DataFrame, device_type: str = "+", event_type: str = "+") -> DataFrame:
    """Keep messages of one device type and event type; '+' matches any."""
    if device_type != "+":
        events = events.where(F.col("device_type") == device_type)
    if event_type != "+":
        events = events.where(F.col("event_type") == event_type)
    return events


def with_temperature(events: DataFrame) -> DataFrame:
    return events.withColumn("temp", number_at(parse_payload("payload"), "$.d.temp"))


def thermostat_temperature_extract(spark: SparkSession, base: str,
                                   device_type: str = "thermostat",
                                   event_type: str = "+") -> DataFrame:
    """msg_id, received_at, device_id and the payload temperature of every
    subscribed message (null when the payload holds no JSON number)."""
    events = subscribe(read_table(spark, base, EVENTS), device_type, event_type)
    return with_temperature(events).select("msg_id", "received_at", "device_id", "temp")


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per msg_id: its copy with the earliest received_at."""
    return pick_one(events, "msg_id", [F.col("received_at")], "min")


def thermostat_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily safe and critical alert counts and the highest temperature per
    device, each message counted once (its first delivery).

    The payload is parsed before the shuffle, so only (msg_id, received_at,
    temp, device_id) travel to the de-duplication, never the message text.
    """
    events = read_table(spark, base, EVENTS).select("msg_id", "received_at", "device_id", "payload")
    parsed = with_temperature(events).select("msg_id", "received_at", "temp", "device_id")
    once = pick_one(parsed, "msg_id", [F.col("received_at")], "min").where(F.col("temp").isNotNull())
    return once.groupBy("device_id", utc_day("received_at").alias("day")).agg(
        F.count_if(F.col("temp") <= SAFE_LIMIT).alias("n_safe"),
        F.count_if(F.col("temp") > SAFE_LIMIT).alias("n_critical"),
        F.max("temp").alias("max_temp"))


def device_event_sample(spark: SparkSession, base: str, fraction: float = 0.1,
                        seed: int = 42) -> DataFrame:
    """A repeatable sample keyed by msg_id: copies are kept or dropped together."""
    return read_table(spark, base, EVENTS).where(hash_below("msg_id", fraction, seed))


def device_event_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct messages per validation outcome."""
    events = read_table(spark, base, EVENTS).select("msg_id", "payload")
    return (events.withColumn("reason", payload_reason("payload"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.count_distinct("msg_id").alias("n_messages")))


def washer_messages(readings: DataFrame) -> DataFrame:
    """Washing readings packed as JSON device messages: {"d": {...}} with the
    measurements as numbers (null and NaN left out) and ts as ISO-8601 UTC."""
    def num(c):
        x = F.col(c)
        return F.when(~F.isnan(x), x).alias(c)

    ts_text = F.date_format(F.to_utc_timestamp(F.col("ts"), F.current_timezone()),
                            "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    d = F.struct(*[num(c) for c in ["temperature", "hardness", "flowrate", "speed", "voltage"]],
                 ts_text.alias("ts"))
    return readings.select(
        "reading_id", F.lit("washer").alias("device_type"), F.col("machine_id").alias("device_id"),
        F.lit("update").alias("event_type"), F.lit("json").alias("format"),
        F.to_json(F.struct(d.alias("d"))).alias("payload"))


def device_clock_skew(spark: SparkSession, base: str) -> DataFrame:
    """Per device, how long after its own clock's time messages reach the broker.

    Each message counts at its first delivery. A clock is off if a message
    came over a minute before it was published, or none within a minute.
    Lags are numbered in ranges, so no task holds all lags of a busy device.
    """
    events = read_table(spark, base, EVENTS).select("msg_id", "received_at", "published_at", "device_id")
    first = pick_one(events, "msg_id", [F.col("received_at")], "min")
    lags = first.select("device_id", ((F.unix_micros("received_at") - F.unix_micros("published_at")) / 1e6).alias("lag"))
    per_device = lags.groupBy("device_id").agg(
        F.count("*").alias("n_messages"), F.count("lag").alias("n_lags"), F.count_if(F.col("lag") < 0).alias("n_ahead"),
        F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"))
    placed = row_index(lags.where("lag is not null"), ["lag"], "place", ["device_id"])

    def quantile(share: float, name: str) -> F.Column:
        at = (F.col("n_lags") - 1) * share
        near = F.abs(F.col("place") - at)
        return F.sum(F.when(near < 1, F.col("lag") * (1 - near))).alias(name)

    quantiles = placed.join(per_device.select("device_id", "n_lags"), "device_id").groupBy("device_id").agg(
        quantile(0.25, "q25_lag"), quantile(0.5, "median_lag"), quantile(0.75, "q75_lag"))
    return per_device.join(quantiles, "device_id", "left").select(
        "device_id", "n_messages", "n_lags", "n_ahead", "min_lag", "q25_lag", "median_lag", "q75_lag", "max_lag",
        ((F.col("min_lag") < -60) | (F.col("min_lag") > 60)).alias("clock_off"))
