"""Alert rules kept as a table, and messages sent to every rule that they meet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorframe.config import run_dir
from sensorframe.functions.json_fields import number_at, parse_payload
from sensorframe.plans.devices import EVENTS, SAFE_LIMIT
from sensorframe.sources.tables import read_table, stream_table
from sensorframe.streaming.sinks import Sink, read_sink, run_available, table_sink

RULES = "rule string, site string, field string, test string, limit double"
DEFAULT_RULES = [("safe", "+", "temp", "lte", SAFE_LIMIT), ("danger", "+", "temp", "gt", SAFE_LIMIT),
                 ("humid", "+", "humidity", "gt", 70.0), ("north_warm", "plant-north", "temp", "gt", 30.0)]
TESTS = {"lt": "value < limit", "lte": "value <= limit", "gt": "value > limit", "gte": "value >= limit",
         "eq": "value = limit"}


def matches(events: DataFrame, devices: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per message and rule that it meets.

    A rule tests a number of the payload's ``d``; '+' as its site means any. A rule
    with an unknown test is never met. Each field that rules name is read once per
    message, so messages meet only the rules on fields they have.
    """
    fields = [r.field for r in rules.select("field").where("field is not null").distinct().collect()]
    payload = events.withColumn("_d", parse_payload("payload"))
    read = F.array(*[F.struct(F.lit(f).alias("field"), number_at(F.col("_d"), f"$.d['{f}']").alias("value"))
                     for f in fields]) if fields else F.array().cast("array<struct<field:string,value:double>>")
    values = (payload.select("msg_id", "received_at", "device_id", F.explode(read).alias("v"))
              .select("msg_id", "received_at", "device_id", "v.*").where("value is not null")
              .join(devices.select("device_id", F.col("site").alias("at")), "device_id", "left"))
    passed = F.expr("case test " + " ".join(f"when '{t}' then {check}" for t, check in TESTS.items()) + " end")
    return (values.join(rules, "field").where(passed & ((F.col("site") == "+") | (F.col("site") == F.col("at"))))
            .select("msg_id", "received_at", "device_id", "rule", "value"))


def start_routing(events: DataFrame, devices: DataFrame, rules: Callable[[], DataFrame], out: str,
                  sink: Sink | None = None) -> StreamingQuery:
    """Send messages of ``events``, a stream from any source, to the rules they meet.

    ``rules`` is called for every batch, so a changed table counts from the next
    batch on. Alerts go to ``sink``, or else to a table below ``out``.
    """
    sink = sink or table_sink(f"{out}/alerts")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sink(matches(batch, devices, rules()), batch_id)

    return (events.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint")
            .trigger(availableNow=True).start())


def device_alert_routing(spark: SparkSession, base: str) -> DataFrame:
    """Route all device messages by a stored table of rules; return the alerts."""
    out = run_dir(spark, "device_alert_routing")
    spark.createDataFrame(DEFAULT_RULES, RULES).write.parquet(f"{out}/rules")
    run_available(start_routing(stream_table(spark, base, EVENTS), read_table(spark, base, "devices"),
                                lambda: spark.read.schema(RULES).parquet(f"{out}/rules"), out))
    return read_sink(spark, f"{out}/alerts")
