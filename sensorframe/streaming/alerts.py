"""Temperature alerts on a stream of device messages.

Each message with a JSON-number temperature is routed 'safe' (at most the
limit) or 'danger' (above it) and turned into a text alert. Raw messages,
alerts and messages with unusable payloads go to three sinks from one read
of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorframe.config import run_dir
from sensorframe.functions.json_fields import number_at, number_text, parse_payload, payload_reason
from sensorframe.plans.devices import EVENTS, SAFE_LIMIT, with_temperature
from sensorframe.sources.tables import stream_table
from sensorframe.streaming.sinks import Sink, read_sink, run_available, table_sink


def route(temp: str = "temp", limit: float = SAFE_LIMIT):
    return F.when(F.col(temp) <= limit, F.lit("safe")).when(F.col(temp) > limit, F.lit("danger"))


def alert_text(temp: str = "temp", route_col: str = "route"):
    v = number_text(temp)
    return (F.when(F.col(route_col) == "safe", F.format_string("Temperature (%s) within safe limits", v))
            .when(F.col(route_col) == "danger", F.format_string("Temperature (%s) critical", v)))


def alerts(events: DataFrame) -> DataFrame:
    """Alert rows for messages with a temperature; works on batch and stream."""
    return alert_rows(with_temperature(events))


def alert_rows(parsed: DataFrame) -> DataFrame:
    """Alert rows for messages whose temperature is read already."""
    return (parsed.where("temp is not null").withColumn("route", route()).withColumn("alert", alert_text())
            .select("msg_id", "received_at", "device_id", "temp", "route", "alert"))


def start_alert_stream(events: DataFrame, out: str, sinks: dict[str, Sink] | None = None) -> StreamingQuery:
    """Start the monitor over ``events``, a stream of device messages from any source.

    ``sinks`` names where "raw" messages, "alerts" and "rejects" go; those not
    named are tables below ``out``, where the checkpoint lies as well.
    """
    sinks = {name: table_sink(f"{out}/{name}") for name in ("raw", "alerts", "rejects")} | (sinks or {})

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The payload is parsed once per message, for all sinks.
        value = F.col("_value")
        parsed = (batch.withColumn("_value", parse_payload("payload"))
                  .withColumns({"temp": number_at(value, "$.d.temp"), "reason": payload_reason("payload", value)})
                  .drop("_value").persist())
        sinks["raw"](parsed.select(*batch.columns), batch_id)
        sinks["alerts"](alert_rows(parsed), batch_id)
        sinks["rejects"](parsed.select(*batch.columns, "reason").where("reason != 'ok'"), batch_id)
        parsed.unpersist()

    return (events.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint")
            .trigger(availableNow=True).start())


def thermostat_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the monitor over every message file until drained; return the alerts."""
    out = run_dir(spark, "thermostat_alert_stream")
    run_available(start_alert_stream(stream_table(spark, base, EVENTS), out))
    return read_sink(spark, f"{out}/alerts").select(
        "msg_id", "received_at", "device_id", "temp", "route", "alert")
