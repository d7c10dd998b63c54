"""Abnormal vibration found while samples stream in.

The stream's state holds the distinct samples of each window, 100 at most, so late,
repeated and reordered samples find their window. Every batch judges the windows
that it changed with a detector that was fitted and saved before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorframe.config import run_dir
from sensorframe.operators.revisions import pick_one
from sensorframe.operators.vibration_detector import AXES, fit_detector, judge, window_number
from sensorframe.sources.tables import read_table, stream_table
from sensorframe.streaming.sinks import Sink, read_batches, run_available, table_sink


def save_detector(samples: DataFrame, runs: DataFrame, path: str) -> None:
    """Fit a detector to the runs labelled healthy (1) and store it at ``path``."""
    healthy = samples.join(runs.where("label = 1").select("run_id"), "run_id", "left_semi")
    fit_detector(healthy).write.parquet(path)


def start_watch(samples: DataFrame, detector_path: str, out: str, alerts: Sink | None = None) -> StreamingQuery:
    """Judge the windows of ``samples``, a stream of vibration samples from any source.

    Changed windows go to a table below ``out`` with their verdict, those found
    anomalous also to ``alerts`` (a table below ``out`` if none is named).
    """
    alerts = alerts or table_sink(f"{out}/alerts")
    windows = samples.groupBy("run_id", window_number().alias("window")).agg(
        F.collect_set(F.struct("n", *AXES)).alias("samples"))

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        n_samples = F.size(F.array_distinct(F.transform("samples", lambda s: s["n"]))).cast("long")
        judged = judge(changed, spark.read.parquet(detector_path)).select(
            "run_id", "window", n_samples.alias("n_samples"), "anomalous").persist()
        table_sink(f"{out}/windows")(judged, batch_id)
        alerts(judged.where("anomalous"), batch_id)
        judged.unpersist()

    return (windows.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())


def read_windows(spark: SparkSession, out: str) -> DataFrame:
    """The latest verdict on every window."""
    rows = read_batches(spark, f"{out}/windows")
    return pick_one(rows, ["run_id", "window"], [F.col("batch")]).drop("batch")


def vibration_anomaly_stream(spark: SparkSession, base: str) -> DataFrame:
    """Learn from healthy runs, then stream all samples and return the verdicts."""
    out = run_dir(spark, "vibration_anomaly_stream")
    save_detector(read_table(spark, base, "vibration_samples"), read_table(spark, base, "vibration_runs"),
                  f"{out}/detector")
    run_available(start_watch(stream_table(spark, base, "vibration_samples"), f"{out}/detector", out))
    return read_windows(spark, out)
