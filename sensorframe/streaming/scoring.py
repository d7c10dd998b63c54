"""Scoring a document stream with a model fitted beforehand on the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorframe.config import run_dir
from sensorframe.plans.shake import TABLE, axes_present, fit_stream_model, load_stream_model
from sensorframe.sources.tables import stream_table
from sensorframe.streaming.sinks import run_available


def start_scoring(docs: DataFrame, model_path: str, out: str) -> StreamingQuery:
    """Score ``docs``, a stream of documents from any source, with a saved model."""
    model = load_stream_model(model_path)
    docs = docs.where(axes_present())
    scored = model.transform(docs).select(
        "doc_id", "rev", "class", F.col("prediction").cast("int").alias("prediction"))
    return (scored.writeStream.format("parquet").option("path", f"{out}/scores")
            .option("checkpointLocation", f"{out}/checkpoint")
            .outputMode("append").trigger(availableNow=True).start())


def shake_stream_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Fit and save the shake tree, then score the documents as a stream with
    the reloaded model; return the scores."""
    out = run_dir(spark, "shake_stream_scoring")
    fit_stream_model(spark, base, f"{out}/model")
    run_available(start_scoring(stream_table(spark, base, TABLE), f"{out}/model", out))
    return spark.read.schema("doc_id string, rev string, class int, prediction int").parquet(
        f"{out}/scores")
