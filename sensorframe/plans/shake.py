"""Jobs over accelerometer documents: revisions, class balance, models,
clusters and spectral features.

Documents are first reduced to their latest revision (see
``operators.revisions``). Held-out documents are fixed by a hash of the
document id.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.config import ensure_checkpoint_dir, run_dir
from sensorframe.functions.columns import hash_below, is_valid
from sensorframe.operators.metrics import cluster_agreement
from sensorframe.operators.ordering import row_index
from sensorframe.operators.revisions import latest_revision
from sensorframe.operators.sessions import sessions
from sensorframe.operators.spectral import fourier_series
from sensorframe.sources.files import read_json_lines
from sensorframe.sources.tables import SCHEMAS, read_table
from sensorframe.streaming.sinks import read_sink, write_batch

TABLE = "shake_docs"
AXES = ["x", "y", "z"]
COLUMNS = ["doc_id", "rev", "sensor_id", "seq", "class", "x", "y", "z"]


def current_docs(spark: SparkSession, base: str) -> DataFrame:
    return latest_revision(read_table(spark, base, TABLE))


def axes_present():
    return is_valid("x") & is_valid("y") & is_valid("z")


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a class and all three axes valid."""
    return df.where(F.col("class").isNotNull() & axes_present())


def shake_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Documents per class (null included), with the non-null class count."""
    return current_docs(spark, base).groupBy("class").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("class").alias("n_nonnull"))


def shake_l1_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Each reading's axis vector scaled to unit L1 norm (0 for the zero vector)."""
    df = read_table(spark, base, TABLE).where(axes_present())
    s = F.abs("x") + F.abs("y") + F.abs("z")
    return df.select("doc_id", "rev", *[F.when(s == 0, F.lit(0.0)).otherwise(F.col(a) / s)
                                        .alias(f"n{a}") for a in AXES])


# ------------------------------------------------------------ revisions

def upsert_latest(batch: DataFrame, table_path: str, number: int) -> None:
    """Merge batch ``number`` of documents into the table at ``table_path``; a batch may come again."""
    write_batch(latest_revision(batch.select(*COLUMNS)), table_path, number)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """Each document at the latest revision that any batch brought."""
    return latest_revision(read_sink(spark, table_path).select(*COLUMNS))


def scan_json_documents(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """Load documents exported as JSON lines (field names in any case) into
    the declared schema; lines that are not JSON objects go to ``rejects_path``."""
    rows, rejects = read_json_lines(spark, path, SCHEMAS[TABLE])
    rejects.write.mode("errorifexists").parquet(rejects_path)
    return rows


# --------------------------------------------------------------- models

def _features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=AXES, outputCol="features").transform(df)


def write_json(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON lines to a new folder. A single file sends all rows through one task."""
    (rows.coalesce(1) if single_file else rows).write.mode("errorifexists").json(path)


def _tree() -> DecisionTreeClassifier:
    # Spark's defaults: Gini impurity, depth 5, 32 bins.
    return DecisionTreeClassifier(labelCol="label", featuresCol="features")


def _held_out(df: DataFrame, key: str = "doc_id"):
    test = hash_below(key, 0.2, 42)
    return df.where(~test), df.where(test)


def shake_tree_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Decision tree on the raw axes; held-out predictions written as
    JSON lines, returned with the accuracy on every row."""
    docs = labelled(current_docs(spark, base)).withColumn("label", F.col("class").cast("double"))
    train, test = _held_out(docs)
    model = _tree().fit(_features(train))
    pred = (model.transform(_features(test))
            .select("doc_id", "class", F.col("prediction").cast("int").alias("prediction")))
    out = run_dir(spark, "shake_tree_predictions")
    write_json(pred, out)
    written = spark.read.schema("doc_id string, class int, prediction int").json(out)
    acc = written.agg(F.avg((F.col("prediction") == F.col("class")).cast("double")).alias("accuracy"))
    return (written.withColumn("_g", F.lit(0))
            .join(F.broadcast(acc.withColumn("_g", F.lit(0))), "_g").drop("_g"))


def _kmeans(df: DataFrame, k: int = 13, seed: int = 1):
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(_features(df))


def shake_kmeans_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Cluster every current document with valid axes into 13 groups and write
    the assignments as JSON lines (failing if the path exists)."""
    docs = current_docs(spark, base).where(axes_present()).persist()
    model = _kmeans(docs)
    pred = model.transform(_features(docs)).select("doc_id", "class", F.col("cluster").cast("int"))
    out = run_dir(spark, "shake_kmeans_predictions")
    write_json(pred, out)
    return spark.read.schema("doc_id string, class int, cluster int").json(out)


def shake_kmeans_agreement(spark: SparkSession, base: str) -> DataFrame:
    """k-means (13 clusters) against the class: the swap-tolerant agreement
    max(matches, n - matches) / n and cluster purity."""
    docs = labelled(current_docs(spark, base)).persist()
    model = _kmeans(docs)
    pred = model.transform(_features(docs))
    return cluster_agreement(pred, "class", "cluster")


def shake_elastic_net_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Elastic-net logistic regression (penalty 0.3, 80% L1) on the axes."""
    docs = labelled(current_docs(spark, base)).withColumn("label", F.col("class").cast("double"))
    train, test = _held_out(docs)
    lr = LogisticRegression(regParam=0.3, elasticNetParam=0.8, maxIter=20)
    model = lr.fit(_features(train))
    return (model.transform(_features(test))
            .select("doc_id", "class", F.col("prediction").cast("int").alias("prediction")))


def fit_stream_model(spark: SparkSession, base: str, model_path: str) -> None:
    """Fit the shake tree on held-in labelled rows and save it as a pipeline."""
    rows = labelled(read_table(spark, base, TABLE)).withColumn("label", F.col("class").cast("double"))
    train = rows.where(~hash_below("doc_id", 0.2, 42))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=AXES, outputCol="features"), _tree()])
    pipe.fit(train).write().overwrite().save(model_path)


def load_stream_model(model_path: str) -> PipelineModel:
    return PipelineModel.load(model_path)


# -------------------------------------------------------------- spectra

def spectral_features(spark: SparkSession, base: str) -> DataFrame:
    """Per class: cosine and sine sums of each axis for every frequency k.

    The class series is ordered by (seq, doc_id); the sine sum is the
    negated imaginary part of the forward transform.
    """
    docs = labelled(current_docs(spark, base)).select("class", "seq", "doc_id", *AXES)
    spec = fourier_series(docs, ["class"], ["seq", "doc_id"], AXES)
    return spec.select("class", "k", *[c for a in AXES for c in (
        F.col(f"{a}_re").alias(f"{a}a"), (-F.col(f"{a}_im")).alias(f"{a}b"))])


def shake_spectral_features(spark: SparkSession, base: str) -> DataFrame:
    return spectral_features(spark, base)


def shake_spectral_frames(spark: SparkSession, base: str, length: int = 32) -> DataFrame:
    """Fourier sums of each axis for frames of ``length`` documents of every session.

    A session is an unbroken run of a sensor's sequence numbers. Its valid documents
    are cut into frames per class; the sums of a frame are column arithmetic over its
    few samples.
    """
    docs = sessions(current_docs(spark, base), "sensor_id", "seq")
    series = ["sensor_id", "session", "class"]
    placed = row_index(labelled(docs).select(*series, "seq", "doc_id", *AXES), ["seq", "doc_id"], "place", series)
    frames = (placed.groupBy(*series, F.floor(F.col("place") / length).cast("int").alias("frame"))
              .agg(F.sort_array(F.collect_list(F.struct("place", *AXES))).alias("samples")))
    n = F.size("samples")
    rows = frames.withColumn("n", n).withColumn("k", F.explode(F.sequence(F.lit(0), n - 1)))

    def total(axis: str, wave) -> F.Column:
        # k t modulo n keeps the angle small and exact.
        terms = F.transform("samples", lambda s, t: s[axis] * wave(2 * math.pi * ((F.col("k") * t) % F.col("n")) / F.col("n")))
        return F.aggregate(terms, F.lit(0.0), lambda a, v: a + v)

    sums = [total(axis, wave).alias(axis + name) for axis in AXES for name, wave in (("a", F.cos), ("b", F.sin))]
    return rows.select(*series, "frame", "k", "n", *sums)


def shake_spectral_tree(spark: SparkSession, base: str) -> DataFrame:
    """Decision tree on the cosine sums (xa, ya, za) of the class spectra;
    rows with k divisible by 5 are held out. Predictions are written as
    JSON lines and returned."""
    spec = spectral_features(spark, base).withColumn("label", F.col("class").cast("double"))
    # Fitting reads its rows several times; the transforms run once.
    ensure_checkpoint_dir(spark)
    spec = spec.select("class", "k", "label", "xa", "ya", "za").checkpoint()
    spec = VectorAssembler(inputCols=["xa", "ya", "za"], outputCol="features").transform(spec)
    held = (F.col("k") % 5) == 0
    model = _tree().fit(spec.where(~held))
    pred = (model.transform(spec.where(held))
            .select("class", "k", F.col("prediction").cast("int").alias("prediction")))
    out = run_dir(spark, "shake_spectral_tree")
    write_json(pred, out)
    return spark.read.schema("class int, k bigint, prediction int").json(out)
