"""Sonar returns: positional CSV reading, label numbering, band
standardisation and a mine-or-rock network with saved-model scoring."""

from __future__ import annotations

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType, StructField, StructType,
)

from sensorframe.functions.columns import hash_below
from sensorframe.operators.features import clean_label, sorted_index, standard_scale_array
from sensorframe.operators.matrix import full_rows
from sensorframe.operators.metrics import binary_report
from sensorframe.operators.minibatch import last_weights, train
from sensorframe.schema import sonar_csv_schema
from sensorframe.sources.files import read_delimited, split_rejects
from sensorframe.sources.tables import read_table

BANDS = 60
# Label codes of the two classes: mine and rock.
LABEL_CODES = {"M": 0, "R": 1}


def read_sonar_csv(spark: SparkSession, path: str, keyed: bool = False
                   ) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) from headerless sonar lines read by position.

    A line is taken when it has exactly 61 fields (62 with a leading
    sample_id when ``keyed``) and its 60 energies are non-empty numbers.
    """
    schema = sonar_csv_schema(BANDS)
    if keyed:
        schema = StructType([StructField("sample_id", LongType())] + list(schema.fields))
    raw = read_delimited(spark, path, schema, sep=",", header=False)
    required = [f"e{i}" for i in range(BANDS)] + (["sample_id"] if keyed else [])
    rows, rejects = split_rejects(raw, required)
    feats = F.array(*[F.col(f"e{i}") for i in range(BANDS)]).alias("features")
    keep = (["sample_id"] if keyed else [])
    return rows.select(*keep, feats, "label"), rejects


def scan_csv(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """Features and label of every well-formed line; malformed lines are
    written to ``rejects_path``."""
    rows, rejects = read_sonar_csv(spark, path)
    rejects.write.mode("errorifexists").parquet(rejects_path)
    return rows


def sonar_label_encode(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned labels (trimmed, upper case) numbered in sorted order."""
    df = read_table(spark, base, "sonar_returns").select(
        "sample_id", clean_label("label").alias("label"))
    return sorted_index(df.where(F.col("label").isNotNull()), "label", "label_index").select(
        "sample_id", "label", "label_index")


def sonar_standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Each band standardised over the rows with 60 non-null energies."""
    rows = read_table(spark, base, "sonar_returns").where(full_rows("energies", BANDS))
    return standard_scale_array(rows, "energies", BANDS, "scaled").select("sample_id", "scaled")


def _labelled(rows: DataFrame) -> DataFrame:
    code = F.col("_lab")
    mapping = F.create_map(*[x for k, v in LABEL_CODES.items() for x in (F.lit(k), F.lit(v))])
    return (rows.withColumn("_lab", clean_label("label"))
            .where(code.isin(*LABEL_CODES))
            .withColumn("label_index", mapping[code].cast("int"))
            .withColumn("label_d", F.col("label_index").cast("double"))
            .withColumn("vec", array_to_vector("features")).drop("_lab"))


def _network(hidden: int = 30, max_iter: int = 300, block: int = 128, solver: str = "l-bfgs"):
    return MultilayerPerceptronClassifier(layers=[BANDS, hidden, 2], maxIter=max_iter, seed=1,
                                          blockSize=block, solver=solver, featuresCol="vec",
                                          labelCol="label_d")


def model_report(spark: SparkSession, csv_path: str, work: str) -> DataFrame:
    """Train the mine-or-rock network on lines whose sample_id hashes at or
    above 20%, save it, reload it and report metrics on the other lines.

    The CSV carries sample_id as its first field so that the split is keyed
    by the sample; lines with a wrong field count or label are set aside.
    """
    rows, rejects = read_sonar_csv(spark, csv_path, keyed=True)
    known = F.coalesce(clean_label("label").isin(*LABEL_CODES), F.lit(False))
    unlabelled = rows.where(~known).select(F.concat_ws(
        ",", "sample_id", F.col("features").cast("array<string>"), F.coalesce("label", F.lit(""))).alias("line"))
    rejects.union(unlabelled).write.mode("errorifexists").parquet(f"{work}/rejects")
    data = _labelled(rows).persist()
    test = hash_below("sample_id", 0.2, 42)
    model = _network().fit(data.where(~test))
    model.write().overwrite().save(f"{work}/model")
    loaded = MultilayerPerceptronClassificationModel.load(f"{work}/model")
    pred = loaded.transform(data.where(test)).select("label_index", F.col("prediction").cast("int"))
    return binary_report(pred, "label_index", "prediction")


def distributed_training(spark: SparkSession, csv_path: str, work: str, passes: int = 20,
                         batch_per_worker: int = 15, workers: int = 8) -> DataFrame:
    """Train the network from the CSV in mini-batches on every worker.

    Returns the loss of every worker's steps. Rows and weights are stored in
    ``work``; called again with more passes, training goes on from there.
    """
    if last_weights(spark, work)[1] is None:
        rows, _ = read_sonar_csv(spark, csv_path, keyed=True)
        ready = _labelled(rows).select("sample_id", "features", F.col("label_index").alias("label"))
        ready.repartition(workers, "sample_id").write.mode("overwrite").parquet(f"{work}/rows")
    stored = spark.read.parquet(f"{work}/rows")
    return train(stored, [BANDS, 30, len(LABEL_CODES)], work, passes, batch_per_worker)
