"""Jobs over health examinations: cleaning, profiling, splitting, scaling,
models and their evaluation.

Cleaning drops only rows that certainly break a range rule, so missing values
and boundary values stay. Train and test rows are fixed by a hash of the
examination id, so every job sees the same split on any cluster.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LinearSVC, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from sensorframe.config import run_dir
from sensorframe.operators import statistics as st
from sensorframe.operators.cleaning import HEALTH_FEATURES, HEALTH_NUMERIC, clean_health
from sensorframe.operators.features import RangeScaler
from sensorframe.operators.histogram import histograms
from sensorframe.operators.metrics import f1_per_class
from sensorframe.operators.models import (
    RandomFourierFeatures, all_present, assemble, forest_predictions, logistic_l2,
    pooled_variance, positive_probability,
)
from sensorframe.operators.sampling import with_split
from sensorframe.operators.schema import column_profile
from sensorframe.schema import cardio_csv_schema
from sensorframe.sources.files import read_delimited, split_rejects
from sensorframe.sources.tables import read_table, table_path

TABLE = "cardio_records"
CLEAN_COLUMNS = ["id", "age_year", "gender", "height", "weight", "ap_hi", "ap_lo",
                 "cholesterol", "gluc", "smoke", "alco", "active", "cardio"]

# Allowed values and inclusive ranges of the raw examination columns.
AUDIT_RANGES = {"weight": (38, None), "ap_hi": (50, 300), "ap_lo": (50, 130)}
AUDIT_ALLOWED = {"gender": [1, 2], "cholesterol": [1, 2, 3], "gluc": [1, 2, 3],
                 "smoke": [0, 1], "alco": [0, 1], "active": [0, 1], "cardio": [0, 1]}

# With fewer rows, starting a task takes longer than a training step over them.
ROWS_PER_TASK = 5000

# Age bands in years: [0, 40), [40, 45), ..., [65, infinity).
AGE_SPLITS = [0.0, 40.0, 45.0, 50.0, 55.0, 60.0, 65.0, float("inf")]


def clean(spark: SparkSession, base: str) -> DataFrame:
    return clean_health(read_table(spark, base, TABLE)).select(*CLEAN_COLUMNS)


# --------------------------------------------------------------- loading

def clean_from_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read a semicolon CSV with a header using the declared schema, clean it,
    store the clean table as Parquet at ``out_path`` and return it read back.
    Lines that do not fit the schema are stored beside it as ``rejects``."""
    raw = read_delimited(spark, csv_path, cardio_csv_schema(), sep=";", header=True)
    rows, rejects = split_rejects(raw, ["id", "age", "cardio"])
    clean_health(rows).select(*CLEAN_COLUMNS).write.mode("errorifexists").parquet(out_path)
    rejects.write.mode("errorifexists").parquet(out_path + "_rejects")
    return spark.read.parquet(out_path)


# ------------------------------------------------------------ profiling

def cardio_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type and count of present values of every stored column, in one pass."""
    return column_profile(spark.read.parquet(table_path(base, TABLE)))


def cardio_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Missing, out-of-rule and distinct values per raw column, and repeats."""
    return st.quality_audit(read_table(spark, base, TABLE), "id", AUDIT_RANGES, AUDIT_ALLOWED)


def cardio_describe(spark: SparkSession, base: str) -> DataFrame:
    return st.describe(clean(spark, base), HEALTH_NUMERIC)


def cardio_moments_adjusted(spark: SparkSession, base: str) -> DataFrame:
    return st.moments(clean(spark, base), HEALTH_NUMERIC, "adjusted").select(
        "column", F.col("n").cast("long").alias("n"), "skewness", "kurtosis")


def cardio_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return st.correlation_matrix(clean(spark, base), HEALTH_NUMERIC)


def cardio_histograms(spark: SparkSession, base: str) -> DataFrame:
    bins = {c: (3 if c in ("cholesterol", "gluc") else 10) for c in HEALTH_NUMERIC}
    return histograms(clean(spark, base), bins)


def _rates(df: DataFrame, by: list[str]) -> DataFrame:
    def share_above_one(c):
        x = F.col(c)
        return F.avg(F.when(x.isNotNull(), (x > 1).cast("double")))

    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("cardio").cast("double")).alias("cardio_rate"),
        F.avg("ap_hi").alias("mean_ap_hi"), F.avg("ap_lo").alias("mean_ap_lo"),
        share_above_one("cholesterol").alias("share_high_cholesterol"),
        share_above_one("gluc").alias("share_high_gluc"))


def cardio_risk_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Disease rate, mean pressures and shares of high cholesterol and glucose per age."""
    return _rates(clean(spark, base), ["age_year"])


def cardio_lifestyle_effects(spark: SparkSession, base: str) -> DataFrame:
    """The same rates per combination of smoking, alcohol and activity."""
    return _rates(clean(spark, base), ["smoke", "alco", "active"])


def cardio_impute(spark: SparkSession, base: str) -> DataFrame:
    """Fill gaps: column means for measurements (integers rounded half away
    from zero), the most frequent value (ties to the smaller) for codes.

    Means and modes are one aggregate and one small grouped count; the fill
    values reach the driver as a dozen numbers and are applied as literals.
    """
    df = clean(spark, base)
    measures = ["height", "weight", "ap_hi", "ap_lo"]
    codes = ["gender", "cholesterol", "gluc", "smoke", "alco", "active"]
    means = df.agg(*[F.avg(c).alias(c) for c in measures]).first()
    counts = (st.long_values(df, codes).groupBy("column", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    best = counts.withColumn("r", F.row_number().over(
        Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())))
    modes = {r["column"]: r["value"] for r in best.where("r = 1").collect()}
    fills = {}
    for c in measures:
        if means[c] is not None:
            fills[c] = F.lit(means[c]) if c == "weight" else F.round(F.lit(means[c])).cast("int")
    for c in codes:
        if modes.get(c) is not None:
            fills[c] = F.lit(int(modes[c]))
    return df.select(*[F.coalesce(F.col(c), fills[c]).cast(df.schema[c].dataType).alias(c)
                       if c in fills else F.col(c) for c in CLEAN_COLUMNS])


def cardio_age_buckets(spark: SparkSession, base: str) -> DataFrame:
    df = clean(spark, base).select("id", "age_year")
    b = Bucketizer(splits=AGE_SPLITS, inputCol="_age", outputCol="_b", handleInvalid="keep")
    return (b.transform(df.withColumn("_age", F.col("age_year").cast("double")))
            .select("id", "age_year", F.col("_b").cast("int").alias("bucket")))


# ------------------------------------------------------ split and scale

def cardio_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return with_split(read_table(spark, base, TABLE).select("id"), "id")


def scaled_split(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with ``split`` and the features min-max scaled, the scaler
    fitted on train rows only."""
    df = with_split(clean(spark, base), "id")
    scaler = RangeScaler(inputCols=HEALTH_FEATURES, outputCols=HEALTH_FEATURES)
    model = scaler.fit(df.where(F.col("split") == "train"))
    return model.transform(df)


def cardio_minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    return scaled_split(spark, base).select("id", "split", *HEALTH_FEATURES)


def _model_rows(df: DataFrame) -> DataFrame:
    """Rows with every feature present, features assembled, label as double."""
    kept = df.where(all_present(HEALTH_FEATURES))
    return assemble(kept, HEALTH_FEATURES).withColumn("label", F.col("cardio").cast("double"))


def _raw_split(spark: SparkSession, base: str) -> DataFrame:
    return with_split(clean(spark, base), "id")


def _train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = _model_rows(df).persist()
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


# ---------------------------------------------------------------- models

def cardio_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Impurity importance of each feature in 50 trees of depth 2."""
    train, _ = _train_test(_raw_split(spark, base))
    rf = RandomForestClassifier(numTrees=50, maxDepth=2, impurity="gini",
                                featureSubsetStrategy="sqrt", seed=1)
    imp = rf.fit(train).featureImportances.toArray().tolist()
    order = sorted(range(len(HEALTH_FEATURES)), key=lambda i: (-imp[i], HEALTH_FEATURES[i]))
    rows = [(HEALTH_FEATURES[i], float(imp[i]), r + 1) for r, i in enumerate(order)]
    schema = StructType([StructField("feature", StringType()), StructField("importance", DoubleType()),
                         StructField("rank", IntegerType())])
    return spark.createDataFrame(rows, schema)


def _fit_logistic(train: DataFrame, C: float, tol: float = 1e-10):
    n = train.count()
    return logistic_l2(C, n, tol=tol).fit(train)


def cardio_logistic_regression(spark: SparkSession, base: str, C: float = 10.0) -> DataFrame:
    """Coefficients of the L2 logistic model (C = 10) on scaled features, with
    the held-out accuracy on every row."""
    train, test = _train_test(scaled_split(spark, base))
    model = _fit_logistic(train, C)
    acc = (model.transform(test).agg(F.avg((F.col("prediction") == F.col("label"))
                                           .cast("double"))).first()[0])
    coefs = model.coefficients.toArray().tolist()
    rows = [(f, float(w), acc) for f, w in zip(HEALTH_FEATURES, coefs)]
    rows.append(("(intercept)", float(model.intercept), acc))
    schema = StructType([StructField("feature", StringType()), StructField("coefficient", DoubleType()),
                         StructField("accuracy", DoubleType())])
    return spark.createDataFrame(rows, schema)


def cardio_training_loss_history(spark: SparkSession, base: str, C: float = 10.0) -> DataFrame:
    """Objective per optimisation step of the scaled logistic model, divided
    by the number of training rows: C times Spark's per-row objective."""
    train, _ = _train_test(scaled_split(spark, base))
    model = _fit_logistic(train, C)
    hist = model.summary.objectiveHistory
    rows = [(i, float(C * v)) for i, v in enumerate(hist)]
    schema = StructType([StructField("iteration", IntegerType()), StructField("loss", DoubleType())])
    return spark.createDataFrame(rows, schema)


def _svm(train: DataFrame, seed: int = 7, dim: int = 256) -> PipelineModel:
    """Random Fourier features for the radial kernel, then a linear SVM.

    The mapped training rows are cached, so the NumPy map runs once and not
    on every optimiser pass.
    """
    gamma = 1.0 / (len(HEALTH_FEATURES) * max(pooled_variance(train, HEALTH_FEATURES), 1e-12))
    rff = RandomFourierFeatures(inputCol="features", outputCol="rff", gamma=gamma,
                                numFeatures=dim, inputDim=len(HEALTH_FEATURES), seed=seed)
    mapped = rff.transform(train).select("rff", "label").persist()
    svc = LinearSVC(featuresCol="rff", labelCol="label", regParam=1e-4, maxIter=60).fit(mapped)
    mapped.unpersist()
    return PipelineModel(stages=[rff, svc])


def cardio_kernel_svm(spark: SparkSession, base: str) -> DataFrame:
    """Radial-kernel classifier, approximated by random Fourier features and a
    linear SVM, on scaled features; held-out predictions."""
    train, test = _train_test(scaled_split(spark, base))
    model = _svm(train)
    return model.transform(test).select("id", "cardio", F.col("prediction").cast("int").alias("prediction"))


def _mlp(train: DataFrame, seed: int = 1):
    d = len(HEALTH_FEATURES)
    return MultilayerPerceptronClassifier(layers=[d, 5, 50, 2], maxIter=500, seed=seed,
                                          solver="l-bfgs", tol=1e-4).fit(train)


def _mlp_predictions(spark: SparkSession, base: str) -> DataFrame:
    train, test = _train_test(scaled_split(spark, base))
    model = _mlp(train)
    return model.transform(test).select(
        "id", "cardio", F.col("prediction").cast("int").alias("prediction"),
        positive_probability().alias("probability"))


def cardio_mlp_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Feed-forward network (11 -> 5 -> 50 -> 2) on scaled features."""
    return _mlp_predictions(spark, base)


def cardio_f1_per_class(spark: SparkSession, base: str) -> DataFrame:
    """Per-class F1 of the network's held-out predictions."""
    return f1_per_class(_mlp_predictions(spark, base), "cardio", "prediction", [0, 1])


def cardio_risk_regression(spark: SparkSession, base: str) -> DataFrame:
    """Random forest regression of disease as a score, with held-out MSE."""
    train, test = _train_test(_raw_split(spark, base))
    model = RandomForestRegressor(numTrees=100, maxDepth=5, seed=0).fit(train)
    pred = model.transform(test).select(
        "id", "cardio", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("score"))
    mse = pred.agg(F.avg(F.pow(F.col("cardio") - F.col("score"), 2)).alias("mse"))
    return pred.join(F.broadcast(mse.withColumn("_g", F.lit(0))), F.lit(0) == F.col("_g")).drop("_g")


def cardio_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy of each model on raw and scaled features.

    The train and test rows of each feature set are cached once and shared by
    every fit. They are spread over the cores, as one core reads a whole small file.
    """
    tasks = min(spark.sparkContext.defaultParallelism, 1 + read_table(spark, base, TABLE).count() // ROWS_PER_TASK)
    raw_train, raw_test = _train_test(_raw_split(spark, base).repartition(tasks, "id"))
    sc_train, sc_test = _train_test(scaled_split(spark, base).repartition(tasks, "id"))
    n_raw, n_sc = raw_train.count(), sc_train.count()
    forest_small = RandomForestClassifier(numTrees=50, maxDepth=2, featureSubsetStrategy="sqrt", seed=1)
    forest_big = RandomForestClassifier(numTrees=1000, maxDepth=10, featureSubsetStrategy="sqrt",
                                        seed=1, cacheNodeIds=True)
    plan = [
        ("forest_50_d2", "raw", lambda: forest_small.fit(raw_train).transform(raw_test)),
        ("forest_1000_d10", "raw", lambda: forest_predictions(forest_big, raw_train, raw_test)),
        ("forest_1000_d10", "scaled", lambda: forest_predictions(forest_big, sc_train, sc_test)),
        ("logistic_c1", "raw", lambda: logistic_l2(1.0, n_raw, tol=1e-6).fit(raw_train).transform(raw_test)),
        ("svm_rbf", "raw", lambda: _svm(raw_train).transform(raw_test)),
        ("svm_rbf", "scaled", lambda: _svm(sc_train).transform(sc_test)),
        ("logistic_c10", "scaled", lambda: logistic_l2(10.0, n_sc, tol=1e-6).fit(sc_train).transform(sc_test)),
        ("mlp_5_50", "scaled", lambda: _mlp(sc_train).transform(sc_test)),
    ]
    rows = []
    for name, feats, predicted in plan:
        r = predicted().agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
        rows.append((name, feats, int(r["n"]), r["acc"]))
    schema = StructType([StructField("model", StringType()), StructField("features", StringType()),
                         StructField("n_test", LongType()), StructField("accuracy", DoubleType())])
    return spark.createDataFrame(rows, schema)
