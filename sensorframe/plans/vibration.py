"""Vibration recordings: per-sample transforms, long-format series,
per-run spectra and a healthy-or-broken score per run.

A run's series takes its distinct positions n in ascending order; exact
repeats count once, and null or NaN values count as 0 in transforms.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.config import run_dir
from sensorframe.functions.columns import is_valid
from sensorframe.operators.features import RangeScaler
from sensorframe.operators.models import positive_probability
from sensorframe.operators.spectral import fft_across_axes, fourier_series
from sensorframe.sources.tables import read_table

AXES = ["x", "y", "z"]


def distinct_samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vibration_samples").dropDuplicates(["run_id", "n"])


def vibration_fft_rows(spark: SparkSession, base: str) -> DataFrame:
    """Real parts of the three-point transform across the axes of each sample."""
    return distinct_samples(spark, base).select("run_id", "n", *fft_across_axes())


def vibration_phase_series(spark: SparkSession, base: str) -> DataFrame:
    """(run_id, n, axis, value) for every valid axis value."""
    df = distinct_samples(spark, base)
    cells = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("value")) for a in AXES])
    return (df.select("run_id", "n", F.explode(cells).alias("s"))
            .select("run_id", "n", "s.axis", "s.value").where(is_valid("value")))


def run_spectra(spark: SparkSession, base: str) -> DataFrame:
    """Wide spectra: one row per run and k with re and im of every axis."""
    return fourier_series(distinct_samples(spark, base), ["run_id"], ["n"], AXES)


def vibration_spectrum(spark: SparkSession, base: str) -> DataFrame:
    spec = run_spectra(spark, base)
    cells = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(f"{a}_re").alias("re"),
                               F.col(f"{a}_im").alias("im")) for a in AXES])
    return spec.select("run_id", "k", F.explode(cells).alias("s")).select(
        "run_id", "s.axis", "k", "s.re", "s.im")


def vibration_health_score(spark: SparkSession, base: str) -> DataFrame:
    """Score each run by the mean predicted probability of 'healthy' over its
    frequency instances (magnitudes of the three axis spectra, min-max scaled).

    The fitted scaler and forest are saved as one pipeline for new runs.
    """
    spec = run_spectra(spark, base)
    mags = spec.select("run_id", "k", *[F.sqrt(F.col(f"{a}_re") ** 2 + F.col(f"{a}_im") ** 2)
                                        .alias(f"m{a}") for a in AXES])
    runs = read_table(spark, base, "vibration_runs").select("run_id", "label")
    data = mags.join(runs, "run_id").withColumn("label_d", F.col("label").cast("double")).persist()
    feats = [f"m{a}" for a in AXES]
    pipe = Pipeline(stages=[
        RangeScaler(inputCols=feats, outputCols=[f"s{a}" for a in AXES]),
        VectorAssembler(inputCols=[f"s{a}" for a in AXES], outputCol="features"),
        RandomForestClassifier(labelCol="label_d", featuresCol="features", numTrees=30,
                               maxDepth=6, seed=1)])
    model = pipe.fit(data)
    model.write().overwrite().save(run_dir(spark, "vibration_health_model"))
    scored = model.transform(data).withColumn("p", positive_probability())
    return scored.groupBy("run_id", "label").agg(F.avg("p").alias("score")).select(
        "run_id", "label", "score")


def gapless(samples: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """Series without gaps: (key, axis, at, value) for every position of each series.

    A series reaches from the smallest to the largest position of its key. Missing
    positions and values lie on the line between their neighbours, or equal the nearest
    one at either end. Columns of ``values`` without any value have no rows. Each
    value fills the gap that follows it, so nothing is joined with a list of positions.
    """
    cells = F.array(*[F.struct(F.lit(v).alias("axis"), F.col(v).alias("value")) for v in values])
    ends = samples.groupBy(key).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    along = Window.partitionBy(key, "axis").orderBy(at)
    valid = (samples.select(key, at, F.explode(cells).alias("c")).select(key, "c.axis", at, "c.value")
             .where(is_valid("value")).join(ends, key)
             .withColumn("next", F.lead(at).over(along)).withColumn("then", F.lead("value").over(along))
             .withColumn("begins", F.lag(at).over(along).isNull()))
    start = F.when(F.col("begins"), F.col("first")).otherwise(F.col(at))
    stop = F.coalesce(F.col("next") - 1, F.col("last"))
    share = F.greatest(F.col("p") - F.col(at), F.lit(0)) / (F.col("next") - F.col(at))
    return (valid.withColumn("p", F.explode(F.sequence(start, stop)))
            .select(key, "axis", F.col("p").alias(at),
                    F.coalesce(F.col("value") + (F.col("then") - F.col("value")) * share, "value").alias("value")))


def vibration_fault_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Mean power of healthy and of broken runs per axis and full hertz, to see which frequencies betray a fault.

    The mean of a series is no vibration, so frequency 0 has no power of its own.
    """
    runs = read_table(spark, base, "vibration_runs").select("run_id", "label", "sample_hz")
    samples = distinct_samples(spark, base).join(runs.select("run_id"), "run_id", "left_semi")
    sizes = samples.groupBy("run_id").agg((F.max("n") - F.min("n") + 1).cast("long").alias("size")).join(runs, "run_id")
    spectra = fourier_series(gapless(samples, "run_id", "n", AXES), ["run_id", "axis"], ["n"], ["value"])
    power = F.when(F.col("k") == 0, 0.0).otherwise((F.col("value_re") ** 2 + F.col("value_im") ** 2) / F.col("size") ** 2)
    hertz = F.expr("k * sample_hz div size")
    per_run = (spectra.join(sizes, "run_id").where(F.col("k") <= F.floor(F.col("size") / 2))
               .groupBy("run_id", "label", "axis", hertz.alias("hz")).agg(F.sum(power).alias("power")))
    healthy, broken = F.col("label") == 1, F.col("label") == 0
    return per_run.groupBy("axis", "hz").agg(
        F.count_if(healthy).alias("n_healthy"), F.count_if(broken).alias("n_broken"),
        F.avg(F.when(healthy, F.col("power"))).alias("healthy_power"),
        F.avg(F.when(broken, F.col("power"))).alias("broken_power"))
