"""Jobs over the washing-machine sensor table.

Statistics use one aggregate over one scan; chart data (histogram, box plot,
run chart, value list) is returned as DataFrames, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import hash_below, is_valid
from sensorframe.functions.moments import summary_columns
from sensorframe.operators.histogram import histograms
from sensorframe.operators.ordering import first_and_last, row_index
from sensorframe.operators.quantiles import approx_quartiles, boxplot_stats
from sensorframe.operators.schema import schema_report as schema_rows
from sensorframe.sources.tables import read_table, table_path

TABLE = "washing_readings"


def washing_sensor_summary(spark: SparkSession, base: str) -> DataFrame:
    """n, min, mean, max, population deviation, skewness and kurtosis of the
    temperature, and its Pearson correlation with hardness, in one pass."""
    df = read_table(spark, base, TABLE).select("temperature", "hardness")
    return df.agg(*summary_columns("temperature", "hardness"))


def machine_sensor_summary(spark: SparkSession, base: str) -> DataFrame:
    """The same statistics per machine. Partial aggregation on each task means
    a machine with a large share of rows costs no more shuffle than any other."""
    df = read_table(spark, base, TABLE).select("machine_id", "temperature", "hardness")
    return df.groupBy("machine_id").agg(*summary_columns("temperature", "hardness"))


def schema_report(spark: SparkSession, base: str) -> DataFrame:
    """Position, name and type of every stored column, with column and row counts."""
    return schema_rows(spark.read.parquet(table_path(base, TABLE)))


def temperature_histogram(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of valid temperatures, empty bins included."""
    df = read_table(spark, base, TABLE).select("temperature")
    return histograms(df, {"temperature": bins}).drop("column")


def temperature_boxplot(spark: SparkSession, base: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of valid temperatures."""
    return boxplot_stats(read_table(spark, base, TABLE).select("temperature"), "temperature")


def temperature_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of temperature per machine, bounded memory per group."""
    df = read_table(spark, base, TABLE).select("machine_id", "temperature")
    return approx_quartiles(df, "temperature", ["machine_id"])


def temperature_values(spark: SparkSession, base: str) -> DataFrame:
    """Every valid temperature, duplicates kept (input for charts)."""
    return read_table(spark, base, TABLE).where(is_valid("temperature")).select("temperature")


def temperature_run_chart(spark: SparkSession, base: str, fraction: float = 0.1,
                          seed: int = 42) -> DataFrame:
    """A repeatable sample of non-zero readings as time-ordered points.

    The sample is a hash of the reading id, so it is a plain filter that
    runs before the sort and keeps or drops repeated readings together.
    """
    df = (read_table(spark, base, TABLE)
          .where(is_valid("temperature") & (F.col("temperature") != 0) & F.col("ts").isNotNull())
          .where(hash_below("reading_id", fraction, seed))
          .select("ts", "temperature", "reading_id"))
    return row_index(df, ["ts", "reading_id"], "pos").select("pos", "ts", "temperature", "reading_id")


def temperature_extremes_distinct(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k lowest and k highest distinct valid temperatures.

    Each side is a top-k over the distinct values; the distinct step keeps
    partial aggregation, and each task sends only its k best to the merge.
    """
    vals = (read_table(spark, base, TABLE).where(is_valid("temperature"))
            .select("temperature").distinct())
    low = first_and_last(vals, ["temperature"], k)
    return (low.select(F.when(F.col("side") == "first", "lowest").otherwise("highest").alias("side"),
                       "rank", "temperature"))


def first_last_readings(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The first and last k readings by (ts, reading_id), null times left out."""
    df = read_table(spark, base, TABLE).where(F.col("ts").isNotNull())
    cols = df.columns
    return first_and_last(df, ["ts", "reading_id"], k).select("side", "rank", *cols)


def positional_pair_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pair the i-th valid temperature with the i-th valid hardness.

    Each column is cleaned on its own and numbered in reading-id order, then
    the two numbered lists meet in an equi-join on the position.
    """
    df = read_table(spark, base, TABLE).select("reading_id", "temperature", "hardness")
    temps = row_index(df.where(is_valid("temperature")).select("reading_id", "temperature"),
                      ["reading_id"], "pos").select("pos", "temperature")
    hards = row_index(df.where(is_valid("hardness")).select("reading_id", "hardness"),
                      ["reading_id"], "pos").select("pos", "hardness")
    return temps.join(hards, "pos").select("pos", "temperature", "hardness")


def washing_machine_daily_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per machine and UTC day: readings, idle share, mean and maximum temperature, voltage sentinels.

    A repeated reading counts once. A reading is idle when its four measurements are all null.
    """
    readings = read_table(spark, base, TABLE).dropDuplicates(["reading_id"])
    idle = F.coalesce("temperature", "hardness", "flowrate", "speed").isNull()
    day = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 1_000_000))
    temperature = F.when(is_valid("temperature"), F.col("temperature"))
    return readings.groupBy("machine_id", F.to_date(F.to_utc_timestamp(day, F.current_timezone())).alias("day")).agg(
        F.count("*").alias("n_readings"), F.avg(idle.cast("double")).alias("idle_share"),
        F.avg(temperature).alias("mean_temperature"), F.max(temperature).alias("max_temperature"),
        F.count_if(F.col("voltage") == -1).alias("n_voltage_sentinel"))
