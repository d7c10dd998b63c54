"""Schema descriptions as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sensorframe.functions.columns import is_valid


def _fields(df: DataFrame) -> DataFrame:
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = StructType([StructField("position", IntegerType()), StructField("name", StringType()),
                         StructField("data_type", StringType())])
    return df.sparkSession.createDataFrame(rows, schema)


def _row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def schema_report(df: DataFrame) -> DataFrame:
    """One row per top-level column: position, name, data_type, n_fields, n_rows."""
    n_fields = len(df.schema.fields)
    counts = _row_count(df).withColumn("_g", F.lit(0))
    return (_fields(df).withColumn("_g", F.lit(0))
            .join(F.broadcast(counts), "_g")  # one row
            .select("position", "name", "data_type",
                    F.lit(n_fields).cast("int").alias("n_fields"), "n_rows"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, data_type, n_present, n_rows.

    All counts come from one aggregate over one scan.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        present = F.col(f.name).isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            present = is_valid(f.name)
        aggs.append(F.count_if(present).alias(f"p{i}"))
    wide = df.agg(*aggs)
    stacked = wide.select("n_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"p{i}").alias("n_present"))
        for i in range(len(fields))])).alias("s")).select("n_rows", "s.*")
    return (_fields(df).join(stacked, "position")
            .select("position", "name", "data_type", "n_present", "n_rows"))
