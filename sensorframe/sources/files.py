"""CSV and JSON-lines readers with declared schemas and a reject output.

Malformed lines never disappear silently: each reader returns the parsed
rows and, separately, the raw text of every line it could not take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from sensorframe.functions.json_fields import parse_payload

CORRUPT = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Read delimited text with a declared schema (empty field = null).

    Lines whose field count or types do not fit the schema keep their raw
    text in ``_corrupt_record``; see ``split_rejects``.
    """
    full = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
    return (spark.read.schema(full).option("sep", sep).option("header", header)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("enforceSchema", True).csv(path))


def split_rejects(df: DataFrame, required: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): a row is rejected when its line was malformed or a
    required field is empty. Rejects keep the raw line as ``line`` (rebuilt
    from the fields when the parser accepted the line)."""
    bad = F.col(CORRUPT).isNotNull()
    for c in required or []:
        bad = bad | F.col(c).isNull()
    good_rows = df.where(~bad).drop(CORRUPT)
    rejects = df.where(bad).select(F.coalesce(
        F.col(CORRUPT),
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                          for c in df.columns if c != CORRUPT])).alias("line"))
    return good_rows, rejects


def read_json_lines(spark: SparkSession, path: str, schema: StructType
                    ) -> tuple[DataFrame, DataFrame]:
    """Read JSON lines into ``schema`` with case-insensitive field names.

    Each line is parsed into a map, then every declared field is taken by its
    name in any case and cast to its declared type. Lines that are not one JSON object go to the rejects with their text.
    """
    lines = spark.read.text(path)
    parsed = lines.select(F.col("value").alias("line"),
                          F.when(parse_payload("value").isNotNull(),
                                 F.from_json(F.col("value"), "map<string,string>")).alias("m"))
    entries = parsed.where(F.col("m").isNotNull()).select(F.map_entries("m").alias("m"))

    def value(name: str) -> F.Column:
        """The field of that name; of names that differ only in case, the exact one or else the first."""
        folded = F.filter("m", lambda e: F.lower(e["key"]) == name.lower())
        exact = F.filter(folded, lambda e: e["key"] == name)
        return F.coalesce(F.get(exact, F.lit(0)), F.get(folded, F.lit(0)))["value"]

    rows = entries.select(*[value(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    rejects = parsed.where(F.col("m").isNull() & (F.trim(F.col("line")) != "")).select("line")
    return rows, rejects
