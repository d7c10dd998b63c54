"""Reading payloads, JSON lines and stored tables; the inputs are made up for the tests."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorframe.functions.json_fields import number_text, parse_payload, payload_reason
from sensorframe.operators.quantiles import approx_quartiles
from sensorframe.plans import cardio, sonar, washing
from sensorframe.sources.files import read_json_lines
from sensorframe.sources.tables import stream_table

PAYLOADS = {
    '{"d":{"temp":1}}': "ok", ' {"d":{"temp":1}}\n': "ok", '{"d":{"temp":1}}{"d":{"temp":2}}': "not_json",
    '{"d":{}},{"d":{}}': "not_json", '{"d":{}}],[{"d":{}}': "not_json", "21.5 C": "not_json", "21.5": "not_object",
    '{"d":{"temp":': "not_json", "": "not_json", '{"temp":3}': "not_object", '{"d":[1,2]}': "not_object",
    '{"d":{"a":"x]"}}': "ok", '{"d":{}} trailing': "not_json", "[1]": "not_object",
}


def test_payload_is_exactly_one_value(spark):
    rows = spark.createDataFrame([(p,) for p in [*PAYLOADS, None]], "p string")
    got = {r.p: r.reason for r in rows.select("p", payload_reason("p").alias("reason")).collect()}
    assert got == PAYLOADS | {None: "null_payload"}
    assert rows.where(parse_payload("p").isNotNull()).count() == sum(v != "not_json" for v in PAYLOADS.values())


@pytest.mark.parametrize("value, text", [
    (1e21, "1" + "0" * 21), (1e-20, "0." + "0" * 19 + "1"), (-0.0, "0"), (20.0, "20"), (40.5, "40.5"),
    (-1.25e-7, "-0.000000125"), (1.2345678e7, "12345678"), (1.5e7, "15000000"), (123456789.125, "123456789.125")])
def test_number_text(spark, value, text):
    assert spark.range(1).select(number_text(F.lit(value)).alias("t")).first().t == text


def test_json_lines_with_clashing_names_and_trailing_text(spark, tmp_path):
    lines = ['{"Doc_id":"a","x":1}', '{"doc_id":"b","x":2,"X":3}', '{"doc_id":"c"} trailing', "nonsense"]
    (tmp_path / "lines.json").write_text("\n".join(lines))
    schema = spark.createDataFrame([], "doc_id string, x double").schema
    rows, rejects = read_json_lines(spark, str(tmp_path / "lines.json"), schema)
    assert {tuple(r) for r in rows.collect()} == {("a", 1.0), ("b", 2.0)}
    assert {r.line for r in rejects.collect()} == set(lines[2:])


def test_stream_reads_files_folders_and_late_files(spark, sf0001, tmp_path):
    source = os.path.join(sf0001, "shake_docs.parquet")
    count = spark.read.parquet(source).count()
    for layout in ("file", "folder"):
        base = tmp_path / layout
        if layout == "file":
            base.mkdir()
            shutil.copy(source, base / "shake_docs.parquet")
        else:
            spark.read.parquet(source).repartition(3).write.parquet(f"{base}/shake_docs.parquet")

        def arrived():
            query = (stream_table(spark, str(base), "shake_docs").writeStream.format("parquet")
                     .option("path", f"{tmp_path}/{layout}-out").option("checkpointLocation", f"{tmp_path}/{layout}-state")
                     .trigger(availableNow=True).start())
            query.awaitTermination()
            return spark.read.parquet(f"{tmp_path}/{layout}-out").count()

        assert arrived() == count
        shutil.copy(source, base / "shake_docs_late.parquet")
        assert arrived() == 2 * count


def test_quartiles_leave_out_groups_without_values(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), ("b", float("nan"))], "m string, t double")
    assert [(r.m, r.n) for r in approx_quartiles(rows, "t", ["m"]).collect()] == [("a", 2)]


def test_reports_describe_stored_columns(spark, sf0001, tmp_path):
    for table, report in (("washing_readings", washing.schema_report), ("cardio_records", cardio.cardio_column_profile)):
        stored = pd.read_parquet(os.path.join(sf0001, f"{table}.parquet")).assign(extra=1)
        stored.to_parquet(tmp_path / f"{table}.parquet")
        assert [r.name for r in report(spark, str(tmp_path)).orderBy("position").collect()] == list(stored.columns)


def test_sonar_lines_with_unknown_labels_are_set_aside(spark, tmp_path):
    lines = [",".join([str(i), *[str((i % 7 + band) % 10 / 10) for band in range(60)], "MRQ"[i % 3]]) for i in range(90)]
    (tmp_path / "sonar.csv").write_text("\n".join(lines))
    sonar.model_report(spark, str(tmp_path / "sonar.csv"), str(tmp_path / "work"))
    rejected = spark.read.parquet(str(tmp_path / "work" / "rejects")).collect()
    assert {r.line for r in rejected} == {line for line in lines if line.endswith("Q")}
