"""Nothing is lost to sizes, interrupted writes, null partitions or text behind a JSON object."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewlytics.functions.json_total import json_map_total
from viewlytics.operators.viewing import category_pivot, counted_viewing
from viewlytics.plans import jobs, profile, reports
from viewlytics.session import work_table
from viewlytics.sinks import tables
from viewlytics.sources.lines import parse_lines


def test_large_mappings_and_new_categories_count(spark):
    apps = spark.range(12_000).selectExpr("concat('app', id) as app_name", "if(id = 11999, 'KaraokeDuration', 'TVDuration') as category")
    rows = [("C01", dt.date(2025, 6, 1), "app11998", 5), ("C01", dt.date(2025, 6, 1), "app11999", 7), ("C02", dt.date(2025, 6, 1), "other", 9)]
    bronze = spark.createDataFrame(rows, "Contract string, Date date, AppName string, TotalDuration long")
    assert {(r.category, r.TotalDuration) for r in counted_viewing(bronze, apps).collect()} == {("TVDuration", 5), ("KaraokeDuration", 7)}
    assert category_pivot(bronze, apps, categories=["KaraokeDuration"]).collect() == [("C01", 7)]


def test_rows_without_a_partition_value_survive_a_replacement(spark):
    name = work_table(spark, "null_partition")
    first = spark.createDataFrame([(dt.date(2025, 6, 1), 1), (dt.date(2025, 6, 2), 2), (None, 3)], "Date date, v int")
    tables.write_table(first, name, partition_by=["Date"])
    values = lambda: sorted(r.v for r in tables.read_table(spark, name).collect())
    tables.replace_partitions(first.where("v = 1").withColumn("v", F.lit(10)), name, "Date", values=[dt.date(2025, 6, 1)])
    assert values() == [2, 3, 10]
    tables.replace_partitions(first.where("v = 3").withColumn("v", F.lit(30)), name, "Date")
    assert values() == [2, 10, 30]


def test_text_behind_an_object_is_an_error(spark):
    lines = ['{"_id":"a"}', '{"_id":"a"} behind', '{"_id":"a"}{"_id":"b"}', '{"_id":"a"},{"_id":"b"}', '{"_id":"a"}] x', '{"_id":"a"}} x', "[]"]
    rows = spark.createDataFrame([("20250601.json", k, x) for k, x in enumerate(lines)], "file_path string, line_no long, line string")
    reasons = [r.reason for r in parse_lines(rows).orderBy("line_no").collect()]
    assert reasons == [None, *["broken_json"] * 5, "not_object"]


def test_amounts_must_be_numbers(spark):
    texts = ['{"a":1,"b":2.5}', "{}", '{"a":"NaN"}', '{"a":"Infinity"}', '{"a":1} x', '{"a":1},{"a":2}', "[1]", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    assert [r[0] for r in rows.orderBy("k").select(json_map_total(F.col("t"))).collect()] == [3.5, 0.0, *[None] * 6]


def test_line_ingest_sees_lines_that_arrived_since(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    lines.write.parquet(f"{tmp_path}/log_lines.parquet")
    before = jobs.json_ingest_quarantine(spark, str(tmp_path)).count()
    lines.withColumn("file_path", F.concat(F.lit("again/"), "file_path")).write.mode("append").parquet(f"{tmp_path}/log_lines.parquet")
    assert jobs.json_ingest_quarantine(spark, str(tmp_path)).count() == 2 * before > 0


def test_preview_and_clusters_cover_known_contracts(spark, sf0001):
    gold = {r.Contract for r in profile.gold_table(spark, sf0001).collect()}
    preview = {r.Contract for r in profile.gold_preview(spark, sf0001).collect()}
    assert preview and preview <= gold
    clustered = [r.Contract for r in reports.viewer_clusters(spark, sf0001).collect()]
    assert clustered and len(clustered) == len(set(clustered)) and set(clustered) <= gold
