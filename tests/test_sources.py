"""Readers of daily JSON log files, on small files written by the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from viewlytics.sources import lines
from viewlytics.sources.logs import file_dates, read_log_files, scan_date_range, scan_paths, scan_raw, to_bronze, undated_files

LOG_FIELDS = (
    "_index string, _type string, _id string, _score long, "
    "_source struct<Contract: string, Mac: string, TotalDuration: long, AppName: string>"
)


def _line(i, contract="AB1", app="VOD", duration=10):
    return json.dumps({"_index": "logs", "_type": "view", "_id": f"id{i}", "_score": 0,
                       "_source": {"Contract": contract, "Mac": "M1", "TotalDuration": duration, "AppName": app}})


@pytest.fixture()
def feed(tmp_path):
    files = {
        "log_content/20250601.json": [_line(1), _line(2), _line(2)],  # a repeated line stays repeated
        "log_content/2025/06/20250615.json": [_line(3, contract="  x "), json.dumps({"_id": "id4", "_source": None})],
        "log_content/export_20250712/20250630.json": [_line(5)],  # eight other digits in the folder
        "log_content/manual_export.json": [_line(6)],  # no date in the name
        "log_content/late/20250615.json": [_line(7), json.dumps({"_id": "id8", "extra": 1})],
    }
    for rel, lines in files.items():
        path = tmp_path / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    return str(tmp_path)


def test_bronze_from_files(spark, feed):
    raw = read_log_files(spark, feed)
    bronze = to_bronze(raw)
    got = sorted((r["Date"], r["Id"], r["Contract"]) for r in bronze.collect())
    d1, d15, d30 = dt.date(2025, 6, 1), dt.date(2025, 6, 15), dt.date(2025, 6, 30)
    assert got == sorted(
        [(d1, "id1", "AB1"), (d1, "id2", "AB1"), (d1, "id2", "AB1"), (d15, "id3", "  x "), (d15, "id4", None),
         (d30, "id5", "AB1"), (d15, "id7", "AB1"), (d15, "id8", None)]
    )
    assert [r["file_path"] for r in undated_files(raw).collect()] == ["log_content/manual_export.json"]
    paths = {r["file_path"] for r in raw.select("file_path").distinct().collect()}
    assert "log_content/2025/06/20250615.json" in paths


def test_raw_keeps_nesting_and_date_text(spark, feed):
    rows = scan_raw(read_log_files(spark, feed)).collect()
    assert len(rows) == 9
    assert sorted({r["Date"] for r in rows}, key=str) == sorted({None, "20250601", "20250615", "20250630"}, key=str)


def test_broken_line_fails_the_read(spark, tmp_path):
    (tmp_path / "20250601.json").write_text(_line(1) + "\n" + '{"_id": "broken"\n')  # deliberately truncated line
    with pytest.raises(Exception):
        read_log_files(spark, str(tmp_path)).collect()


def _files_read(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    total = 0
    stack = [plan]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan"):
            metrics = node.metrics()
            if metrics.contains("numFiles"):
                total += metrics.apply("numFiles").value()
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
    return total


def test_date_range_reads_only_its_files(spark, feed):
    raw = read_log_files(spark, feed)
    picked = scan_date_range(raw, "20250610", "20250620")
    assert sorted(r["Id"] for r in picked.collect()) == ["id3", "id4", "id7", "id8"]
    assert _files_read(scan_date_range(raw, "20250610", "20250620")) == 2


@pytest.mark.parametrize("start,end", [("20250620", "20250610"), ("2025-06-10", "20250620"), ("20250632", "20250701")])
def test_date_range_rejects_bad_parameters(spark, feed, start, end):
    with pytest.raises(ValueError):
        scan_date_range(read_log_files(spark, feed), start, end)


def test_scan_paths_globs(spark, feed):
    raw = read_log_files(spark, feed)
    got = scan_paths(raw, ["log_content/2025/06/*.json", "log_content/late/*.json", "log_content/late/2025*.json"])
    assert sorted(r["Id"] for r in got.collect()) == ["id3", "id4", "id7", "id8"]
    with pytest.raises(FileNotFoundError):
        scan_paths(raw, ["log_content/nothing/*.json"])


def test_json_paths_argument(spark, feed):
    raw = read_log_files(spark, feed, ["log_content/20250601.json"])
    assert raw.count() == 3
    assert raw.agg(F.max("file_path")).first()[0] == "log_content/20250601.json"


def test_day_from_full_path_on_request(spark, feed):
    raw = read_log_files(spark, feed)
    by_path = {r["Id"]: r["Date"] for r in to_bronze(raw, date_from="path").collect()}
    by_name = {r["Id"]: r["Date"] for r in to_bronze(raw).collect()}
    assert by_name["id5"] == dt.date(2025, 6, 30)
    assert by_path["id5"] == dt.date(2025, 7, 12)  # the folder's digits come first
    with pytest.raises(ValueError):
        to_bronze(raw, date_from="folder")


def test_lines_are_parsed_once(spark):
    rows = spark.createDataFrame([("feed/20250601.json", 1, '{"_id": "x"}')], "file_path string, line_no bigint, line string")
    parsed = lines.parse_lines(rows)
    for found in (lines.valid_rows(parsed), lines.quarantined(parsed)):
        # one parse inside a list and one inside an object
        assert 1 <= found._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") <= 2


def test_undated_files_are_told_by_file_not_by_row(spark):
    rows = spark.createDataFrame([("feed/notes.json",), ("feed/notes.json",), ("feed/20250601.json",)], "file_path string")
    found = undated_files(rows)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Filter") < plan.index("Aggregate")
    assert [tuple(r) for r in found.collect()] == [("feed/notes.json", 2)]
