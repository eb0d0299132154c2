"""Storage jobs: stored rows, layout after optimize, save modes, the two pipelines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from viewlytics.operators import pseudonyms
from viewlytics.plans import jobs, oracle
from viewlytics.plans.feed import Feed
from viewlytics.session import work_table
from viewlytics.sinks import maintenance, tables

BRONZE_JOBS = {
    "bronze_load": jobs.bronze_load,
    "bronze_optimize": jobs.bronze_optimize,
    "late_day_reload": jobs.late_day_reload,
    "sink_table_modes": jobs.sink_table_modes,
}
GOLD_JOBS = {
    "sink_parquet": jobs.sink_parquet,
    "gold_direct_job": jobs.gold_direct_job,
    "gold_medallion_job": jobs.gold_medallion_job,
}


@pytest.mark.parametrize("name", sorted(BRONZE_JOBS))
def test_bronze_jobs_keep_rows(spark, sf01, name):
    assert_same_rows(BRONZE_JOBS[name](spark, sf01), sf01, oracle.statement("bronze_rows"))


@pytest.mark.parametrize("name", sorted(GOLD_JOBS))
def test_gold_jobs_store_gold(spark, sf01, name):
    assert_same_rows(GOLD_JOBS[name](spark, sf01), sf01, oracle.statement("gold_table"))


def test_json_ingest_quarantine(spark, sf01):
    assert_same_rows(jobs.json_ingest_quarantine(spark, sf01), sf01, oracle.statement("json_ingest_quarantine"))


def _files_per_day(spark, name):
    out = {}
    for f in tables.files(spark, name):
        out.setdefault(f.split("Date=")[1].split("/")[0], []).append(f)
    return out


def test_optimize_compacts_and_clusters(spark, sf01):
    from viewlytics.plans.feed import Feed

    name = work_table(spark, "bronze_test")
    bronze = Feed(spark, sf01).bronze()
    # many small files per day, as a load without clustering writes them
    tables.write_table(bronze.repartition(16), name, "overwrite", partition_by=["Date"])
    before = _files_per_day(spark, name)
    rows_before = tables.read_table(spark, name).groupBy(*tables.read_table(spark, name).columns).count()
    maintenance.optimize(spark, name)
    after = _files_per_day(spark, name)
    for day, files in before.items():
        assert len(after[day]) < len(files) or len(files) == 1
    # per-file Contract ranges inside a day do not overlap
    ranges = (
        spark.read.parquet(*[f for fs_ in after.values() for f in fs_])
        .withColumn("f", F.input_file_name())
        .groupBy("f")
        .agg(F.min("Contract").alias("lo"), F.max("Contract").alias("hi"))
        .collect()
    )
    by_day = {}
    for r in ranges:
        by_day.setdefault(r["f"].split("Date=")[1].split("/")[0], []).append((r["lo"], r["hi"]))
    for spans in by_day.values():
        spans = sorted(s for s in spans if s[0] is not None)
        for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
            assert hi1 <= lo2
    rows_after = tables.read_table(spark, name).groupBy(*tables.read_table(spark, name).columns).count()
    assert rows_before.exceptAll(rows_after).count() == 0 and rows_after.exceptAll(rows_before).count() == 0


def test_save_modes(spark):
    name = work_table(spark, "modes_test")
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(2, "b")], "k int, v string")
    assert tables.write_table(a, name, "error")
    with pytest.raises(tables.TableExistsError):
        tables.write_table(a, name, "error")
    assert not tables.write_table(b, name, "ignore")
    tables.write_table(b, name, "append")
    with pytest.raises(tables.SchemaMismatchError):
        tables.write_table(b.withColumn("x", F.lit(1)), name, "append")
    assert sorted(r["k"] for r in tables.read_table(spark, name).collect()) == [1, 2]
    tables.write_table(b, name, "overwrite")
    assert [r["k"] for r in tables.read_table(spark, name).collect()] == [2]
    assert spark.sql(f"SELECT k FROM {name}").collect() == [(2,)]


def test_failed_write_keeps_previous_version(spark):
    name = work_table(spark, "fail_test")
    tables.write_table(spark.createDataFrame([(1,)], "k int"), name, "error")
    bad = spark.range(5).select(F.raise_error(F.lit("boom")).cast("int").alias("k"))
    with pytest.raises(Exception):
        tables.write_table(bad, name, "overwrite")
    assert [r["k"] for r in tables.read_table(spark, name).collect()] == [1]


def test_replace_partitions_leaves_other_days(spark):
    name = work_table(spark, "parts_test")
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    first = spark.createDataFrame([(d1, 1), (d2, 2)], "Date date, v int")
    tables.write_table(first, name, "error", partition_by=["Date"])
    old_files = {f for f in tables.files(spark, name) if "2025-06-01" in f}
    tables.replace_partitions(spark.createDataFrame([(d2, 20), (d2, 21)], "Date date, v int"), name, "Date")
    rows = sorted((r["Date"], r["v"]) for r in tables.read_table(spark, name).collect())
    assert rows == [(d1, 1), (d2, 20), (d2, 21)]
    new_files = set(tables.files(spark, name))
    assert old_files <= new_files


def test_direct_job_rerun_and_registration(spark, sf0001):
    from viewlytics.plans.feed import Feed

    feed = Feed(spark, sf0001)
    gold = work_table(spark, "gold_rerun")
    name = jobs.run_direct_job(spark, feed.raw_logs(), feed.app_categories(), gold, database="rerun_db")
    first = spark.table(name).collect()
    name2 = jobs.run_direct_job(spark, feed.raw_logs(), feed.app_categories(), gold, database="rerun_db")
    assert name == name2
    assert sorted(map(tuple, spark.table(name).collect())) == sorted(map(tuple, first))


def test_zorder_narrows_files_for_either_column(spark):
    name = work_table(spark, "zorder_test")
    grid = spark.range(64 * 64).select(
        F.lit(dt.date(2025, 6, 1)).alias("Date"),
        F.format_string("C%03d", (F.col("id") / 64).cast("int")).alias("Contract"),
        (F.col("id") % 64).cast("int").alias("Box"),
    )
    tables.write_table(grid.repartition(16), name, "error", partition_by=["Date"])
    maintenance.optimize(spark, name, ["Contract", "Box"], zorder=True, min_files=16)
    files = tables.files(spark, name)
    stats = (
        spark.read.parquet(*files)
        .withColumn("f", F.input_file_name())
        .groupBy("f")
        .agg(F.min("Contract").alias("c0"), F.max("Contract").alias("c1"), F.min("Box").alias("b0"), F.max("Box").alias("b1"))
        .collect()
    )
    assert 12 <= len(stats) <= 20
    by_contract = sum(1 for r in stats if r["c0"] <= "C010" <= r["c1"])
    by_box = sum(1 for r in stats if r["b0"] <= 10 <= r["b1"])
    assert by_contract <= 4 and by_box <= 4
    assert tables.read_table(spark, name).count() == 64 * 64


def test_many_partition_replacements_stay_readable(spark):
    name = work_table(spark, "replaced_test")
    for i in range(10):
        day = dt.date(2025, 6, 1 + i % 3)
        tables.replace_partitions(spark.createDataFrame([(day, i)], "Date date, v int"), name, "Date", marks={"batch_id": i})
    assert len(tables.files(spark, name)) == 3 and tables.marks(spark, name)["batch_id"] == "9"
    rows = sorted((r["Date"].day, r["v"]) for r in tables.read_table(spark, name).collect())
    assert rows == [(1, 9), (2, 7), (3, 8)]
    tables.replace_partitions(spark.createDataFrame([], "Date date, v int"), name, "Date", values=[dt.date(2025, 6, 2)], drop=[dt.date(2025, 6, 3)])
    assert [r["v"] for r in tables.read_table(spark, name).collect()] == [9]


def test_overlapping_writers_lose_nothing(spark):
    name = work_table(spark, "writers_test")
    day = lambda d, v: spark.createDataFrame([(dt.date(2025, 6, d), v)], "Date date, v int")
    values = lambda: sorted(r.v for r in tables.read_table(spark, name).collect())
    tables.write_table(day(1, 1), name, partition_by=["Date"])
    seen = tables.files(spark, name)
    # another writer appends while the first one still works on the rows that it read
    tables.write_table(day(2, 2), name, "append")
    with pytest.raises(tables.TableChangedError):
        tables.write_table(day(1, 10), name, "overwrite", partition_by=["Date"], based_on=seen)
    assert values() == [1, 2]
    tables.replace_partitions(day(1, 10), name, "Date")
    tables.write_table(day(1, 11), name, "append")
    assert values() == [2, 10, 11]


def test_a_table_without_partitions_is_clustered(spark):
    name = work_table(spark, "flat_test")
    tables.write_table(spark.range(1000).selectExpr("id % 7 as Contract", "id").repartition(9), name)
    maintenance.optimize(spark, name)
    assert len(tables.files(spark, name)) == 1 and tables.read_table(spark, name).count() == 1000


def test_gold_history_restarts_after_last_applied_day(spark, sf0001):
    from viewlytics.plans.feed import Feed

    feed = Feed(spark, sf0001)
    name = work_table(spark, "gold_history_restart")
    first = jobs.run_gold_history(spark, feed.raw_logs(), feed.app_categories(), name, last_report_day=dt.date(2025, 6, 10))
    assert first[0] == dt.date(2025, 6, 2) and first[-1] == dt.date(2025, 6, 10)
    assert jobs.run_gold_history(spark, feed.raw_logs(), feed.app_categories(), name, last_report_day=dt.date(2025, 6, 10)) == []
    rest = jobs.run_gold_history(spark, feed.raw_logs(), feed.app_categories(), name)
    assert rest[0] == dt.date(2025, 6, 11) and rest[-1] == dt.date(2025, 7, 1)
    resumed = jobs.read_gold_history(spark, name)
    whole = jobs.gold_scd2_daily(spark, sf0001)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_zorder_spreads_a_hot_value(spark):
    name = work_table(spark, "zorder_hot")
    hot = spark.range(6000).select(
        F.lit(dt.date(2025, 6, 1)).alias("Date"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("C%04d", F.col("id"))).alias("Contract"),
        (F.col("id") % 50).cast("int").alias("Box"),
    )
    tables.write_table(hot, name, "error", partition_by=["Date"])
    maintenance.optimize(spark, name, ["Contract", "Box"], zorder=True, min_files=12)
    files = tables.files(spark, name)
    per_file = spark.read.parquet(*files).withColumn("f", F.input_file_name()).filter(F.col("Contract") == "HOT").groupBy("f").count().collect()
    assert len(per_file) >= 2
    assert max(r["count"] for r in per_file) < 2000
    assert tables.read_table(spark, name).count() == 6000


def test_zorder_keeps_rows_of_many_values(spark):
    name = work_table(spark, "zorder_many")
    grid = spark.range(2000).select(
        F.lit(dt.date(2025, 6, 1)).alias("Date"), F.format_string("C%04d", F.col("id")).alias("Contract"), (F.col("id") % 7).cast("int").alias("Box")
    )
    tables.write_table(grid, name, "error", partition_by=["Date"])
    maintenance.optimize(spark, name, ["Contract", "Box"], zorder=True, min_files=8)
    assert tables.read_table(spark, name).count() == 2000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_facts_match_their_statement(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(jobs.silver_facts_job(spark, root), root, oracle.statement("silver_facts_job"))


def test_silver_facts_and_rows_set_aside_are_all_rows(spark, sf0001):
    feed, name = Feed(spark, sf0001), work_table(spark, "facts_test")
    for _ in range(2):  # a rerun gives the same tables
        kept = jobs.run_silver_facts(feed.bronze(), feed.app_categories(), feed.history(), name).count()
        aside = tables.read_table(spark, f"{name}_set_aside")
        assert kept + aside.count() == feed.bronze().distinct().count() and aside.where("reason is null").isEmpty()


def test_pseudonyms_depend_on_the_secret_alone(spark, sf0001):
    first, again, other = (jobs.shareable_log_extract(spark, sf0001, secret) for secret in ("made up", "made up", "another"))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(first) == rows(again)
    people = lambda df: {r.person for r in df.select("person").distinct().collect()} - {None}
    assert not people(first) & people(other) and len(people(first)) == len(people(other))
    sums = lambda df, code: sorted((r["count"], r["sum(TotalDuration)"] or 0) for r in df.groupBy(code).agg(F.count("*").alias("count"), F.sum("TotalDuration")).collect())
    bronze = Feed(spark, sf0001).bronze()
    assert sums(first, "person") == sums(bronze, "Contract") and sums(first, "box") == sums(bronze, "Mac")
    assert first.where("person is null").count() == bronze.where("Contract is null").count()
    assert "made up" not in pseudonyms.shareable(bronze, "made up")._jdf.queryExecution().toString()


def test_lines_with_an_own_schema(spark, sf01):
    source = '"_source": {"Contract": "C1", "TotalDuration": 5, "Extra": %s}'
    lines = [
        '{"_id": "a", "_routing": "r", ' + source % '{"Bitrate": 7, "x": 1}' + "}", '{"_id": "b", ' + source % "null" + "}", '{"_id": "c"}',
        '{"_routing": 5}', "{" + source % "[]" + "}", "{" + source % '{"Bitrate": "7"}' + "}", "{" + source % '{"Bitrate": 7.5}' + "}",
    ]
    rows = spark.createDataFrame([("20250601.json", k, line) for k, line in enumerate(lines)], "file_path string, line_no long, line string")
    name = work_table(spark, "own_schema_test")
    got = {r.line_no: (r.Id, r.Contract, r.Routing, r.Bitrate) for r in jobs.ingest_lines(rows, name, jobs.EXTENDED_LOG_SCHEMA).collect()}
    assert got == {0: ("a", "C1", "r", 7), 1: ("b", "C1", None, None), 2: ("c", None, None, None)}
    reasons = {r.line_no: r.reason for r in tables.read_table(spark, f"{name}_quarantine").collect()}
    assert reasons == {3: "wrong_type:Routing", 4: "wrong_type:Extra", 5: "wrong_type:Bitrate", 6: "wrong_type:Bitrate"}
    assert jobs.json_ingest_own_schema(spark, sf01).count() <= jobs.json_ingest_quarantine(spark, sf01).count()
