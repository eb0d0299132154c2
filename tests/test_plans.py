"""Physical plan checks for the main jobs: no Python, no cross joins, aggregation before shuffles."""

import pytest

from viewlytics.plans import profile, reports

JOBS = {
    "category_pivot": profile.category_pivot,
    "rfm_metrics": profile.rfm_metrics,
    "daily_category_watch": reports.daily_category_watch,
    "viewing_with_plan_asof": reports.viewing_with_plan_asof,
    "devices_per_contract": reports.devices_per_contract,
    "contract_orphans": reports.contract_orphans,
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf01, name):
    plan = _plan(JOBS[name](spark, sf01))
    for word in FORBIDDEN:
        assert word not in plan
    lines = plan.splitlines()
    # every shuffle of an aggregation's input is fed by a partial aggregation
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and i + 1 < len(lines) and "HashAggregate" in lines[i + 1]:
            assert "partial_" in lines[i + 1] or "functions=[]" in lines[i + 1] or "count(" in lines[i + 1]


def test_file_dates_come_from_a_broadcast_lookup(spark, sf01):
    plan = _plan(profile.category_pivot(spark, sf01))
    assert "BroadcastHashJoin" in plan
    assert "regexp" not in plan.split("BroadcastExchange")[0]


def test_scan_reads_only_needed_fields(spark, sf01):
    plan = _plan(profile.category_pivot(spark, sf01))
    schema = [line for line in plan.splitlines() if "FileScan parquet" in line and "view_logs" in line][0]
    assert "Mac" not in schema and "_id" not in schema


@pytest.mark.parametrize("name", ["category_pivot", "rfm_metrics"])
def test_monthly_jobs_open_only_files_of_the_month(spark, tmp_path, name):
    app = "struct('C01' as Contract, 'M' as Mac, 5L as TotalDuration, 'VOD' as AppName) as _source"
    rows = spark.range(400).selectExpr(
        "concat('logs/', date_format(date'2024-07-01' + int(id), 'yyyyMMdd'), '.json') as file_path", "timestamp_ntz'2025-07-01' as file_modified",
        "'i' as _index", "'t' as _type", "string(id) as _id", "1L as _score", app,
    )
    rows.repartitionByRange(20, "file_path").write.parquet(f"{tmp_path}/view_logs.parquet")
    spark.createDataFrame([("VOD", "MovieDuration")], "app_name string, category string").write.parquet(f"{tmp_path}/app_categories.parquet")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        out = JOBS[name](spark, str(tmp_path))
        scan = next(line for line in _plan(out).splitlines() if "FileScan parquet" in line and "view_logs" in line)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = scan.split("PushedFilters")[1]
    assert "In(file_path" in pushed and "20250615.json" in pushed and "20250531.json" not in pushed
    assert [r.Contract for r in out.collect()] == ["C01"]
