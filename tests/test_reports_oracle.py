"""Report jobs against the DuckDB statements that state their results."""

import pytest

from tests.compare import assert_same_rows
from viewlytics.plans import oracle, reports

JOBS = {
    "daily_category_watch": reports.daily_category_watch,
    "app_daily_usage": reports.app_daily_usage,
    "category_trend_weekly": reports.category_trend_weekly,
    "contract_churn_watch": reports.contract_churn_watch,
    "daily_active_contracts": reports.daily_active_contracts,
    "contract_daily_activity": reports.contract_daily_activity,
    "devices_per_contract": reports.devices_per_contract,
    "top_contracts_by_watch": reports.top_contracts_by_watch,
    "segment_summary": reports.segment_summary,
    "watch_by_plan_region": reports.watch_by_plan_region,
    "viewing_with_plan_asof": reports.viewing_with_plan_asof,
    "invalid_contract_report": reports.invalid_contract_report,
    "unknown_app_report": reports.unknown_app_report,
    "duration_outlier_report": reports.duration_outlier_report,
    "bronze_null_profile": reports.bronze_null_profile,
    "contract_orphans": reports.contract_orphans,
    "contract_skew_top": reports.contract_skew_top,
    "log_file_inventory": reports.log_file_inventory,
    "app_category_lookup": reports.app_category_lookup,
    "duplicate_line_report": reports.duplicate_line_report,
    "bronze_dedup": reports.bronze_dedup,
    "late_rows_report": reports.late_rows_report,
    "scan_log_date_range": reports.scan_log_date_range,
    "scan_log_raw": reports.scan_log_raw,
    "scan_log_paths": reports.scan_log_paths,
}


@pytest.mark.parametrize("name", ["invalid_contract_report", "unknown_app_report", "late_rows_report", "devices_per_contract"])
def test_matches_oracle_on_odd_rows(spark, data_dir, name):
    odd = f"{data_dir}/odd"
    assert_same_rows(JOBS[name](spark, odd), odd, oracle.statement(name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_map_total_on_events(spark, data_dir, folder):
    import json

    root = f"{data_dir}/{folder}"
    got = {}
    for r in reports.json_map_total(spark, root).collect():
        got.setdefault(r["event_id"], []).append((r["total"], r["total_text"]))
    props = spark.read.parquet(f"{root}/events.parquet").select("event_id", "props").collect()
    assert sum(len(v) for v in got.values()) == len(props)
    for row in props:
        text = row["props"]
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict) and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in obj.values()):
            want = float(sum(obj.values()))
            assert any(t is not None and abs(t - want) < 1e-9 for t, _ in got[row["event_id"]])
