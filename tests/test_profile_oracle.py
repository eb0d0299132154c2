"""Profile jobs against the DuckDB statements that state their results."""

import pytest

from tests.compare import assert_same_rows
from viewlytics.plans import oracle, profile

JOBS = {
    "bronze_rows": profile.bronze_ingest,
    "category_pivot": profile.category_pivot,
    "most_watch": profile.most_watch,
    "silver_table": profile.silver_table,
    "category_share": profile.category_share,
    "rfm_metrics": profile.rfm_metrics,
    "quantile_bins": profile.quantile_bins,
    "rfm_table": profile.rfm_table,
    "rfm_report": profile.rfm_report,
    "gold_table": profile.gold_table,
    "gold_validation": profile.gold_validation,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_oracle(spark, sf01, name):
    assert_same_rows(JOBS[name](spark, sf01), sf01, oracle.statement(name))


def test_rfm_report_sorted(spark, sf01):
    codes = [r["RFM"] for r in profile.rfm_report(spark, sf01).collect()]
    assert codes == sorted(codes)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_gold_history_matches_oracle(spark, data_dir, folder):
    from viewlytics.plans import jobs

    root = f"{data_dir}/{folder}"
    assert_same_rows(jobs.gold_scd2_daily(spark, root), root, oracle.statement("gold_scd2_daily"))


def test_segment_transitions_match_oracle(spark, sf01):
    from viewlytics.plans import jobs

    assert_same_rows(jobs.segment_transition_daily(spark, sf01), sf01, oracle.statement("segment_transition_daily"))
