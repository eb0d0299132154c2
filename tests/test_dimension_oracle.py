"""Dimension jobs against the DuckDB statements that state their results."""

import pytest

from tests.compare import assert_same_rows
from viewlytics.plans import dimension, oracle

JOBS = {
    "scd2_changes": dimension.scd2_changes,
    "scd2_upsert": dimension.scd2_upsert,
    "scd2_deleted_keys": dimension.scd2_deleted_keys,
    "scd2_new_keys": dimension.scd2_new_keys,
    "scd2_matched_versions": dimension.scd2_matched_versions,
    "scd2_input_validation": dimension.scd2_input_validation,
    "keyed_upsert": dimension.keyed_upsert,
    "dimension_as_of": dimension.dimension_as_of,
    "dimension_integrity_check": dimension.dimension_integrity_check,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    assert_same_rows(JOBS[name](spark, root), root, oracle.statement(name))
