"""Laws the jobs promise, checked on the generated tables."""

import pytest
from pyspark.sql import functions as F

from viewlytics.operators import scd2
from viewlytics.plans import profile
from viewlytics.plans.feed import Feed
from viewlytics.schemas import CATEGORY_COLUMNS
from viewlytics.sources.logs import undated_files


def test_category_sums_add_up(spark, sf01):
    gold = profile.gold_table(spark, sf01)
    total = sum((F.col(c) for c in CATEGORY_COLUMNS), F.lit(0).cast("long"))
    assert gold.filter(total != F.col("SumDuration")).count() == 0
    assert gold.filter(F.col("SumDuration") <= 0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_laws(spark, data_dir, folder):
    feed = Feed(spark, f"{data_dir}/{folder}")
    history, updates = feed.history(), feed.updates()
    new_history, _, _ = scd2.upsert(history, updates)
    new_history = new_history.persist()
    assert new_history.filter("is_current").groupBy("Contract").count().filter("count > 1").count() == 0
    again, staged, _ = scd2.upsert(new_history, updates)
    assert staged.count() == 0
    assert again.exceptAll(new_history).count() == 0 and new_history.exceptAll(again).count() == 0


def test_bronze_keeps_every_dated_row(spark, sf01):
    feed = Feed(spark, sf01)
    raw = feed.raw_logs()
    undated = undated_files(raw).agg(F.sum("row_count")).first()[0] or 0
    assert feed.bronze().count() == raw.count() - undated
