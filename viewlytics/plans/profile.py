"""Monthly customer-profile jobs: pivot, most-watched category, RFM and gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlytics.operators import gold as gold_ops
from viewlytics.operators import rfm as rfm_ops
from viewlytics.operators import validation, viewing
from viewlytics.plans.feed import DIVISOR, REPORT_DATE, WINDOW_END, WINDOW_START, Feed
from viewlytics.schemas import GOLD_NULLABLE, GOLD_SCHEMA, GOLD_UNIQUE, gold_schema
from viewlytics.session import cut_lineage, work_table
from viewlytics.sinks import tables
from viewlytics.sources.logs import to_bronze, undated_files


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Flat bronze rows of every dated log file; files without a date are listed in a table of their own."""
    feed = Feed(spark, root)
    tables.write_table(undated_files(feed.raw_logs()), work_table(spark, "undated_files"))
    return feed.bronze()


def _pivot(spark: SparkSession, root: str) -> DataFrame:
    feed = Feed(spark, root)
    return viewing.category_pivot(feed.month(), feed.app_categories(), start=WINDOW_START, end=WINDOW_END)


def category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Watch time per contract and content category over the month."""
    return _pivot(spark, root)


def most_watch(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's most-watched category."""
    return viewing.most_watch(_pivot(spark, root))


def silver_table(spark: SparkSession, root: str) -> DataFrame:
    """Category sums plus the most-watched category."""
    return viewing.silver_table(_pivot(spark, root))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each contract's counted watch time per category."""
    return viewing.category_share(_pivot(spark, root))


def metrics(spark: SparkSession, root: str, *, start=WINDOW_START, end=WINDOW_END, report_date=REPORT_DATE) -> DataFrame:
    return rfm_ops.rfm_metrics(Feed(spark, root).bronze(start, end), report_date, start=start, end=end, divisor=DIVISOR)


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Recency, active days, frequency and watch time per contract."""
    return metrics(spark, root)


def quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Exact tertile breaks of the three scored metrics and the size of each score."""
    m = cut_lineage(metrics(spark, root))
    return rfm_ops.quantile_bins(m, rfm_ops.rfm_breaks(m))


def scored(spark: SparkSession, root: str, *, exact: bool = True, **window) -> DataFrame:
    m = cut_lineage(metrics(spark, root, **window))
    return rfm_ops.rfm_table(m, rfm_ops.rfm_breaks(m, exact=exact))


def rfm_table(spark: SparkSession, root: str) -> DataFrame:
    """RFM code and customer segment of each contract."""
    return scored(spark, root)


def rfm_report(spark: SparkSession, root: str) -> DataFrame:
    """RFM code as text with the report date, sorted by code."""
    m = cut_lineage(metrics(spark, root))
    return rfm_ops.rfm_report(m, rfm_ops.rfm_breaks(m), REPORT_DATE)


def approx_rfm_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Tertile breaks from Spark's percentile sketch, for inputs too large for exact ones."""
    m = metrics(spark, root)
    b = rfm_ops.rfm_breaks(m, exact=False)
    rows = [(name, b[name][0], b[name][1]) for name in rfm_ops.SCORED_METRICS]
    return spark.createDataFrame(rows, "metric string, q1 double, q2 double")


def approx_rfm_table(spark: SparkSession, root: str) -> DataFrame:
    """RFM codes and segments from sketch-based breaks."""
    return scored(spark, root, exact=False)


def build_gold(spark: SparkSession, root: str, *, start=WINDOW_START, end=WINDOW_END, report_date=REPORT_DATE, bronze=None) -> DataFrame:
    feed = Feed(spark, root)
    bronze = feed.bronze(start, end) if bronze is None else bronze
    return gold_ops.gold_table(bronze, feed.app_categories(), report_date, start=start, end=end, divisor=DIVISOR)


def gold_table(spark: SparkSession, root: str) -> DataFrame:
    """Customer-360 gold rows of the month."""
    return build_gold(spark, root)


def gold_validation(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the gold contract per column and check."""
    gold = cut_lineage(build_gold(spark, root))
    return validation.contract_violations(gold, GOLD_SCHEMA, nullable=GOLD_NULLABLE, unique=GOLD_UNIQUE)


def gold_preview(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Gold built from only the first ``n`` log rows that Spark reads, as a quick smoke run."""
    raw = Feed(spark, root).raw_logs().limit(n)
    return build_gold(spark, root, bronze=to_bronze(raw))


#: Apps by the way of watching, with the column that each counts into.
WAYS_OF_WATCHING = (
    ["CHANNEL", "KPLUS", "SPORT", "VOD", "FIMS", "BHD", "CHILD", "RELAX", "APP"],
    ["LiveDuration"] * 3 + ["OnDemandDuration"] * 3 + ["FamilyDuration"] * 2 + ["AppDuration"],
)


def gold_with_categories(bronze: DataFrame, app_names: Sequence[str], column_names: Sequence[str]) -> DataFrame:
    """The month's gold with own categories, paired with the apps by position, checked against its contract."""
    mapping = dict(zip(app_names, column_names, strict=True))
    categories = list(dict.fromkeys(column_names))
    gold = cut_lineage(
        gold_ops.gold_table(bronze, mapping, REPORT_DATE, start=WINDOW_START, end=WINDOW_END, divisor=DIVISOR, categories=categories)
    )
    validation.gate(validation.contract_violations(gold, gold_schema(categories), nullable=GOLD_NULLABLE, unique=GOLD_UNIQUE), "gold")
    return gold


def gold_custom_categories(spark: SparkSession, root: str) -> DataFrame:
    """Gold by way of watching: live, on demand, family and apps."""
    return gold_with_categories(Feed(spark, root).month(), *WAYS_OF_WATCHING)
