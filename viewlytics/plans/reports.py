"""Activity, quality and enrichment reports over the whole feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.functions import json_total
from viewlytics.operators import activity, clusters, enrich, quality, sketches, validation, viewing
from viewlytics.plans import jobs, profile
from viewlytics.plans.feed import WINDOW_END, WINDOW_START, Feed
from viewlytics.schemas import BRONZE_SCHEMA
from viewlytics.sources.logs import scan_date_range, scan_paths, scan_raw


def daily_category_watch(spark: SparkSession, root: str) -> DataFrame:
    """Daily watch time, rows and viewers per category, all days."""
    feed = Feed(spark, root)
    return activity.daily_category_watch(feed.bronze(), feed.app_categories())


def category_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly counted watch time per category with week-over-week change."""
    feed = Feed(spark, root)
    return activity.category_trend_weekly(feed.bronze(), feed.app_categories())


def app_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows, duration and contracts of every app name as logged."""
    return activity.app_daily_usage(Feed(spark, root).bronze())


def daily_active_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active contracts per day."""
    return activity.daily_active_contracts(Feed(spark, root).bronze())


def approx_distinct_contracts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct active contracts per day."""
    return activity.approx_daily_active_contracts(Feed(spark, root).bronze())


def contract_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rows, duration and boxes per contract and day."""
    return activity.contract_daily_activity(Feed(spark, root).bronze())


def devices_per_contract(spark: SparkSession, root: str) -> DataFrame:
    """Boxes per contract and how many are shared with other contracts."""
    return activity.devices_per_contract(Feed(spark, root).bronze())


def top_contracts_by_watch(spark: SparkSession, root: str) -> DataFrame:
    """The 100 contracts with the most counted watch time."""
    return activity.top_contracts_by_watch(profile.build_gold(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold contracts and watch time per segment and most-watched category."""
    return activity.segment_summary(profile.build_gold(spark, root))


def watch_by_plan_region(spark: SparkSession, root: str) -> DataFrame:
    """Gold watch time by current plan and region."""
    return enrich.watch_by_plan_region(profile.build_gold(spark, root), Feed(spark, root).history())


def viewing_with_plan_asof(spark: SparkSession, root: str) -> DataFrame:
    """Counted watch time by the plan in force on the viewing day."""
    feed = Feed(spark, root)
    return enrich.viewing_with_plan_asof(feed.bronze(), feed.app_categories(), feed.history())


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Segment moves between the mid-month and the month-end RFM runs."""
    early = profile.scored(spark, root, start=WINDOW_START, end=dt.date(2025, 6, 15), report_date=dt.date(2025, 6, 16))
    late = profile.scored(spark, root)
    return activity.segment_migration(early, late)


def contract_churn_watch(spark: SparkSession, root: str) -> DataFrame:
    """Contracts watching in the first half of the month and silent in the second, with their mid-month segment."""
    first, second = (WINDOW_START, dt.date(2025, 6, 15)), (dt.date(2025, 6, 16), WINDOW_END)
    segments = profile.scored(spark, root, start=first[0], end=first[1], report_date=dt.date(2025, 6, 16))
    return activity.churn_watch(Feed(spark, root).month(), segments, first, second)


def invalid_contract_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a missing, short, padded or lower-case contract code."""
    return quality.invalid_contract_report(Feed(spark, root).bronze())


def unknown_app_report(spark: SparkSession, root: str) -> DataFrame:
    """App names the mapping does not know, with their volume."""
    feed = Feed(spark, root)
    return quality.unknown_app_report(feed.bronze(), feed.app_categories())


def duration_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows with missing, zero, negative or over-a-day durations."""
    return quality.duration_outlier_report(Feed(spark, root).bronze())


def bronze_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null and distinct counts of every bronze column."""
    return quality.null_profile(Feed(spark, root).bronze())


def contract_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Logged contracts that the dimension does not know."""
    feed = Feed(spark, root)
    return quality.contract_orphans(feed.bronze(), feed.history())


def contract_skew_top(spark: SparkSession, root: str) -> DataFrame:
    """The 20 contracts with the most rows and their share of all rows."""
    return quality.contract_skew_top(Feed(spark, root).bronze())


def log_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files with their dates, modification time, rows and lateness."""
    return quality.file_inventory(Feed(spark, root).raw_logs())


def app_category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every logged app name with its category or 'Unknown'."""
    feed = Feed(spark, root)
    return quality.app_category_lookup(feed.bronze(), feed.app_categories())


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated lines per delivered file."""
    return quality.duplicate_line_report(Feed(spark, root).raw_logs())


def bronze_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows with exact repeats removed."""
    return quality.bronze_dedup(Feed(spark, root).bronze())


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Late lines per day: repeats of on-time lines and new ones."""
    feed = Feed(spark, root)
    return quality.late_rows_report(feed.raw_logs())


def scan_log_date_range(spark: SparkSession, root: str, start: str = "20250610", end: str = "20250620") -> DataFrame:
    """Bronze rows of the files dated within an inclusive range."""
    return scan_date_range(Feed(spark, root).raw_logs(), start, end)


def scan_log_raw(spark: SparkSession, root: str) -> DataFrame:
    """Nested log records with the date text of their file name."""
    return scan_raw(Feed(spark, root).raw_logs())


def scan_log_paths(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of the June folder and the late-delivery folder."""
    return scan_paths(Feed(spark, root).raw_logs(), ["log_content/2025/06/*.json", "log_content/late/*.json"])


def json_map_total(spark: SparkSession, root: str) -> DataFrame:
    """Total of each event's JSON amounts, also as two-decimal text."""
    events = Feed(spark, root).table("events")
    total = json_total.json_map_total(F.col("props"))
    return events.select("event_id", total.alias("total"), json_total.two_decimals(total).alias("total_text"))


def bronze_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Schema of the stored bronze table against the bronze contract."""
    stored = jobs.bronze_load(spark, root)
    return validation.schema_status(stored, BRONZE_SCHEMA)


def approx_heavy_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts producing at least one percent of all rows, from mergeable one-pass summaries."""
    return sketches.heavy_contracts(Feed(spark, root).bronze())


def approx_watch_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch median and 90th percentile of single viewing durations per category."""
    feed = Feed(spark, root)
    return sketches.watch_quantiles(feed.bronze(), feed.app_categories())


def viewer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Taste clusters of contracts from their category shares over the month."""
    feed = Feed(spark, root)
    pivot = viewing.category_pivot(feed.month(), feed.app_categories(), start=WINDOW_START, end=WINDOW_END)
    return clusters.viewer_clusters(viewing.category_share(pivot))
