"""Jobs on how customers watch: households, sessions, retention, habits over time, and what is stored about them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.operators import enrich, moves, playbacks, shifts, summaries, tenure
from viewlytics.operators.households import households as group_households
from viewlytics.operators.viewing import counted_viewing
from viewlytics.plans.dimension import scd2_replay_batches
from viewlytics.plans.feed import REPORT_DATE, WINDOW_END, WINDOW_START, Feed
from viewlytics.session import settings, stored, work_table
from viewlytics.sinks import tables

MONTH = (WINDOW_START, WINDOW_END)
DAY_SECONDS = 86_400
#: Spark's setting for the longest list whose values are looked up one by one in Bloom filters, and the length used here.
LOOKUP_LIMIT = "spark.sql.parquet.pushdown.inFilterThreshold"
LOOKUPS = 1000


def weeks(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Whole weeks from Monday on within a period."""
    monday = start + dt.timedelta(days=-start.weekday() % 7)
    starts = (monday + dt.timedelta(weeks=k) for k in range((end - monday).days // 7 + 1))
    return [(s, s + dt.timedelta(days=6)) for s in starts if s + dt.timedelta(days=6) <= end]


def _counted(feed: Feed) -> DataFrame:
    return counted_viewing(feed.month(), feed.app_categories())


def households(spark: SparkSession, root: str) -> DataFrame:
    """Contracts grouped by the boxes that they shared, in the log or in playbacks."""
    feed = Feed(spark, root)
    logged = feed.raw_logs().select("_source.Contract", "_source.Mac")
    return group_households(logged.union(feed.table("playbacks").select("Contract", "Mac")))


def period_watch_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of single viewing durations per category, for each week and the month, from stored daily summaries."""
    name = work_table(spark, "watch_summaries")
    summaries.store_watch_summaries(_counted(Feed(spark, root)), name)
    return summaries.watch_quantiles(tables.read_table(spark, name), [*weeks(*MONTH), MONTH])


def contract_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many contracts of one day or week come back in a later one, from stored daily summaries."""
    name = work_table(spark, "contract_summaries")
    summaries.store_contract_summaries(Feed(spark, root).month(), name)
    days = [(day, day) for day in (WINDOW_START + dt.timedelta(days=k) for k in range((WINDOW_END - WINDOW_START).days + 1))]
    return summaries.retention(tables.read_table(spark, name), {"day": days, "week": weeks(*MONTH)})


def viewing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sittings in front of one box: playbacks with pauses of at most half an hour."""
    return playbacks.viewing_sessions(Feed(spark, root).table("playbacks"))


def peak_concurrent_playbacks(spark: SparkSession, root: str) -> DataFrame:
    """The busiest moment of every hour of the month."""
    hours = 24 * ((WINDOW_END - WINDOW_START).days + 1)
    return playbacks.peak_concurrency(Feed(spark, root).table("playbacks"), dt.datetime.combine(WINDOW_START, dt.time()), hours)


def app_move_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Common orders of main apps over the days of the month."""
    return moves.move_patterns(moves.app_paths(_counted(Feed(spark, root))))


def plan_tenure_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of contracts that keep a plan longer than each number of days, with those that still have it."""
    stays = tenure.plan_stays(scd2_replay_batches(spark, root), dt.datetime.combine(REPORT_DATE, dt.time()))
    return tenure.survival_curve(stays)


def category_watch_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a category's watch time moved to a new level; rows of more than a day are faults and left out."""
    feed = Feed(spark, root)
    daily = _counted(feed).where(F.col("TotalDuration") <= DAY_SECONDS).groupBy("Date", "category").agg(F.sum("TotalDuration").alias("watch"))
    return shifts.level_shifts(daily, feed.app_categories(), *MONTH)


def watch_cube(spark: SparkSession, root: str) -> DataFrame:
    """Watch time by plan, region and category with every subtotal."""
    feed = Feed(spark, root)
    return enrich.watch_cube(_counted(feed), feed.history())


def store_searchable(bronze: DataFrame, name: str, column: str = "Contract") -> None:
    """Store bronze as it comes, with a Bloom filter of ``column`` in each section of its files."""
    bloom = {f"parquet.bloom.filter.enabled#{column}": "true", f"parquet.bloom.filter.adaptive.enabled#{column}": "true"}
    tables.write_table(bronze, name, "overwrite", partition_by=["Date"], options=bloom)


def rows_of(table: DataFrame, values: Sequence[str | None], column: str = "Contract") -> DataFrame:
    """All rows with one of ``values``, a list short enough for the driver; null asks for nothing.

    Each row is compared with a hash set, whatever the list's length.  Readers
    look up lists of up to ``LOOKUP_LIMIT`` values in Bloom filters (see
    :func:`store_rows_of`), so a longer one is also given in parts.
    """
    wanted, found = sorted({v for v in values if v is not None}), F.col(column)
    parts = [found.isin(wanted[k : k + LOOKUPS]) for k in range(0, len(wanted), LOOKUPS)] or [F.lit(False)]
    return table.where(parts[0]) if len(parts) == 1 else table.where(found.isin(wanted) & reduce(lambda a, b: a | b, parts))


def store_rows_of(table: DataFrame, values: Sequence[str | None], column: str = "Contract") -> DataFrame:
    """The rows of :func:`rows_of` as a stored extract; sections of the table without any of the values are not read."""
    with settings(table.sparkSession, {LOOKUP_LIMIT: LOOKUPS}):
        return stored(rows_of(table, values, column), "rows-of")


def contract_data_request(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 6, 15)) -> DataFrame:
    """Every stored log row of the contracts that were updated on ``day``."""
    feed, name = Feed(spark, root), work_table(spark, "bronze_searchable")
    store_searchable(feed.bronze(), name)
    asked = feed.updates().where(F.to_date("effective_time") == F.lit(day)).select("Contract").distinct()
    return store_rows_of(tables.read_table(spark, name), [r[0] for r in asked.collect()])
