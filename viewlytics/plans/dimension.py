"""Jobs on the contract dimension: type-2 upserts, reports and checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.operators import dimension, enrich, scd2
from viewlytics.plans.feed import WINDOW_END, WINDOW_START, Feed
from viewlytics.schemas import DIMENSION_ATTRIBUTES, DIMENSION_KEY
from viewlytics.sinks import tables
from viewlytics.session import stored, work_table

AS_OF_MOMENT = dt.datetime(2025, 4, 1)


@dataclass
class UpsertResult:
    inserted: int
    closed: int
    quarantined: int


def run_scd2_upsert(
    spark: SparkSession,
    history_name: str,
    updates: DataFrame,
    quarantine_name: str,
    key: str = DIMENSION_KEY,
    attrs: Sequence[str] = DIMENSION_ATTRIBUTES,
    validity: Sequence[str] = scd2.VALIDITY,
) -> UpsertResult:
    """Apply one update batch to the stored history and replace it by the new one.

    ``validity`` names the history's flag, start and end columns.  Inputs are
    checked before any row is read.  The staged changes are computed once and
    stored, and both the merge counts and the new history come from the stored
    copy.
    """
    seen = tables.files(spark, history_name)
    history, updates = (scd2.standard_names(df, validity) for df in (tables.read_table(spark, history_name), updates))
    scd2.check_inputs(history, updates, key, attrs)
    classified = scd2.classify(history, updates, key, attrs)
    staged = stored(scd2.staged_changes(classified, key, attrs), "staged-changes")
    tables.write_table(scd2.own_names(scd2.quarantine(classified, key, attrs), validity), quarantine_name, "overwrite")
    changed = scd2.own_names(scd2.apply_changes(history, staged, key, attrs), validity)
    tables.write_table(changed, history_name, "overwrite", based_on=seen)
    return UpsertResult(**scd2.merge_counts(staged), quarantined=tables.read_table(spark, quarantine_name).count())


def scd2_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store the history, apply the update batch as type-2 changes, return the new history."""
    feed = Feed(spark, root)
    name = work_table(spark, "scd2_upsert")
    tables.write_table(feed.history(), name, "error")
    run_scd2_upsert(spark, name, feed.updates(), f"{name}_quarantine")
    return tables.read_table(spark, name)


def run_replay(spark: SparkSession, history: DataFrame, updates: DataFrame, opened_name: str) -> DataFrame:
    """Apply the update days not applied yet, in order, and return the history after the last one.

    The table ``opened_name`` keeps the versions that each day opens.  Days
    are worked out in one pass and then become visible one after the other, so
    after a stop the next run goes on with the first day that isn't there.
    """
    if tables.exists(spark, opened_name):
        opened = tables.read_table(spark, opened_name)
        last = opened.agg(F.max("day")).first()[0]
        applied = max(filter(None, [last and last.isoformat(), tables.marks(spark, opened_name).get("applied_through")]), default=None)
        now, updates = scd2.continued(history, opened.drop("day")), updates.filter(F.to_date("effective_time") > F.lit(applied).cast("date")) if applied else updates
    else:
        now = history
    through = updates.agg(F.max(F.to_date("effective_time"))).first()[0]
    if through is not None:
        versions = scd2.daily_versions(now, updates).withColumn("day", F.to_date("effective_time"))
        tables.replace_partitions(versions, opened_name, "day", marks={"applied_through": through.isoformat()})
    return scd2.continued(history, tables.read_table(spark, opened_name).drop("day")) if tables.exists(spark, opened_name) else history


def scd2_replay_batches(spark: SparkSession, root: str) -> DataFrame:
    """Apply the updates one calendar day at a time and return the final history."""
    feed = Feed(spark, root)
    return run_replay(spark, feed.history(), feed.updates(), work_table(spark, "opened_versions"))


def scd2_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows a type-2 update must write: new keys, opened and closed versions."""
    feed = Feed(spark, root)
    return scd2.staged_changes(scd2.classify(feed.history(), feed.updates()))


def scd2_deleted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Current contracts the batch does not mention."""
    feed = Feed(spark, root)
    return scd2.deleted_keys(feed.history(), feed.updates())


def scd2_input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Checks of history and batch before an upsert."""
    feed = Feed(spark, root)
    return scd2.input_checks(feed.history(), feed.updates())


def scd2_new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Updates whose contract never appeared in the history."""
    feed = Feed(spark, root)
    return scd2.new_keys(feed.history(), feed.updates())


def scd2_matched_versions(spark: SparkSession, root: str) -> DataFrame:
    """Updates paired with the current version they really change."""
    feed = Feed(spark, root)
    return scd2.matched_versions(feed.history(), feed.updates())


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the latest update per key into the snapshot of current contracts.

    The snapshot is stored first; the upserted one replaces it only after it
    is completely written.
    """
    feed = Feed(spark, root)
    name = work_table(spark, "keyed_upsert")
    tables.write_table(scd2.as_of_current(feed.history()), name, "error")
    target, seen = tables.read_table(spark, name), tables.files(spark, name)
    tables.write_table(scd2.keyed_upsert(target, scd2.latest_per_key(feed.updates())), name, "overwrite", based_on=seen)
    return tables.read_table(spark, name)


def dimension_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Version of each contract in force at the start of April 2025."""
    return scd2.as_of(Feed(spark, root).history(), AS_OF_MOMENT)


def dimension_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the type-2 invariants of the history."""
    return dimension.integrity_check(Feed(spark, root).history())


def run_backdated(spark: SparkSession, name: str, updates: DataFrame, aside_name: str, **names) -> None:
    """Apply updates at the moments they take effect to the stored history; those set aside are stored with a reason."""
    seen = tables.files(spark, name)
    history, aside = scd2.backdated(tables.read_table(spark, name), updates, **names)
    tables.write_table(aside, aside_name, "overwrite")
    tables.write_table(history, name, "overwrite", based_on=seen)


def scd2_backdated_updates(spark: SparkSession, root: str) -> DataFrame:
    """Contract history corrected by all updates, late ones included."""
    feed, validity = Feed(spark, root), ("active", "valid_from", "valid_to")
    name = work_table(spark, "scd2_backdated")
    tables.write_table(scd2.own_names(feed.history(), validity), name, "error")
    run_backdated(spark, name, feed.updates(), f"{name}_set_aside", validity=validity)
    return tables.read_table(spark, name)


def plan_change_watch_effect(spark: SparkSession, root: str) -> DataFrame:
    """Average daily watch time before and after contracts change their plan."""
    feed = Feed(spark, root)
    return enrich.plan_change_effect(scd2_replay_batches(spark, root), feed.month(), feed.app_categories(), WINDOW_START, WINDOW_END)
