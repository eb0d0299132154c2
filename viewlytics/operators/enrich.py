"""Viewing and gold rows joined with the contract dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.operators.viewing import counted_viewing, in_window


def current_versions(history: DataFrame) -> DataFrame:
    """The version in force of each contract (``is_current`` true)."""
    return history.filter(F.col("is_current"))


def watch_by_plan_region(gold: DataFrame, history: DataFrame) -> DataFrame:
    """Gold watch time by the current plan and region; contracts without a version grouped apart."""
    cur = current_versions(history).select("Contract", "Plan", "Region", F.lit(True).alias("has_version"))
    joined = gold.select("Contract", "SumDuration").join(cur, "Contract", "left")
    return joined.groupBy(
        "Plan", "Region", F.coalesce(F.col("has_version"), F.lit(False)).alias("has_version")
    ).agg(F.count(F.lit(1)).alias("contracts"), F.sum("SumDuration").alias("watch"))


def viewing_with_plan_asof(bronze: DataFrame, mapping: Mapping[str, str] | DataFrame, history: DataFrame) -> DataFrame:
    """Counted watch time by the plan in force at the start of each viewing day.

    The rows are first summed per (Contract, Date), so a heavy contract
    reaches the join as one row per day.  The as-of match is an equi-join on
    Contract with the validity interval as a join condition; a contract has
    few versions, so the join emits at most a handful of candidates per day.
    """
    daily = counted_viewing(bronze, mapping).groupBy("Contract", "Date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("TotalDuration").alias("watch")
    )
    versions = history.select(
        F.col("Contract").alias("v_contract"), "Plan", "effective_time", "end_time"
    )
    at = F.col("Date").cast("timestamp_ntz")
    cond = (
        (F.col("Contract") == F.col("v_contract"))
        & (F.col("effective_time") <= at)
        & (F.col("end_time").isNull() | (F.col("end_time") > at))
    )
    matched = daily.join(versions, cond, "left")
    return matched.groupBy(
        "Plan", F.col("v_contract").isNotNull().alias("has_version")
    ).agg(F.sum("rows").alias("row_count"), F.sum("watch").alias("watch"))


def plan_change_effect(history: DataFrame, bronze: DataFrame, mapping: Mapping[str, str] | DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per pair of plans: changes within ``[start, end]`` and mean daily watch time before and after.

    A contract's days before and after a change reach to its neighbouring
    changes or the ends of the period; changes without a day on either side
    are left out.  Days without counted viewing count as 0.
    """
    old = history.select("Contract", F.col("end_time").alias("effective_time"), F.col("Plan").alias("from_plan"))
    changes = (
        history.select("Contract", "effective_time", F.col("Plan").alias("to_plan"), F.to_date("effective_time").alias("day"))
        .filter(F.col("day").between(F.lit(start), F.lit(end)))
        .join(old, ["Contract", "effective_time"]).filter(~F.col("from_plan").eqNullSafe(F.col("to_plan")))
    )
    order = Window.partitionBy("Contract").orderBy("effective_time")
    spans = changes.select(
        "Contract", "effective_time", "from_plan", "to_plan", "day",
        F.coalesce(F.date_add(F.lag("day").over(order), 1), F.lit(start)).alias("first"),
        F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(end)).alias("last"),
    ).filter("first < day and last > day")
    daily = counted_viewing(in_window(bronze, start, end), mapping).groupBy("Contract", "Date").agg(F.sum("TotalDuration").alias("watch"))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("watch"))), F.lit(0))
    per_change = spans.join(daily, "Contract", "left").groupBy(*spans.columns).agg(
        (total(F.expr("Date >= first and Date < day")) / F.datediff("day", "first")).alias("before"),
        (total(F.expr("Date > day and Date <= last")) / F.datediff("last", "day")).alias("after"),
    )
    return per_change.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("changes"), F.avg("before").alias("watch_before"), F.avg("after").alias("watch_after")
    )


def watch_cube(counted: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct contracts and watch time of counted rows by every selection of current plan, region and category.

    ``by_plan``, ``by_region`` and ``by_category`` tell which columns a row is
    split by, so a null value differs from a total.  Rows are summed per
    contract before anything is split, with and without the category, so that
    counting contracts needs no distinct.
    """
    newest = history.filter("is_current").groupBy("Contract").agg(F.max_by(F.struct("Plan", "Region"), "effective_time").alias("now"))
    watch = F.sum("TotalDuration").alias("watch")
    per = counted.groupBy("Contract", "category").agg(watch).withColumn("by_category", F.lit(True))
    whole = per.groupBy("Contract").agg(F.lit(None).cast("string").alias("category"), F.sum("watch").alias("watch"), F.lit(False).alias("by_category"))
    rows = per.unionByName(whole).join(newest, "Contract", "left").select("now.Plan", "now.Region", "category", "by_category", "watch")
    always = ["by_category", "category"]
    sets = [always, [*always, "Plan"], [*always, "Region"], [*always, "Plan", "Region"]]
    split = lambda column: (F.grouping(column) == 0).alias(f"by_{column.lower()}")
    grouped = rows.groupingSets(sets, *always, "Plan", "Region").agg(split("Plan"), split("Region"), F.count("*").alias("contracts"), F.sum("watch").alias("watch"))
    return grouped.select("by_plan", "by_region", "by_category", "Plan", "Region", "category", "contracts", "watch")
