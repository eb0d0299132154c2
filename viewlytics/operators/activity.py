"""Daily activity, device and ranking reports over bronze and gold rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.columns import valid_contract, zero_if_null
from viewlytics.operators.viewing import counted_viewing


def daily_category_watch(bronze: DataFrame, mapping: Mapping[str, str] | DataFrame) -> DataFrame:
    """Per Date and category: watch time, counted rows and distinct contracts."""
    rows = counted_viewing(bronze, mapping)
    return rows.groupBy("Date", "category").agg(
        F.sum("TotalDuration").alias("watch"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("Contract").alias("contracts"),
    )


def app_daily_usage(bronze: DataFrame) -> DataFrame:
    """Per Date and AppName as logged (null its own group): rows, duration, valid contracts."""
    return bronze.groupBy("Date", "AppName").agg(
        F.count(F.lit(1)).alias("row_count"),
        zero_if_null(F.sum("TotalDuration")).alias("duration"),
        F.count_distinct(F.when(valid_contract(), F.col("Contract"))).alias("contracts"),
    )


def daily_active_contracts(bronze: DataFrame) -> DataFrame:
    """Distinct valid contracts per Date, compared exactly."""
    return bronze.filter(valid_contract()).groupBy("Date").agg(F.count_distinct("Contract").alias("active"))


def approx_daily_active_contracts(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid contracts per Date; fixed memory per day."""
    return (
        bronze.filter(valid_contract())
        .groupBy("Date")
        .agg(F.approx_count_distinct("Contract", rsd).cast("double").alias("active"))
    )


def contract_daily_activity(bronze: DataFrame) -> DataFrame:
    """Per valid contract and Date: rows, duration and distinct boxes."""
    return (
        bronze.filter(valid_contract())
        .groupBy("Contract", "Date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            zero_if_null(F.sum("TotalDuration")).alias("duration"),
            F.count_distinct("Mac").alias("boxes"),
        )
    )


def devices_per_contract(bronze: DataFrame) -> DataFrame:
    """Boxes per contract, and how many of them other contracts use too.

    Works on distinct (Contract, Mac) pairs: one aggregation counts the
    contracts of each box, a join on Mac brings that back, and a second
    aggregation sums per contract.  No pairs of contracts are formed.
    """
    rows = bronze.filter(valid_contract() & F.col("Mac").isNotNull())
    pairs = rows.groupBy("Contract", "Mac").agg(F.count(F.lit(1)).alias("rows"))
    per_mac = pairs.groupBy("Mac").agg(F.count(F.lit(1)).alias("users"))
    return (
        pairs.join(per_mac, "Mac")
        .groupBy("Contract")
        .agg(
            F.count(F.lit(1)).alias("boxes"),
            F.count_if(F.col("users") > 1).alias("shared_boxes"),
            F.sum("rows").alias("row_count"),
        )
    )


def ranked_top(df: DataFrame, n: int, order: list, columns: list[str]) -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans a per-partition top-n, so only ``n`` rows per
    task move; the rank is then numbered over those ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def top_contracts_by_watch(gold: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` contracts with the most counted watch time; ties by Contract."""
    order = [F.col("SumDuration").desc(), F.col("Contract").asc()]
    return ranked_top(gold, n, order, ["Contract", "SumDuration", "MostWatch"])


def segment_summary(gold: DataFrame) -> DataFrame:
    """Per segment and most-watched category: contracts, watch time and its mean."""
    return gold.groupBy("TypeOfCustomers", "MostWatch").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("SumDuration").alias("watch"),
        (F.sum("SumDuration") / F.count(F.lit(1))).cast("double").alias("avg_watch"),
    )


def segment_migration(early: DataFrame, late: DataFrame) -> DataFrame:
    """Contracts per (from_segment, to_segment) between two RFM runs; 'none' when absent."""
    a = early.select("Contract", F.col("TypeOfCustomers").alias("from_segment"))
    b = late.select("Contract", F.col("TypeOfCustomers").alias("to_segment"))
    moved = a.join(b, "Contract", "full_outer")
    return moved.groupBy(
        F.coalesce("from_segment", F.lit("none")).alias("from_segment"),
        F.coalesce("to_segment", F.lit("none")).alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("contracts"))


def category_trend_weekly(bronze: DataFrame, mapping: Mapping[str, str] | DataFrame) -> DataFrame:
    """Counted watch time per week (starting Monday) and category, with the change from the week before.

    The window runs per category over one row per week, so it stays small
    whatever the log volume.
    """
    rows = counted_viewing(bronze, mapping).withColumn("week", F.date_trunc("week", F.col("Date")).cast("date"))
    weekly = rows.groupBy("week", "category").agg(F.sum("TotalDuration").alias("watch"), F.count(F.lit(1)).alias("row_count"))
    prev = F.lag("watch").over(Window.partitionBy("category").orderBy("week"))
    return weekly.select("week", "category", "watch", "row_count", (F.col("watch") - prev).alias("change"))


def churn_watch(bronze: DataFrame, segments: DataFrame, first_half: tuple, second_half: tuple) -> DataFrame:
    """Valid contracts active in ``first_half`` and absent from ``second_half`` (inclusive date pairs).

    Per such contract: its last active day, rows and summed duration in the
    first half, and its segment from ``segments`` (Contract, TypeOfCustomers).
    Both halves are aggregated per contract before the anti join.
    """
    valid = bronze.filter(valid_contract())
    early = valid.filter(F.col("Date").between(F.lit(first_half[0]), F.lit(first_half[1]))).groupBy("Contract").agg(
        F.max("Date").alias("LatestDate"),
        F.count(F.lit(1)).alias("row_count"),
        zero_if_null(F.sum("TotalDuration")).alias("duration"),
    )
    late = valid.filter(F.col("Date").between(F.lit(second_half[0]), F.lit(second_half[1]))).select("Contract").distinct()
    return early.join(late, "Contract", "left_anti").join(segments, "Contract", "left").select(
        "Contract", "LatestDate", "row_count", "duration", "TypeOfCustomers"
    )
