"""How long contracts keep their plan, from the dimension's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.dates import moment


def plan_stays(history: DataFrame, until: dt.datetime) -> DataFrame:
    """Unbroken runs of a contract's versions with one plan: Plan, whole ``days`` up to their end or ``until``, and whether they ended.

    Versions of no length and those that start from ``until`` on are left out.
    """
    limit = moment(until)
    versions = history.where((F.col("end_time").isNull() | (F.col("end_time") > F.col("effective_time"))) & (F.col("effective_time") < limit))
    order = Window.partitionBy("Contract").orderBy("effective_time")
    same = F.lag("end_time").over(order).eqNullSafe(F.col("effective_time")) & F.lag("Plan").over(order).eqNullSafe(F.col("Plan"))
    runs = versions.withColumn("opens", (~same).cast("int")).withColumn("stay", F.sum("opens").over(order))
    stays = runs.groupBy("Contract", "stay").agg(
        F.first("Plan").alias("Plan"), F.min("effective_time").alias("start"), F.max_by("end_time", "effective_time").alias("end")
    )
    ended = F.col("end").isNotNull() & (F.col("end") <= limit)
    return stays.select("Plan", F.timestamp_diff("HOUR", F.col("start"), F.when(ended, F.col("end")).otherwise(limit)).alias("hours"), ended.alias("ended")).select(
        "Plan", F.expr("hours div 24").alias("days"), "ended"
    )


def survival_curve(stays: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate by plan: the share of stays that last longer than each length at which one ended.

    Stays that still run count as at risk up to their present length.
    """
    lengths = stays.groupBy("Plan", "days").agg(F.count("*").alias("stays"), F.count_if("ended").alias("ended"))
    longest_first = Window.partitionBy("Plan").orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("stays").over(longest_first)).where("ended > 0")
    up_to = Window.partitionBy("Plan").orderBy("days")
    return at_risk.select("Plan", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to).alias("surviving"))
