"""Viewing sessions and load from playbacks, which boxes report one by one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.columns import valid_contract
from viewlytics.functions.dates import moment
from viewlytics.session import stored

BOX = ["Contract", "Mac"]


def _before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """For each box and day, the greatest ``value`` of all earlier days."""
    days = rows.groupBy(*BOX, "day").agg(F.max(value).alias(name))
    earlier = Window.partitionBy(*BOX).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn(name, F.max(name).over(earlier))


def viewing_sessions(playbacks: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Successive playbacks of a contract's box, joined while pauses last at most ``pause``.

    Copies of a playback (equal play_id) count once; playbacks without a valid
    contract or a box are left out; one without a sensible end ends where it
    starts.  Each session has its start and end, its number of playbacks and
    distinct apps, and the seconds during which at least one playback ran.

    Days are worked on side by side, even those of one box: all that a day needs
    from earlier ones is their latest end and the start of the last session.
    """
    once = playbacks.dropDuplicates(["play_id"]).where(valid_contract() & F.col("Mac").isNotNull()).select(
        *BOX, "AppName", "play_id", "started_at", F.greatest("started_at", "ended_at").alias("end"), F.to_date("started_at").alias("day")
    )
    once = stored(once, "playbacks")
    order = Window.partitionBy(*BOX, "day").orderBy("started_at", "end", "play_id")
    latest = F.greatest(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), "before")
    placed = once.join(_before(once, F.col("end"), "before"), [*BOX, "day"]).withColumn("latest", latest)
    opens = F.col("latest").isNull() | (F.col("started_at") > F.col("latest") + F.lit(pause))
    micros = F.timestamp_diff("MICROSECOND", F.greatest("started_at", "latest"), F.col("end"))
    placed = placed.select(*BOX, "day", "AppName", "play_id", "started_at", "end", F.greatest(micros, F.lit(0)).alias("ran"), F.when(opens, F.col("started_at")).alias("opened"))
    placed = stored(placed, "playbacks-in-order")
    start = F.coalesce(F.max("opened").over(order), "last_opened")
    return (
        placed.join(_before(placed, F.col("opened"), "last_opened"), [*BOX, "day"])
        .withColumn("session_start", start)
        .groupBy(*BOX, "session_start")
        .agg(
            F.max("end").alias("session_end"), F.count("*").alias("playbacks"), F.count_distinct("AppName").alias("apps"), (F.sum("ran") / 1e6).alias("watched")
        )
    )


def peak_concurrency(playbacks: DataFrame, first: dt.datetime, hours: int) -> DataFrame:
    """For each hour from ``first`` on, the most playbacks running at once and the first moment at which they do.

    Copies count once.  A playback runs from its start up to, but not
    including, its end; those without a later end are left out.  Each hour is
    worked on by itself, given how many playbacks run when it begins.
    """
    start, last = moment(first), moment(first + dt.timedelta(hours=hours))
    ran = playbacks.dropDuplicates(["play_id"]).where("ended_at > started_at").where((F.col("ended_at") > start) & (F.col("started_at") < last))
    event = lambda at, change: F.struct(F.greatest(at, start).alias("at"), F.lit(change).alias("change"))
    events = ran.select(F.explode(F.array(event(F.col("started_at"), 1), event(F.col("ended_at"), -1))).alias("e")).select("e.*").where(F.col("at") < last)
    changes = events.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    changes = stored(changes, "playback-changes")
    all_hours = playbacks.sparkSession.range(hours).select((start + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour"))
    per_hour = all_hours.join(changes.groupBy("hour").agg(F.sum("change").alias("change")), "hour", "left")
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("hour")) - F.coalesce("change", F.lit(0))
    begun = per_hour.select("hour", so_far.alias("begun"))
    inside = Window.partitionBy("hour").orderBy("at")
    moments = changes.join(begun, "hour").select("hour", "at", (F.col("begun") + F.sum("change").over(inside)).alias("running"))
    candidates = moments.union(begun.select("hour", F.col("hour").alias("at"), "begun").join(changes.select(F.col("at")), "at", "left_anti").select("hour", "at", "begun"))
    best = candidates.groupBy("hour").agg(F.max("running").alias("peak"), F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at"))
    return best.select("hour", "peak", F.when(F.col("peak") > 0, F.col("peak_at")).alias("peak_at"))
