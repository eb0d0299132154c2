"""Type-2 invariants of a dimension history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.schemas import DIMENSION_KEY

INTEGRITY_CHECKS = ["multiple_current", "current_with_end", "ended_without_end", "end_not_after_start", "overlap"]


def overlapping_pairs(history: DataFrame, key: str = DIMENSION_KEY) -> DataFrame:
    """Number of intersecting version pairs per key, without forming pairs.

    Periods are ``[effective_time, end_time)`` with a null end open-ended;
    empty periods intersect nothing.  A sweep over each key's start and end
    events (ends before starts at equal times) gives, at every start, the
    number of versions still open: each of them intersects the new one, and
    each pair is counted once, at the later start.
    """
    versions = history.filter(F.col("end_time").isNull() | (F.col("end_time") > F.col("effective_time")))
    starts = versions.select(key, F.col("effective_time").alias("t"), F.lit(1).alias("kind"), F.lit(1).alias("delta"))
    ends = versions.filter(F.col("end_time").isNotNull()).select(
        key, F.col("end_time").alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")
    )
    events = starts.unionByName(ends)
    w = Window.partitionBy(key).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("delta").over(w), F.lit(0))
    return (
        events.withColumn("open_before", open_before)
        .filter(F.col("kind") == 1)
        .groupBy(key)
        .agg(F.sum("open_before").alias("pairs"))
    )


def integrity_check(history: DataFrame, key: str = DIMENSION_KEY) -> DataFrame:
    """Violations of each type-2 invariant; all five checks always listed."""
    spark = history.sparkSession
    row = history.agg(
        F.count_if(F.col("is_current") & F.col("end_time").isNotNull()).alias("current_with_end"),
        F.count_if(~F.col("is_current") & F.col("end_time").isNull()).alias("ended_without_end"),
        F.count_if(F.col("end_time").isNotNull() & (F.col("end_time") <= F.col("effective_time"))).alias("end_not_after_start"),
    ).first()
    multi = (
        history.filter(F.col("is_current"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("v"))
        .first()["v"]
    )
    overlap = overlapping_pairs(history, key).agg(F.sum("pairs").alias("v")).first()["v"] or 0
    values = {
        "multiple_current": multi,
        "current_with_end": row["current_with_end"],
        "ended_without_end": row["ended_without_end"],
        "end_not_after_start": row["end_not_after_start"],
        "overlap": overlap,
    }
    return spark.createDataFrame([(c, int(values[c])) for c in INTEGRITY_CHECKS], "check string, violations bigint")
