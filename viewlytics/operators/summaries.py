"""Small daily summaries that answer questions about any period without reading the log again.

A day's summary is bounded in size however many rows the day has, and those of
several days can be merged.  When a late file arrives, only its day is
summarised anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import valid_contract
from viewlytics.sinks import tables

#: Size of a quantile sketch: estimates are off by about 0.3% of the ranks.
QUANTILE_SIZE = 1000
#: Size of a sketch of distinct contracts, as a power of two: exact up to 32,768, then off by about 0.6%.
DISTINCT_SIZE = 15

Period = tuple[dt.date, dt.date]


def store_watch_summaries(counted: DataFrame, name: str, days: Sequence[dt.date] | None = None) -> None:
    """Summarise the durations of counted viewing rows by day and category in the table ``name``.

    ``days`` are those to replace, by default all that ``counted`` has.
    """
    sketch = F.kll_sketch_agg_bigint("TotalDuration", F.lit(QUANTILE_SIZE))
    summaries = counted.groupBy("Date", "category").agg(F.count("*").alias("row_count"), sketch.alias("durations"))
    tables.replace_partitions(summaries, name, "Date", values=days)


def _periods(unit: str, periods: Sequence[Period]) -> Column:
    """Periods as an array of (unit, first_date, last_date)."""
    return F.array(*(F.struct(F.lit(unit).alias("unit"), F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in periods))


def _by_period(summaries: DataFrame, periods: Column) -> DataFrame:
    """Each day's summary once for every period ``p`` that the day belongs to."""
    return summaries.withColumn("p", F.explode(F.filter(periods, lambda p: F.col("Date").between(p["first_date"], p["last_date"]))))


def watch_quantiles(summaries: DataFrame, periods: Sequence[Period], points: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Row count and estimated quantiles of the durations in each period and category, from daily summaries."""
    merged = _by_period(summaries, _periods("", periods)).groupBy("p", "category").agg(
        F.sum("row_count").alias("row_count"), F.kll_merge_agg_bigint("durations").alias("durations")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).alias(f"p{q * 100:g}")
    return merged.select("p.first_date", "p.last_date", "category", "row_count", *map(quantile, points))


def store_contract_summaries(bronze: DataFrame, name: str, days: Sequence[dt.date] | None = None) -> None:
    """Summarise the distinct valid contracts of each day in the table ``name``."""
    sketch = F.theta_sketch_agg("Contract", F.lit(DISTINCT_SIZE)).alias("contracts")
    tables.replace_partitions(bronze.where(valid_contract()).groupBy("Date").agg(sketch), name, "Date", values=days)


def retention(summaries: DataFrame, periods: dict[str, Sequence[Period]]) -> DataFrame:
    """For each two periods of a unit: contracts active in the first, and in both, estimated from daily summaries."""
    named = F.concat(*(_periods(unit, spans) for unit, spans in periods.items()))
    merged = _by_period(summaries, named).groupBy("p.unit", F.col("p.first_date").alias("start")).agg(
        F.theta_union_agg("contracts", F.lit(DISTINCT_SIZE)).alias("seen")
    )
    first, later = (merged.select("unit", F.col("start").alias(f"{side}_start"), F.col("seen").alias(side)) for side in ("from", "to"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return first.join(later, "unit").where("from_start < to_start").select(
        "unit", "from_start", "to_start", estimate("from").alias("active"), estimate(F.theta_intersection("from", "to")).alias("retained")
    )
