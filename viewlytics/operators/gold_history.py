"""Gold kept as type-2 history over a run of report days, computed in one pass.

For report day ``d`` the gold rows come from the log days before ``d``
(from the window start) with ``d`` as report date.  Rather than building
gold once per day, the per-(Contract, Date) aggregates are turned into
running totals with a window per contract, and each running total is
spread over the report days it is valid for (until the contract's next
active day).  That gives every contract's profile on every report day;
exact tertile breaks are found for all days together, and a second window
per contract keeps only the days on which the profile changed, which are
exactly the versions of the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.columns import any_changed, row_sum, top_label, valid_contract
from viewlytics.operators import binning
from viewlytics.operators import rfm as rfm_ops
from viewlytics.operators.mapping import with_category
from viewlytics.operators.viewing import category_sums, in_window
from viewlytics.schemas import CATEGORY_COLUMNS, GOLD_COLUMNS
from viewlytics.session import cut_lineage

ATTRIBUTES = [*CATEGORY_COLUMNS, "MostWatch", "SumDuration", "RFM", "TypeOfCustomers"]


def daily_profiles(
    bronze: DataFrame,
    mapping: Mapping[str, str] | DataFrame,
    first_day: dt.date,
    last_report_day: dt.date,
    *,
    divisor: int = 30,
    categories: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Per contract and report day ``d``: RFM metrics and category sums over [first_day, d - 1]."""
    rows = with_category(in_window(bronze, first_day, last_report_day - dt.timedelta(days=1)).filter(valid_contract()), mapping)
    counted = F.col("category").isin(list(categories)) & (F.col("TotalDuration") > 0)
    daily = rows.groupBy("Contract", "Date").agg(
        F.coalesce(F.sum("TotalDuration"), F.lit(0)).alias("duration"),
        F.count_if(counted).alias("counted_rows"),
        *category_sums(F.when(counted, F.col("category")), F.col("TotalDuration"), categories),
    )
    w = Window.partitionBy("Contract").orderBy("Date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        "Contract",
        F.col("Date").alias("LatestDate"),
        F.row_number().over(w).cast("long").alias("ActiveDays"),
        F.sum("duration").over(upto).alias("Monetary"),
        F.sum("counted_rows").over(upto).alias("counted_rows"),
        *[F.sum(c).over(upto).alias(c) for c in categories],
        F.lead("Date").over(w).alias("next_date"),
    )
    until = F.coalesce(F.col("next_date"), F.lit(last_report_day))
    spread = running.withColumn("d", F.explode(F.sequence(F.date_add(F.col("LatestDate"), 1), until)))
    return spread.select(
        "Contract",
        "d",
        "LatestDate",
        F.datediff(F.col("d"), F.col("LatestDate")).alias("Recency"),
        "ActiveDays",
        rfm_ops.frequency(F.col("ActiveDays"), divisor).alias("Frequency"),
        "Monetary",
        "counted_rows",
        *categories,
    )


def _score_by_day(value, breaks_by_day: dict, metric: str):
    pairs = []
    for d, per_metric in breaks_by_day.items():
        q = per_metric[metric]
        pairs += [F.lit(d), F.array(*[F.lit(float(x)) for x in q])]
    q = F.try_element_at(F.create_map(*pairs), F.col("d"))
    return F.lit(1) + (value > q[0]).cast("int") + (value > q[1]).cast("int")


def opened_versions(
    bronze: DataFrame,
    mapping: Mapping[str, str] | DataFrame,
    first_day: dt.date,
    first_report_day: dt.date,
    last_report_day: dt.date,
    *,
    divisor: int = 30,
    categories: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Gold rows on the report days where they open a version: ``Contract``, attributes, ``d``.

    A contract's version opens on the first report day it is in gold and on
    every later day on which any attribute differs from the day before.
    Contracts never leave gold once in it (its sums only grow), so the day
    before is always the version in force.
    """
    profiles = cut_lineage(
        daily_profiles(bronze, mapping, first_day, last_report_day, divisor=divisor, categories=categories).filter(
            F.col("d") >= F.lit(first_report_day)
        )
    )
    breaks = binning.exact_breaks_by(profiles, "d", list(rfm_ops.SCORED_METRICS))
    r = _score_by_day(F.col("Recency"), breaks, "Recency")
    f = _score_by_day(F.col("ActiveDays"), breaks, "ActiveDays")
    m = _score_by_day(F.col("Monetary"), breaks, "Monetary")
    code = (r * 100 + f * 10 + m).cast("long")
    gold = profiles.filter(F.col("counted_rows") > 0).select(
        "Contract",
        "d",
        *categories,
        top_label(categories).alias("MostWatch"),
        row_sum(categories).alias("SumDuration"),
        code.alias("RFM"),
    ).withColumn("TypeOfCustomers", rfm_ops.segment(F.col("RFM")))
    w = Window.partitionBy("Contract").orderBy("d")
    prev = [F.lag(a).over(w) for a in ATTRIBUTES]
    first = F.row_number().over(w) == 1
    opens = gold.withColumn("__opens", first | any_changed([F.col(a) for a in ATTRIBUTES], prev)).filter("__opens")
    return opens.select("Contract", *ATTRIBUTES, "d")


def with_validity(versions: DataFrame) -> DataFrame:
    """Type-2 columns from a log of opened versions: each ends when the contract's next one opens."""
    w = Window.partitionBy("Contract").orderBy("d")
    nxt = F.lead("d").over(w)
    return versions.select(
        "Contract",
        *ATTRIBUTES,
        nxt.isNull().alias("is_current"),
        F.col("d").cast("timestamp_ntz").alias("effective_time"),
        nxt.cast("timestamp_ntz").alias("end_time"),
    ).select(*GOLD_COLUMNS)


def gold_history(
    bronze: DataFrame,
    mapping: Mapping[str, str] | DataFrame,
    first_day: dt.date,
    first_report_day: dt.date,
    last_report_day: dt.date,
    *,
    divisor: int = 30,
    categories: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Type-2 history of gold over report days ``first_report_day .. last_report_day``; midnight validity times."""
    return with_validity(
        opened_versions(bronze, mapping, first_day, first_report_day, last_report_day, divisor=divisor, categories=categories)
    )


def segment_transitions(history: DataFrame) -> DataFrame:
    """Per day a version opened: contracts moving between segments ('none' before a first version).

    Versions whose segment equals the previous version's are not moves.
    """
    w = Window.partitionBy("Contract").orderBy("effective_time")
    prev = F.coalesce(F.lag("TypeOfCustomers").over(w), F.lit("none"))
    moves = history.select(
        F.to_date("effective_time").alias("day"), prev.alias("from_segment"), F.col("TypeOfCustomers").alias("to_segment")
    ).filter(F.col("from_segment") != F.col("to_segment"))
    return moves.groupBy("day", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("contracts"))
