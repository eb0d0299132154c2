"""Recency, frequency and monetary (RFM) metrics, scores and segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import valid_contract, zero_if_null
from viewlytics.operators import binning
from viewlytics.operators.viewing import in_window

# Metrics scored into tertiles; frequency is scored on ActiveDays, which
# orders contracts the same way as the rounded percentage.
SCORED_METRICS = {"Recency": "R", "ActiveDays": "F", "Monetary": "M"}

# Customer segment of each range of RFM codes (quartiles of the 27 codes).
SEGMENTS = [
    (111, 131, "lost customers"),
    (132, 222, "potential loyalist"),
    (223, 312, "loyal customers"),
    (313, 333, "champions"),
]


def daily_contract_rows(bronze: DataFrame) -> DataFrame:
    """Rows of valid contracts; nothing else is filtered for RFM."""
    return bronze.filter(valid_contract())


def rfm_metrics(
    bronze: DataFrame,
    report_date: dt.date,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
    divisor: int = 30,
) -> DataFrame:
    """Per contract: LatestDate, Recency, ActiveDays, Frequency and Monetary.

    Aggregates first by (Contract, Date) and then by Contract, so that the
    distinct-day count needs no per-contract set and a heavy contract is
    spread over its days before the second shuffle.
    """
    rows = daily_contract_rows(in_window(bronze, start, end))
    daily = rows.groupBy("Contract", "Date").agg(F.sum("TotalDuration").alias("duration"))
    per = daily.groupBy("Contract").agg(
        F.max("Date").alias("LatestDate"),
        F.count(F.lit(1)).alias("ActiveDays"),
        zero_if_null(F.sum("duration")).alias("Monetary"),
    )
    return per.select(
        "Contract",
        "LatestDate",
        F.datediff(F.lit(report_date), F.col("LatestDate")).alias("Recency"),
        "ActiveDays",
        frequency(F.col("ActiveDays"), divisor).alias("Frequency"),
        "Monetary",
    )


def frequency(active_days: Column, divisor: int) -> Column:
    """Share of active days in percent, rounded to two places."""
    return F.round(active_days.cast("double") / F.lit(float(divisor)) * F.lit(100.0), 2)


def rfm_breaks(metrics: DataFrame, *, exact: bool = True) -> dict[str, list[float | None]]:
    """Tertile breaks of Recency, ActiveDays and Monetary over all contracts."""
    cols = list(SCORED_METRICS)
    if exact:
        return binning.exact_breaks(metrics, cols)
    return binning.approx_breaks(metrics, cols)


def segment(rfm: Column) -> Column:
    """Segment name of an RFM code."""
    out = None
    for lo, hi, name in SEGMENTS:
        cond = rfm.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def with_scores(
    metrics: DataFrame, breaks: dict[str, list[float | None]], *, recent_is_better: bool = False
) -> DataFrame:
    """Add R, F, M, the integer code ``RFM`` and ``TypeOfCustomers``.

    Recency is not inverted by default: the longest-absent contracts score
    R = 3.  ``recent_is_better=True`` scores it ``4 - R`` instead.
    """
    r = binning.score(F.col("Recency"), breaks["Recency"])
    if recent_is_better:
        r = F.lit(4) - r
    f = binning.score(F.col("ActiveDays"), breaks["ActiveDays"])
    m = binning.score(F.col("Monetary"), breaks["Monetary"])
    scored = metrics.withColumns({"R": r, "F": f, "M": m})
    code = (F.col("R") * 100 + F.col("F") * 10 + F.col("M")).cast("long")
    return scored.withColumn("RFM", code).withColumn("TypeOfCustomers", segment(F.col("RFM")))


def rfm_table(metrics: DataFrame, breaks: dict[str, list[float | None]], **kw) -> DataFrame:
    return with_scores(metrics, breaks, **kw).select("Contract", "RFM", "TypeOfCustomers")


def rfm_report(metrics: DataFrame, breaks: dict[str, list[float | None]], report_date: dt.date) -> DataFrame:
    """Report variant: code as text, the report date as a column, sorted by code, no segment."""
    scored = with_scores(metrics, breaks)
    code = F.concat(F.col("R").cast("string"), F.col("F").cast("string"), F.col("M").cast("string"))
    return scored.select("Contract", code.alias("RFM"), F.lit(report_date).alias("ReportedDate")).orderBy("RFM")


def quantile_bins(metrics: DataFrame, breaks: dict[str, list[float | None]]) -> DataFrame:
    """Breaks of each scored metric with the number of contracts per score."""
    return binning.bin_counts(metrics, breaks)
