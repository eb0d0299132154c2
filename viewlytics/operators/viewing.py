"""Watch time per contract and category, and the most-watched category."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import top_label, valid_contract, zero_if_null
from viewlytics.functions.dates import in_window
from viewlytics.operators.mapping import with_category
from viewlytics.schemas import CATEGORY_COLUMNS


def counted_viewing(bronze: DataFrame, mapping: Mapping[str, str] | DataFrame) -> DataFrame:
    """Rows that count as viewing, with their ``category``.

    A row counts when its contract has more than one character, its app has a
    category in the mapping and its duration is positive.
    """
    rows = bronze.filter(valid_contract() & (F.col("TotalDuration") > 0))
    return with_category(rows, mapping).filter(F.col("category").isNotNull())


def category_sums(category: Column, duration: Column, categories: Sequence[str]) -> list[Column]:
    """One conditional sum per category, 0 when nothing matched."""
    return [zero_if_null(F.sum(F.when(category == F.lit(c), duration))).alias(c) for c in categories]


def category_pivot(
    bronze: DataFrame,
    mapping: Mapping[str, str] | DataFrame,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Watch time per contract and category over ``[start, end]``.

    One aggregation keyed by ``Contract``; Spark aggregates partially before
    the shuffle, so a contract with a large share of the rows costs one row
    per map task, not one per log line.
    """
    rows = counted_viewing(in_window(bronze, start, end), mapping).filter(F.col("category").isin(list(categories)))
    return rows.groupBy("Contract").agg(*category_sums(F.col("category"), F.col("TotalDuration"), categories))


def with_most_watch(pivot: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add ``MostWatch``: the label of the largest category; ties go to the greatest label."""
    return pivot.withColumn("MostWatch", top_label(categories))


def most_watch(pivot: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    return with_most_watch(pivot, categories).select("Contract", "MostWatch")


def silver_table(pivot: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """The pivot with ``MostWatch`` appended; no join needed."""
    return with_most_watch(pivot, categories).select("Contract", *categories, "MostWatch")


def category_share(pivot: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Each category's share of the contract's counted watch time."""
    total = sum((F.col(c) for c in categories), F.lit(0).cast("long"))
    shares = []
    for c in categories:
        name = c[: -len("Duration")].lower() + "_share" if c.endswith("Duration") else c + "_share"
        shares.append((F.col(c).cast("double") / total.cast("double")).alias(name))
    return pivot.select("Contract", *shares)
