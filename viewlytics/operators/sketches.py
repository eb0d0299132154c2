"""Bounded-memory summaries: heavy contracts and per-category duration quantiles."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import valid_contract
from viewlytics.operators.viewing import counted_viewing


def heavy_contracts(bronze: DataFrame, support: float = 0.01, capacity: int = 10_000) -> DataFrame:
    """Contracts with an estimated share of all rows of at least ``0.75 * support``.

    One pass with Spark's frequent-items sketch of ``capacity`` counters.  Its
    error is a small multiple of 1/capacity of all rows, so with the defaults
    every contract with a share of 1% is reported and none below 0.5% is.
    """
    least = 0.75 * support
    top = F.expr(f"approx_top_k(valid, {min(capacity, math.ceil(1 / least))}, {capacity})")
    found = bronze.select(F.when(valid_contract(), F.col("Contract")).alias("valid")).agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    shares = found.select("total", F.inline("top")).select(F.col("item").alias("Contract"), (F.col("count") / F.col("total")).alias("share"))
    return shares.filter((F.col("share") >= least) & F.col("Contract").isNotNull())


def watch_quantiles(bronze: DataFrame, mapping: Mapping[str, str] | DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row counts and sketch estimates of the median and 90th percentile per category."""
    rows = counted_viewing(bronze, mapping)
    q = F.percentile_approx("TotalDuration", [0.5, 0.9], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("row_count"), q.alias("q")).select(
        "category", "row_count", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90")
    )
