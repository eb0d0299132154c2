"""Row-level silver: viewing rows with repaired spellings and attributes of app and subscriber."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import valid_contract
from viewlytics.operators.mapping import with_category

DAY_SECONDS = 86_400


def cleaned(code: str) -> Column:
    """A code without white space at its ends, a-z in upper case."""
    return F.translate(F.btrim(code, F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase).alias(code)


def judged_rows(bronze: DataFrame) -> DataFrame:
    """Distinct bronze rows with cleaned contract and app, and the ``reason`` why a row is impossible (else null)."""
    rows = bronze.distinct().withColumns({"Contract": cleaned("Contract"), "AppName": cleaned("AppName")})
    possible = F.col("TotalDuration").between(1, DAY_SECONDS)
    reason = F.when(~F.coalesce(valid_contract(), F.lit(False)), "bad_contract").when(~F.coalesce(possible, F.lit(False)), "bad_duration")
    return rows.withColumn("reason", reason)


def with_attributes(rows: DataFrame, mapping: DataFrame, history: DataFrame) -> DataFrame:
    """Rows with their app's category and the plan and region in force at the start of their day; null if unknown.

    Versions are looked up once for each contract and day, so a contract with
    very many rows meets them day by day.
    """
    midnight = F.col("Date").cast("timestamp_ntz")
    in_force = (F.col("effective_time") <= midnight) & (F.col("end_time").isNull() | (F.col("end_time") > midnight))
    found = rows.select("Contract", "Date").distinct().join(history, "Contract").where(in_force)
    newest = found.groupBy("Contract", "Date").agg(F.max_by(F.struct("Plan", "Region"), "effective_time").alias("version"))
    return with_category(rows, mapping).join(newest, ["Contract", "Date"], "left").select(
        "Date", "Id", "Contract", "Mac", "AppName", "category", "TotalDuration", "version.Plan", "version.Region"
    )
