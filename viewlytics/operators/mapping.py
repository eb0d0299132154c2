"""Categories of apps, from a mapping table or a dict."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import value_map


def with_category(
    df: DataFrame,
    mapping: Mapping[str, str] | DataFrame,
    *,
    app_col: str = "AppName",
    out_col: str = "category",
    default: str | None = None,
) -> DataFrame:
    """Add the category of ``app_col`` by exact lookup; unmapped names get ``default``.

    A mapping table (app_name, category; one row a name) is joined whatever
    its size; Spark broadcasts it when it is small.
    """
    if not isinstance(mapping, DataFrame):
        return df.withColumn(out_col, value_map(F.col(app_col), mapping, default))
    lookup = mapping.select(F.col("app_name").alias("__app"), F.col("category").alias("__cat"))
    found = F.coalesce("__cat", F.lit(default)) if default is not None else F.col("__cat")
    return df.join(lookup, F.col(app_col) == F.col("__app"), "left").withColumn(out_col, found).drop("__app", "__cat")
