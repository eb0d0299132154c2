"""Row numbers within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.session import stored


def numbered(rows: DataFrame, group: str, *order: Column | str) -> DataFrame:
    """``rows`` with ``at``, their place in their group from 0 on, and ``total``, the group's number of rows.

    ``group`` names a column without nulls.  Rows are sorted over all tasks and
    stored; each task's rows then only need the number of rows before them.
    Rows that are equal in ``order`` are numbered in any order.
    """
    placed = rows.withColumn("__any", F.monotonically_increasing_id()).sort(group, *order, "__any").drop("__any")
    placed = stored(placed.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("__task", F.shiftright("__row", 33))
    runs = placed.groupBy(group, "__task").agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy(group)
    runs = runs.select(
        group, "__task", (F.sum("__rows").over(whole.orderBy("__task")) - F.col("__rows") - F.col("__first")).alias("__shift"),
        F.sum("__rows").over(whole).alias("total"),
    )
    joined = placed.join(stored(runs, "runs"), [group, "__task"])
    return joined.select(*rows.columns, (F.col("__row") + F.col("__shift")).alias("at"), "total")
