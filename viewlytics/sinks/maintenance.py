"""Table maintenance: compaction with clustering, and publishing for SQL users."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.sinks import fs, tables

TARGET_FILE_BYTES = 128 * 1024 * 1024
#: Rows that the ranges of a grid layout are taken from, about.
SAMPLED_ROWS = 20_000


def clustered_layout(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Range-partition by the columns and a row hash, and sort within tasks.

    Each file then covers a narrow range of the columns that overlaps no other.
    The row hash at the end of the range key lets Spark split a single heavy
    value over several tasks instead of sending it all to one.
    """
    return df.repartitionByRange(files, *columns, F.xxhash64(*df.columns)).sortWithinPartitions(*columns)


def grid_layout(df: DataFrame, columns: Sequence[str], files: int, partition_col: str | None = None, partitions: int = 1) -> DataFrame:
    """Rows in a grid over ``columns``: each file holds one cell, a narrow range of every column.

    Each column is cut into equally many ranges with about equal rows, at
    values from a random sample, so a filter on one of two columns opens
    about the square root of the files.  A value that fills several ranges by
    itself is spread over them by a hash of the row.  ``files`` is the least
    number of cells, per value of ``partition_col`` if the table has one;
    nulls count as smallest.
    """
    k = math.ceil(files ** (1 / len(columns)) - 1e-9)
    sample = df.select(*columns).sample(False, min(1.0, SAMPLED_ROWS / max(1, df.count())), seed=17).collect()
    spread, cell = F.xxhash64(*df.columns), F.lit(0)
    for place, c in enumerate(columns):
        values = sorted((r[place] for r in sample), key=lambda v: (v is not None, v))
        cuts = [values[len(values) * i // k] for i in range(1, k)] if values else []
        nulls, known = cuts.count(None), [v for v in cuts if v is not None]
        ranges = F.array(*map(F.lit, known)) if known else F.array().cast("array<int>")
        upper = F.size(F.filter(ranges, lambda v: v <= F.col(c))) + nulls if known else F.lit(nulls)
        equal = F.size(F.filter(ranges, lambda v: v == F.col(c))) if known else F.lit(0)
        upper = F.when(F.col(c).isNull(), nulls).otherwise(upper)
        equal = F.when(F.col(c).isNull(), nulls).otherwise(equal)
        cell = cell * k + upper - F.pmod(F.shiftright(spread, 16 * place), F.greatest(equal, F.lit(1)))
    if partition_col:
        cell = cell * partitions + F.pmod(F.xxhash64(partition_col), F.lit(partitions))
    order = [partition_col, *columns] if partition_col else columns
    return df.repartitionById(k ** len(columns) * partitions, cell.cast("int")).sortWithinPartitions(*order)


def optimize(
    spark: SparkSession,
    name: str,
    cluster_cols: Sequence[str] = ("Contract",),
    target_bytes: int = TARGET_FILE_BYTES,
    *,
    zorder: bool = False,
    min_files: int = 1,
) -> None:
    """Rewrite a table into fewer files clustered by ``cluster_cols``, within each partition if it has any.

    Readers see the old files until the new ones are complete.  The number of
    files follows the current data size, at least one per partition value.
    With ``zorder`` no column takes precedence: files form a grid over all
    ``cluster_cols``, so a filter on any one of them skips files.  If rows
    arrive meanwhile, the rewrite is given up with an error and nothing is lost.
    """
    current, seen = tables.read_table(spark, name), tables.files(spark, name)
    partition_by = tables.partition_columns(spark, name)
    sizes: dict[str, int] = {}
    for path, size in fs.file_sizes(spark, seen).items():
        folder = path.rsplit("/", 1)[0].rsplit("/", 1)[1] if partition_by else ""
        sizes[folder] = sizes.get(folder, 0) + size
    chunks = sum(max(1, math.ceil(size / target_bytes)) for size in sizes.values())
    days, files = max(1, len(sizes)), max(chunks, min_files, 1)
    if zorder:
        rewritten = grid_layout(current, cluster_cols, math.ceil(files / days), *(partition_by and (partition_by[0], days)))
    else:
        rewritten = clustered_layout(current, [*partition_by, *cluster_cols], files)
    tables.write_table(rewritten, name, "overwrite", partition_by=partition_by, marks=tables.marks(spark, name), based_on=seen)


def publish(spark: SparkSession, name: str, database: str, table: str, warehouse: str) -> str:
    """Show the table to SQL users as ``database.table``, idempotently; the database is created if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse.rstrip('/')}/{database}.db'")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT * FROM {name}")
    return f"{database}.{table}"
