"""Stored tables: Parquet that Spark writes and any SQL user reads under a name.

The name (``database.table``) is a view of the table's current data, which is a
catalogue table with a folder of its own.  Replacing all rows writes new data
and then points the view at it; replacing a day points that partition at its
new folder.  So readers see old rows or new ones, a write that stops leaves
them alone, and writers of different days don't touch each other's.  Old
folders stay.  A catalogue that outlives the session needs a metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlytics.sinks import fs

MODES = ("error", "append", "overwrite", "ignore")
#: Property of the view that names the table with the current data.
DATA = "data"
OPTIONS = {"compression": "zstd"}
#: Folder name that Spark gives the partition of null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class TableExistsError(RuntimeError):
    pass


class SchemaMismatchError(ValueError):
    pass


class TableChangedError(RuntimeError):
    """Another writer changed the table that new rows were derived from."""


def exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def marks(spark: SparkSession, name: str) -> dict[str, str]:
    """Texts stored with the table's rows, such as the last day applied; none for a missing table."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()} if exists(spark, name) else {}


def files(spark: SparkSession, name: str) -> list[str]:
    """Files that hold the table's current rows."""
    return sorted(spark.table(name).inputFiles())


def _new_data(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new name and folder for rows of the table."""
    data = f"{name}_{uuid.uuid4().hex[:12]}"
    database, own = data.split(".")
    return data, f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{own}"


def _folder_value(value: object) -> str:
    return NO_VALUE if value is None else str(value)


def _text(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_table(
    df: DataFrame, name: str, mode: str = "error", *, partition_by: Sequence[str] = (), marks: dict | None = None,
    based_on: Sequence[str] | None = None, options: dict | None = None,
) -> bool:
    """Store ``df`` as the table ``name``; False if nothing was written.

    ``error`` fails when the table exists; ``ignore`` leaves an existing table
    untouched; ``append`` adds rows and refuses a different schema;
    ``overwrite`` replaces all rows.  ``marks`` are stored with the rows.
    Where ``df`` was derived from the table itself, ``based_on`` takes the
    :func:`files` it was read from: if another writer has changed them since,
    nothing is replaced.  ``options`` are further ones of the Parquet writer.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    spark = df.sparkSession
    known = exists(spark, name)
    if known and mode == "error":
        raise TableExistsError(f"table {name} already exists")
    if known and mode == "ignore":
        return False
    if known and mode == "append":
        kinds = lambda frame: [(f.name, f.dataType) for f in frame.schema.fields]
        if kinds(df) != kinds(spark.table(name)):
            raise SchemaMismatchError(f"append to {name} with another schema")
        columns = partition_columns(spark, name)
        df.write.format("parquet").mode("append").options(**OPTIONS).partitionBy(*columns).saveAsTable(_data_table(spark, name))
        return True
    data, folder = _new_data(spark, name)
    df.write.partitionBy(*partition_by).options(**OPTIONS, **(options or {}), path=folder).format("parquet").saveAsTable(data)
    if based_on is not None and files(spark, name) != sorted(based_on):
        raise TableChangedError(f"{name} was changed by another writer")
    stored = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in {**(marks or {}), DATA: data}.items())
    columns = ", ".join(f"`{c}`" for c in df.columns)
    verb = "CREATE" if mode in ("error", "ignore") else "CREATE OR REPLACE"
    spark.sql(f"{verb} VIEW {name} TBLPROPERTIES ({stored}) AS SELECT {columns} FROM {data}")
    return True


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(_data_table(spark, name)) if c.isPartition]


def _data_table(spark: SparkSession, name: str) -> str:
    return marks(spark, name)[DATA]


def replace_partitions(
    df: DataFrame, name: str, column: str, *, values: Sequence | None = None, drop: Sequence = (), marks: dict | None = None
) -> None:
    """Replace only the partitions ``values`` of ``column`` with the rows of ``df``; others keep their files.

    ``values`` are dates, whole numbers or None, by default those present in
    ``df``.  Values without rows, and those in ``drop``, hold none afterwards.
    Each partition changes at once; ``marks`` are stored when all have.  A
    missing table is created.
    """
    spark = df.sparkSession
    if not exists(spark, name):
        write_table(df.limit(0), name, "ignore", partition_by=[column])
    _, folder = _new_data(spark, name)
    df.select(spark.table(name).columns).write.options(**OPTIONS).partitionBy(column).parquet(folder)
    written = {n.split("=", 1)[1]: f"{folder}/{n}" for n in fs.list_names(spark, folder) if n.startswith(f"{column}=")}
    data = _data_table(spark, name)
    given = written if values is None else map(_folder_value, values)
    for value in {*given, *map(_folder_value, drop)}:
        partition = f"PARTITION (`{column}` = {'NULL' if value == NO_VALUE else _text(value)})"
        if value in written:
            spark.sql(f"ALTER TABLE {data} ADD IF NOT EXISTS {partition} LOCATION {_text(written[value])}")
            spark.sql(f"ALTER TABLE {data} {partition} SET LOCATION {_text(written[value])}")
        else:
            spark.sql(f"ALTER TABLE {data} DROP IF EXISTS {partition}")
    if marks:
        set_marks(spark, name, marks)


def set_marks(spark: SparkSession, name: str, marks: dict) -> None:
    spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({', '.join(f'{_text(k)} = {_text(v)}' for k, v in marks.items())})")
