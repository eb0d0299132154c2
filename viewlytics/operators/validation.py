"""Checks of a table against a declared contract: columns, types, nulls, uniqueness."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATION_SCHEMA = "column string, check string, violations bigint"


class ContractViolation(ValueError):
    """Raised by :func:`gate` when a table breaks its contract."""


def contract_violations(
    df: DataFrame,
    schema: T.StructType,
    *,
    nullable: Iterable[str] = (),
    unique: Sequence[str] = (),
) -> DataFrame:
    """One row per (column, check) with its number of violations.

    ``type``: 0 when the column is present with its type, else 1.
    ``not_null``: nulls of each present required column.
    ``unique``: rows minus distinct non-null values of each unique column.
    ``extra``: 1 for each column outside the contract.
    All counts come from a single aggregation over the table.
    """
    nullable = set(nullable)
    found = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in schema.fields}
    rows: list[tuple[str, str, int]] = []
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for name in wanted:
        if name in found and name not in nullable:
            exprs.append(F.count_if(F.col(name).isNull()).alias(f"null__{name}"))
    for name in unique:
        if name in found:
            exprs.append(F.count_distinct(F.col(name)).alias(f"distinct__{name}"))
    stats = df.agg(*exprs).first()
    for name, dtype in wanted.items():
        rows.append((name, "type", 0 if found.get(name) == dtype else 1))
        if name in found and name not in nullable:
            rows.append((name, "not_null", stats[f"null__{name}"]))
        if name in unique and name in found:
            rows.append((name, "unique", stats["__rows"] - stats[f"distinct__{name}"]))
    for name in found:
        if name not in wanted:
            rows.append((name, "extra", 1))
    return df.sparkSession.createDataFrame(rows, VIOLATION_SCHEMA)


def gate(violations: DataFrame, what: str = "table") -> None:
    """Raise :class:`ContractViolation` when any check has violations."""
    bad = violations.filter(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['column']}:{r['check']}={r['violations']}" for r in bad)
        raise ContractViolation(f"{what} breaks its contract: {detail}")


def schema_status(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Per contract column ``ok``, ``missing`` or ``mistyped``; extra columns ``extra``.

    ``found_type`` is the table's SQL type name, null when missing.  Reads
    only the schema, so it runs no job.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for f in schema.fields:
        if f.name not in found:
            rows.append((f.name, "missing", None))
        else:
            status = "ok" if found[f.name] == f.dataType else "mistyped"
            rows.append((f.name, status, found[f.name].simpleString()))
    wanted = {f.name for f in schema.fields}
    for name, dtype in found.items():
        if name not in wanted:
            rows.append((name, "extra", dtype.simpleString()))
    return df.sparkSession.createDataFrame(rows, "column string, status string, found_type string")
