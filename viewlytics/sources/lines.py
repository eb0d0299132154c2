"""Raw JSON log lines checked against the fixed log schema, or the caller's own.

Each line is parsed once into Spark's VARIANT type; a line is valid when it
is a JSON object whose present fields have the schema's JSON types (text for
strings, whole numbers for integers, objects for structs).  Missing
fields and JSON nulls give nulls; fields outside the schema are ignored.
Valid lines of dated files become bronze rows; every other line goes to the
quarantine with a reason, so each line lands in exactly one of the two.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlytics.functions.dates import file_date
from viewlytics.schemas import RAW_LOG_SCHEMA

# Type names that ``schema_of_variant`` reports for values each schema type accepts, without precision.
INTEGERS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
ACCEPTED = {"string": ["STRING"], "bigint": INTEGERS, "double": [*INTEGERS, "DOUBLE", "FLOAT", "DECIMAL"], "boolean": ["BOOLEAN"], "struct": ["OBJECT"]}
ABSENT = "VOID"


def schema_fields(schema: T.StructType, path: str = "$") -> Iterator[tuple[str, str, str]]:
    """JSON path, type and name of every field, structs before what they hold.

    Fields may be strings, longs, doubles, booleans and structs of these.  The
    output column of ``_routing`` is called ``Routing``; structs have none.
    """
    for field in schema.fields:
        own, kind = f"{path}.{field.name}", "struct" if isinstance(field.dataType, T.StructType) else field.dataType.simpleString()
        if kind not in ACCEPTED:
            raise ValueError(f"log field {own} has type {kind}, which lines are not checked for")
        plain = field.name.lstrip("_")
        yield own, kind, field.name if kind == "struct" else plain[:1].upper() + plain[1:]
        if kind == "struct":
            yield from schema_fields(field.dataType, own)


def _kind(v: Column, path: str) -> Column:
    """Variant type name at ``path``; null when missing, 'VOID' for a JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _field_ok(v: Column, path: str, kind: str) -> Column:
    k = F.regexp_extract(_kind(v, path), "^[A-Z]+", 0)
    return k.isNull() | (k == ABSENT) | k.isin(ACCEPTED[kind])


def parse_lines(lines: DataFrame, line_col: str = "line", schema: T.StructType = RAW_LOG_SCHEMA) -> DataFrame:
    """Every line with its columns and ``reason`` (null when the line is valid)."""
    # The parser stops after the first value.  Inside a list and inside an object, anything behind it is an error.
    alone = F.try_parse_json(F.concat(F.lit("["), line_col, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"line":'), line_col, F.lit("}")))
    # As elements of a list the values are worked out once a line; otherwise Spark would repeat the parse for each use.
    once = lambda value: F.explode(F.array(value))
    listed = lines.select("*", once(F.when(inside.isNotNull(), alone)).alias("__list"))
    only = F.when(_kind(F.col("__list"), "$[1]").isNull(), F.try_variant_get("__list", "$[0]", "variant"))
    parsed = listed.select("*", once(only).alias("__v"))
    v, fields = F.col("__v"), list(schema_fields(schema))
    wrong = [F.when(~_field_ok(v, path, kind), f"wrong_type:{name}") for path, kind, name in sorted(fields, key=lambda f: f[1] != "struct")]
    dated = file_date(F.col("file_path"))
    reason = F.coalesce(
        F.when(F.trim(F.col(line_col)) == "", "blank"),
        F.when(v.isNull(), "broken_json"),
        F.when(~F.schema_of_variant(v).startswith("OBJECT"), "not_object"),
        *wrong,
        F.when(dated.isNull(), "undated_file"),
    )
    values = [F.try_variant_get(v, path, kind).alias(name) for path, kind, name in fields if kind != "struct"]
    return parsed.select("file_path", "line_no", reason.alias("reason"), dated.alias("Date"), *values)


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Rows of valid lines, keyed by (file_path, line_no)."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")
