"""Totals of JSON objects of named amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_map_total(text: Column) -> Column:
    """Sum of the values of a JSON object of numbers; null for anything else.

    The text is parsed as ``map<string,double>``: null, a non-object or a
    non-numeric value gives a null map and so a null total; ``{}`` gives 0.
    It is read as a list of one object, so text behind the object is an error.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,double>>", {"allowNonNumericNumbers": "false"})
    amounts = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))
    return F.aggregate(F.map_values(amounts), F.lit(0.0), lambda acc, x: acc + x)


def two_decimals(value: Column) -> Column:
    """Fixed two-decimal text, rounded half up, without thousands separators."""
    return F.when(value.isNotNull(), F.format_string("%.2f", value))
