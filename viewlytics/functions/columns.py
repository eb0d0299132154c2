"""Row-level expressions of the profile jobs."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlytics.schemas import DURATION_SUFFIX


def valid_contract(contract: Column | str = "Contract") -> Column:
    """A contract code counts when it has more than one character; null never does."""
    return F.coalesce(F.length(contract) > 1, F.lit(False))


def value_map(value: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Exact dictionary lookup as a literal map; unmapped and null values give ``default``."""
    if not mapping:
        return F.lit(default).cast("string")
    pairs = []
    for key, target in mapping.items():
        pairs += [F.lit(key), F.lit(target)]
    value = F.col(value) if isinstance(value, str) else value
    found = F.try_element_at(F.create_map(*pairs), value)
    return found if default is None else F.coalesce(found, F.lit(default))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("long"))


def row_sum(columns: Iterable[str]) -> Column:
    """Sum of columns within a row, nulls counted as 0."""
    return functools.reduce(operator.add, [zero_if_null(F.col(c)) for c in columns])


def category_label(column: str) -> str:
    """``TVDuration`` -> ``TV``."""
    return column[: -len(DURATION_SUFFIX)] if column.endswith(DURATION_SUFFIX) else column


def top_label(columns: Iterable[str]) -> Column:
    """Label of the greatest of several columns; ties go to the greatest label.

    Structs compare field by field, so the maximum of (value, label) pairs is
    the largest value and, among equal values, the largest label.
    """
    pairs = [F.struct(F.col(c).alias("value"), F.lit(category_label(c)).alias("label")) for c in columns]
    return F.array_max(F.array(*pairs))["label"]


def any_changed(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when some pair differs, null equal to null."""
    return functools.reduce(operator.or_, [~a.eqNullSafe(b) for a, b in zip(left, right)])
