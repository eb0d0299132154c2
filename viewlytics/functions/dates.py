"""Dates carried by log file paths, and date parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day in a file name or path is written as eight digits, YYYYMMDD.
EIGHT_DIGITS = r"[0-9]{8}"
DAY_FORMAT = "yyyyMMdd"


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def file_date_text(path: Column) -> Column:
    """First eight-digit run of the file name, or null; folders never count."""
    return F.regexp_substr(file_name(path), F.lit(EIGHT_DIGITS))


def file_date(path: Column) -> Column:
    """Date written in the file name, or null when it holds no valid YYYYMMDD."""
    return F.try_to_date(file_date_text(path), DAY_FORMAT)


def first_path_date(path: Column) -> Column:
    """Date of the first eight-digit run anywhere in the path, folders included."""
    return F.try_to_date(F.regexp_substr(path, F.lit(EIGHT_DIGITS)), DAY_FORMAT)


def parse_day(value: str | dt.date) -> dt.date:
    """A YYYYMMDD text or a date as a date; anything else raises ValueError."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or len(value) != 8 or not value.isdigit():
        raise ValueError(f"expected a YYYYMMDD date, got {value!r}")
    return dt.datetime.strptime(value, "%Y%m%d").date()


def day_range(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Every day of an inclusive range; a start after the end raises ValueError."""
    lo, hi = parse_day(start), parse_day(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def midnight(day: str | dt.date) -> Column:
    """Zone-free timestamp at the start of a day, as a literal column."""
    return F.lit(parse_day(day)).cast("timestamp_ntz")


def moment(at: dt.datetime) -> Column:
    """A zone-free time as a literal column, whatever the session's time zone."""
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def in_window(rows: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows with ``start <= Date <= end``; a missing end is open."""
    if start is not None:
        rows = rows.filter(F.col("Date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("Date") <= F.lit(end))
    return rows
