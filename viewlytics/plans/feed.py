"""The feed's tables in one folder, and the standard parameters of the monthly run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewlytics.sources.logs import file_dates, read_landed_logs, to_bronze

# The monthly profile run: log window, report date and frequency divisor.
WINDOW_START = dt.date(2025, 6, 1)
WINDOW_END = dt.date(2025, 6, 30)
REPORT_DATE = dt.date(2025, 7, 1)
DIVISOR = 30


class Feed:
    """Named tables of the feed stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def raw_logs(self) -> DataFrame:
        return read_landed_logs(self.spark, f"{self.root}/view_logs.parquet")

    def file_dates(self) -> DataFrame:
        """File dates of the landed copy, worked out once per feed."""
        if not hasattr(self, "_dates"):
            self._dates = file_dates(self.raw_logs())
        return self._dates

    def bronze(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """Bronze rows, with file dates looked up from the file list; with ``start`` or ``end`` only files of these days are read."""
        return to_bronze(self.raw_logs(), dates=self.file_dates(), start=start, end=end)

    def month(self) -> DataFrame:
        """Bronze rows of the monthly run's log window."""
        return self.bronze(WINDOW_START, WINDOW_END)

    def app_categories(self) -> DataFrame:
        return self.table("app_categories")

    def history(self) -> DataFrame:
        return self.table("contract_history")

    def updates(self) -> DataFrame:
        return self.table("contract_updates")

    def log_lines(self) -> DataFrame:
        return self.table("log_lines")
