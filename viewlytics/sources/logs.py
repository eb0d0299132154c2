"""The viewing-log feed: raw rows, bronze rows and file-level selection.

A *raw* frame holds one row per JSON line with the fixed log schema plus the
``file_path`` (relative to the feed root) and ``file_modified`` of the file it
came from.  It is produced either by reading the daily JSON files directly
(:func:`read_log_files`) or from a landed Parquet copy that already carries
those two columns (:func:`read_landed_logs`).  Everything downstream starts
from :func:`to_bronze`.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlytics.functions.dates import day_range, file_date, file_date_text, first_path_date, in_window
from viewlytics.schemas import RAW_LOG_SCHEMA
from viewlytics.session import stored

RAW_COLUMNS = ["file_path", "file_modified"] + [f.name for f in RAW_LOG_SCHEMA.fields]


def read_log_files(
    spark: SparkSession,
    root: str,
    paths: Sequence[str] | None = None,
    *,
    mode: str = "FAILFAST",
    recursive: bool = True,
    schema: StructType = RAW_LOG_SCHEMA,
) -> DataFrame:
    """Raw rows of the JSON log files under ``root`` (any Hadoop URI).

    ``schema`` is that of a line, by default the fixed log schema, so nothing
    is inferred.  ``paths`` are
    files or glob patterns relative to ``root``; without them every file
    under ``root`` is read, nested folders included.  ``FAILFAST`` makes a
    broken line or an unreadable file fail the job instead of turning into
    nulls.  ``file_path`` is made relative to ``root`` and ``file_modified``
    is the file's modification time, both from Spark's file metadata.
    """
    root = root.rstrip("/")
    reader = spark.read.schema(schema).option("mode", mode)
    if paths:
        df = reader.json([f"{root}/{p.lstrip('/')}" for p in paths])
    else:
        df = reader.option("recursiveFileLookup", str(recursive).lower()).json(root)
    return with_file_columns(df, root)


def with_file_columns(df: DataFrame, root: str) -> DataFrame:
    """Add ``file_path`` (relative to ``root``) and ``file_modified`` from file metadata."""
    prefix = re.escape(root.split(":", 1)[-1].lstrip("/").rstrip("/"))
    full = F.col("_metadata.file_path")
    relative = F.regexp_replace(full, rf"^.*?{prefix}/", "")
    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return df.select(relative.alias("file_path"), modified.alias("file_modified"), *df.columns)


def read_landed_logs(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows from a landed Parquet copy of the feed that carries ``file_path``."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def day_of(path: Column, date_from: str = "name") -> Column:
    """Day of a log file: from its name (default) or from the first eight digits anywhere in its path."""
    if date_from == "name":
        return file_date(path)
    if date_from == "path":
        return first_path_date(path)
    raise ValueError("date_from must be 'name' or 'path'")


def file_dates(raw: DataFrame, date_from: str = "name") -> DataFrame:
    """``(file_path, Date)`` of every dated file, as a stored table.

    Joined back, it costs a hash lookup per log row instead of a pattern match
    and a date parse, which the optimizer would repeat in every filter on
    ``Date``.
    """
    dated = raw.select("file_path").distinct().select("file_path", day_of(F.col("file_path"), date_from).alias("Date"))
    return stored(dated.filter(F.col("Date").isNotNull()), "file-dates")


def _flat(day: Column, keep: Iterable[str]) -> list[Column | str]:
    """Bronze columns of a raw row, with ``keep`` in front."""
    own = {"Index": "_index", "Type": "_type", "Id": "_id", "Score": "_score"}
    viewing = {name: f"_source.{name}" for name in ("Contract", "Mac", "TotalDuration", "AppName")}
    return [*keep, day.alias("Date"), *(F.col(path).alias(name) for name, path in {**own, **viewing}.items())]


def to_bronze(
    raw: DataFrame, *, keep: Iterable[str] = (), dates: DataFrame | None = None, date_from: str = "name",
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Flat bronze rows; ``Date`` comes from the file name and undated files drop out.

    Values are copied unchanged: no trimming, case change or removal of
    repeated rows.  A null ``_source`` gives nulls in its four columns.
    ``keep`` names columns of ``raw`` or ``dates`` to carry along in front (such as ``file_path``).
    ``dates`` is an optional :func:`file_dates` table to take the dates from;
    without it they are derived per row, which lets Spark skip whole files
    when reading JSON with a filter on ``Date``.  ``date_from="path"`` takes
    the first eight digits anywhere in the path instead of the file name.

    With ``start`` or ``end``, only files of these days are read: their paths
    become a filter that Spark pushes into the scan.
    """
    if dates is not None:
        if start is not None or end is not None:
            dates = in_window(dates, start, end)
            raw = raw.filter(F.col("file_path").isin([r[0] for r in dates.select("file_path").collect()]))
        return raw.join(dates.withColumnRenamed("Date", "__file_day"), "file_path").select(*_flat(F.col("__file_day"), keep))
    if start is not None and end is not None:
        raw = raw.filter(mentions_day(F.col("file_path"), day_range(start, end)))
    rows = raw.select(*_flat(day_of(F.col("file_path"), date_from), keep)).filter(F.col("Date").isNotNull())
    return in_window(rows, start, end)


def undated_files(raw: DataFrame) -> DataFrame:
    """Files whose name holds no valid date, with their row counts; their rows are left out of bronze.

    The condition names the count, so that Spark looks at each file's name
    once, after counting, and not at each row's.
    """
    files = raw.groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))
    return files.filter(F.when(F.col("row_count") > 0, file_date(F.col("file_path"))).isNull())


def scan_raw(raw: DataFrame) -> DataFrame:
    """Records still nested, tagged with the YYYYMMDD text of their file name (null if none)."""
    return raw.select(
        file_date_text(F.col("file_path")).alias("Date"),
        "_index",
        "_type",
        "_id",
        "_score",
        "_source",
    )


def mentions_day(path: Column, days: Sequence[dt.date]) -> Column:
    """Cheap, pushable pre-filter: the path contains one of the days' YYYYMMDD texts."""
    texts = [d.strftime("%Y%m%d") for d in days]
    cond = F.lit(False)
    for t in texts:
        cond = cond | path.contains(t)
    return cond


def scan_date_range(raw: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Bronze rows of the files whose file-name date lies in ``[start, end]``.

    Parameters are checked before anything is read.  The ``contains``
    pre-filter on ``file_path`` reaches the scan (Parquet pushes it down; for
    JSON files a filter on file metadata skips whole files), and the exact
    file-name date test follows.
    """
    days = day_range(start, end)
    return to_bronze(raw, start=days[0], end=days[-1])


def glob_to_regex(pattern: str) -> str:
    """Glob over slash-separated paths: ``*`` spans any characters but ``/``, ``?`` one of them."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def scan_paths(raw: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Bronze rows of the files matching any of ``patterns``; each file read once.

    A pattern that matches no file raises ``FileNotFoundError``.  The check
    reads only the ``file_path`` column.
    """
    if not patterns:
        raise ValueError("no path patterns given")
    regexes = [glob_to_regex(p) for p in patterns]
    hits = raw.select("file_path").agg(
        *[F.count_if(F.col("file_path").rlike(r)).alias(f"p{i}") for i, r in enumerate(regexes)]
    ).first()
    missing = [p for i, p in enumerate(patterns) if hits[f"p{i}"] == 0]
    if missing:
        raise FileNotFoundError(f"no log file matches {missing}")
    cond = F.lit(False)
    for r in regexes:
        cond = cond | F.col("file_path").rlike(r)
    return to_bronze(raw.filter(cond))
