"""Storage jobs: bronze load and optimize, late-day reload, sinks and the two gold pipelines.

Each job works on named tables, so it can be rerun on its own after a stop:
readers see old rows or new ones (see :mod:`viewlytics.sinks.tables`), and a
rerun writes the same rows again.  The ``(spark, root)`` entry points use new
tables and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from viewlytics.functions.dates import file_date
from viewlytics.operators import churn, facts
from viewlytics.operators import gold as gold_ops
from viewlytics.operators import gold_history
from viewlytics.operators import pseudonyms, quality, validation
from viewlytics.plans.feed import DIVISOR, REPORT_DATE, WINDOW_END, WINDOW_START, Feed
from viewlytics.schemas import BRONZE_COLUMNS, GOLD_NULLABLE, GOLD_SCHEMA, GOLD_UNIQUE, RAW_LOG_SCHEMA, SOURCE_SCHEMA
from viewlytics.session import cut_lineage, shared_dir, stored, work_location, work_table
from viewlytics.sinks import maintenance, tables
from viewlytics.sources import lines as line_parser
from viewlytics.sources.logs import mentions_day, to_bronze, undated_files

RELOAD_CUTOFF = dt.datetime(2025, 7, 1, 12, 0, 0)


# --- bronze --------------------------------------------------------------


def store_bronze(raw: DataFrame, name: str, dates: DataFrame | None = None, files_per_day: int | None = None) -> None:
    """Overwrite the table ``name`` with the bronze rows of ``raw``, partitioned by Date; ``<name>_undated`` lists the files left out.

    Rows are brought together by day before the write, instead of leaving a
    file per day from each reading task; Spark splits days that are large and
    merges small ones.  With ``files_per_day`` each day gets about that many
    files, whatever its size.
    ``dates`` is an optional file-date lookup (see ``sources.logs.file_dates``).
    """
    bronze = to_bronze(raw, dates=dates).select(*BRONZE_COLUMNS)
    if files_per_day is None:
        placed = bronze.hint("rebalance", "Date")
    else:
        placed = bronze.repartition("Date", F.pmod(F.xxhash64(*BRONZE_COLUMNS), F.lit(files_per_day)))
    tables.write_table(undated_files(raw), f"{name}_undated", "overwrite")
    tables.write_table(placed, name, "overwrite", partition_by=["Date"])


def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Store all bronze rows as a Date-partitioned table and read it back."""
    feed = Feed(spark, root)
    name = work_table(spark, "bronze")
    store_bronze(feed.raw_logs(), name, feed.file_dates())
    return tables.read_table(spark, name)


def bronze_optimize(spark: SparkSession, root: str) -> DataFrame:
    """Store bronze, then compact it and cluster it by Contract within each Date."""
    feed = Feed(spark, root)
    name = work_table(spark, "bronze")
    # a load that left several small files per day, as frequent small loads do
    store_bronze(feed.raw_logs(), name, feed.file_dates(), files_per_day=8)
    maintenance.optimize(spark, name)
    return tables.read_table(spark, name)


def bronze_zorder(spark: SparkSession, root: str) -> DataFrame:
    """Store bronze as it arrives, then lay it out so that filters on the day and on the contract both read few files."""
    name = work_table(spark, "bronze")
    tables.write_table(Feed(spark, root).bronze(), name, "error")
    maintenance.optimize(spark, name, ["Date", "Contract"], zorder=True, min_files=16)
    return tables.read_table(spark, name)


def reload_days(raw: DataFrame, name: str, cutoff: dt.datetime, dates: DataFrame | None = None) -> list[dt.date]:
    """Replace the Date partitions named by files modified at or after ``cutoff``.

    Each replaced partition gets the bronze rows of all files of its day,
    on-time and late; other partitions keep their files.  Returns the days.
    """
    at = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    late_files = raw.filter(F.col("file_modified") >= at).select(file_date(F.col("file_path")).alias("d"))
    days = sorted(r["d"] for r in late_files.filter(F.col("d").isNotNull()).distinct().collect())
    if days:
        rows = to_bronze(raw.filter(mentions_day(F.col("file_path"), days)), dates=dates).filter(F.col("Date").isin(days)).select(*BRONZE_COLUMNS)
        tables.replace_partitions(rows, name, "Date", values=days)
    return days


def late_day_reload(spark: SparkSession, root: str) -> DataFrame:
    """Store bronze from files delivered before the cutoff, then reload the days of later files."""
    feed = Feed(spark, root)
    raw = feed.raw_logs()
    at = F.lit(RELOAD_CUTOFF.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    name = work_table(spark, "bronze")
    store_bronze(raw.filter(F.col("file_modified") < at), name, feed.file_dates())
    reload_days(raw, name, RELOAD_CUTOFF, feed.file_dates())
    return tables.read_table(spark, name)


def ingest_lines(lines: DataFrame, name: str, schema: StructType = RAW_LOG_SCHEMA) -> DataFrame:
    """Store valid lines as ``<name>_bronze`` and the others, with a reason, as ``<name>_quarantine``; returns the first."""
    parsed = stored(line_parser.parse_lines(lines, schema=schema), "parsed-lines")
    tables.write_table(line_parser.quarantined(parsed), f"{name}_quarantine", "overwrite")
    tables.write_table(line_parser.valid_rows(parsed), f"{name}_bronze", "overwrite", partition_by=["Date"])
    return tables.read_table(lines.sparkSession, f"{name}_bronze")


def json_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw lines: valid ones to bronze, the rest to a quarantine table."""
    return ingest_lines(Feed(spark, root).log_lines(), work_table(spark, "line_ingest"))


#: The log schema of a feed that has gained the routing of a request and the bit rate of the stream.
EXTENDED_LOG_SCHEMA = StructType([
    *(f for f in RAW_LOG_SCHEMA.fields if f.name != "_source"),
    StructField("_source", StructType([*SOURCE_SCHEMA.fields, StructField("Extra", StructType([StructField("Bitrate", LongType())]))])),
    StructField("_routing", StringType()),
])


def json_ingest_own_schema(spark: SparkSession, root: str) -> DataFrame:
    """The same with an extended log schema, whose new fields are checked like all others."""
    rows = ingest_lines(Feed(spark, root).log_lines(), work_table(spark, "own_schema"), EXTENDED_LOG_SCHEMA)
    return rows.select("file_path", "line_no", *BRONZE_COLUMNS, "Routing", "Bitrate")


def run_silver_facts(bronze: DataFrame, mapping: DataFrame, history: DataFrame, name: str) -> DataFrame:
    """Store cleaned viewing rows as the table ``name`` and impossible ones, with a reason, as ``<name>_set_aside``."""
    judged = stored(facts.judged_rows(bronze), "judged-rows")
    tables.write_table(judged.where("reason is not null"), f"{name}_set_aside", "overwrite")
    tables.write_table(facts.with_attributes(judged.where("reason is null"), mapping, history), name, "overwrite")
    return tables.read_table(bronze.sparkSession, name)


def silver_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row-level silver: each record once, cleaned, with its category and the subscriber's plan and region of that day."""
    feed = Feed(spark, root)
    return run_silver_facts(feed.bronze(), feed.app_categories(), feed.history(), work_table(spark, "silver_facts"))


def shareable_log_extract(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The log without customer and box codes, stored as files; pseudonyms of one ``secret`` match across extracts.

    Without a secret a random one is used and forgotten.
    """
    path = work_location(spark, "log_extract")
    write_parquet(pseudonyms.shareable(Feed(spark, root).bronze(), secret or secrets.token_hex(32)), path)
    return spark.read.parquet(path)


# --- sinks ---------------------------------------------------------------


def write_parquet(df: DataFrame, path: str, compression: str = "zstd", single_file: bool = False, **options) -> None:
    """Write a Parquet dataset; zstd unless asked otherwise, one file only on request."""
    if single_file:
        df = df.coalesce(1)
    df.write.options(compression=compression, **options).mode("error").parquet(path)


def sink_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write gold as zstd Parquet and read it back."""
    path = work_location(spark, "gold_parquet")
    write_parquet(_gold(spark, root), path)
    return spark.read.parquet(path)


def sink_table_modes(spark: SparkSession, root: str) -> DataFrame:
    """Exercise the four save modes on one bronze table and read it back.

    A (days up to the 15th) creates the table in mode error; B (later days)
    is appended; A again in mode ignore changes nothing; A in mode error and
    a frame with an extra column in mode append are both refused.
    """
    bronze = Feed(spark, root).bronze()
    split = F.lit(dt.date(2025, 6, 15))
    a = bronze.filter(F.col("Date") <= split)
    b = bronze.filter(F.col("Date") > split)
    name = work_table(spark, "bronze_modes")
    tables.write_table(a, name, "error", partition_by=["Date"])
    tables.write_table(b, name, "append")
    tables.write_table(a, name, "ignore")
    for attempt in (lambda: tables.write_table(a, name, "error"), lambda: tables.write_table(a.withColumn("extra", F.lit(1)), name, "append")):
        try:
            attempt()
        except (tables.TableExistsError, tables.SchemaMismatchError):
            pass
        else:
            raise AssertionError("write should have been refused")
    return tables.read_table(spark, name)


# --- gold pipelines ----------------------------------------------------------


def _gold(spark: SparkSession, root: str, bronze: DataFrame | None = None) -> DataFrame:
    feed = Feed(spark, root)
    bronze = feed.month() if bronze is None else bronze
    return gold_ops.gold_table(bronze, feed.app_categories(), REPORT_DATE, start=WINDOW_START, end=WINDOW_END, divisor=DIVISOR)


def store_checked_gold(gold: DataFrame, name: str) -> None:
    """Replace the stored gold by ``gold``; any violation of its contract raises before anything is written."""
    gold = cut_lineage(gold)
    validation.gate(validation.contract_violations(gold, GOLD_SCHEMA, nullable=GOLD_NULLABLE, unique=GOLD_UNIQUE), "gold")
    tables.write_table(gold, name, "overwrite")


def run_direct_job(
    spark: SparkSession,
    raw: DataFrame,
    mapping: DataFrame,
    gold_name: str,
    *,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    report_date: dt.date = REPORT_DATE,
    divisor: int = DIVISOR,
    database: str = "logcontent",
    table: str = "results",
    dates: DataFrame | None = None,
) -> str:
    """Raw logs -> window -> gold -> validation gate -> overwrite -> SQL registration.

    Gold is kept between validation and the write so it is computed once.
    Any violation raises before anything is written.  Rerunning for the same
    report date writes the same rows and leaves the same registration.
    """
    store_checked_gold(gold_ops.gold_table(to_bronze(raw, dates=dates, start=start, end=end), mapping, report_date, start=start, end=end, divisor=divisor), gold_name)
    return maintenance.publish(spark, gold_name, database, table, shared_dir(spark) + "/warehouse")


def gold_direct_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily direct job; returns the registered table queried through SQL."""
    feed = Feed(spark, root)
    name = run_direct_job(spark, feed.raw_logs(), feed.app_categories(), work_table(spark, "gold"), dates=feed.file_dates())
    return spark.sql(f"SELECT * FROM {name}")


def run_all_feeds(spark: SparkSession, raw: DataFrame, lines: DataFrame, mapping: DataFrame, base: str, dates: DataFrame | None = None) -> None:
    """Gold from the log rows and the raw lines together; each distinct row counts once across both.

    Below ``base`` are stored: ``gold``, the rejected lines with a reason
    (``quarantine``) and the log files without a date (``undated``).
    ``dates`` is an optional file-date lookup (see ``sources.logs.file_dates``).
    """
    parsed = stored(line_parser.parse_lines(lines), "parsed-lines")
    tables.write_table(line_parser.quarantined(parsed), f"{base}_quarantine", "overwrite")
    tables.write_table(undated_files(raw), f"{base}_undated", "overwrite")
    rows = to_bronze(raw, dates=dates, start=WINDOW_START, end=WINDOW_END).select(*BRONZE_COLUMNS).union(line_parser.valid_rows(parsed).select(*BRONZE_COLUMNS)).distinct()
    store_checked_gold(gold_ops.gold_table(rows, mapping, REPORT_DATE, start=WINDOW_START, end=WINDOW_END, divisor=DIVISOR), f"{base}_gold")


def gold_all_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer profiles from both log feeds, every delivered line counted once."""
    feed = Feed(spark, root)
    base = work_table(spark, "all_feeds")
    run_all_feeds(spark, feed.raw_logs(), feed.log_lines(), feed.app_categories(), base, feed.file_dates())
    return tables.read_table(spark, f"{base}_gold")


def run_reconciliation(spark: SparkSession, raw: DataFrame, mapping: DataFrame, gold: DataFrame, base: str) -> DataFrame:
    """Account for every log row by file; stored below ``base`` with the undated files and the totals compared with gold.

    ``totals`` has one row: the watch time counted in the files of the gold
    period, gold's own total, and their difference, 0 when all is well.
    """
    tables.write_table(quality.ingest_reconciliation(raw, mapping), f"{base}_files", "overwrite")
    files = tables.read_table(spark, f"{base}_files")
    tables.write_table(files.filter("file_date is null").select("file_path", "row_count"), f"{base}_undated", "overwrite")
    in_period = files.filter(F.col("file_date").between(F.lit(WINDOW_START), F.lit(WINDOW_END)))
    totals = in_period.agg(F.coalesce(F.sum("watch"), F.lit(0)).alias("counted")).crossJoin(gold.agg(F.coalesce(F.sum("SumDuration"), F.lit(0)).alias("gold")))
    tables.write_table(totals.withColumn("difference", F.col("counted") - F.col("gold")), f"{base}_totals", "overwrite")
    return files


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered log row by file and by whether gold counts it, or why not."""
    feed = Feed(spark, root)
    base = work_table(spark, "reconciliation")
    tables.write_table(_gold(spark, root), f"{base}_gold", "error")
    return run_reconciliation(spark, feed.raw_logs(), feed.app_categories(), tables.read_table(spark, f"{base}_gold"), base)


def medallion_store_bronze(spark: SparkSession, raw: DataFrame, bronze_name: str, dates: DataFrame | None = None) -> None:
    """Step one: store bronze, partitioned by Date."""
    store_bronze(raw, bronze_name, dates)


def medallion_optimize(spark: SparkSession, bronze_name: str) -> None:
    """Step two: compact and cluster the stored bronze."""
    maintenance.optimize(spark, bronze_name)


def medallion_gold(
    spark: SparkSession, bronze_name: str, mapping: DataFrame, gold_name: str, *, start=WINDOW_START, end=WINDOW_END, report_date=REPORT_DATE
) -> None:
    """Step three: gold from the stored bronze window, overwriting the gold name."""
    bronze = tables.read_table(spark, bronze_name)
    gold = gold_ops.gold_table(bronze, mapping, report_date, start=start, end=end, divisor=DIVISOR)
    tables.write_table(gold, gold_name, "overwrite")


def gold_medallion_job(spark: SparkSession, root: str) -> DataFrame:
    """Three steps sharing only storage: store bronze, optimize it, build gold."""
    feed = Feed(spark, root)
    base = work_table(spark, "medallion")
    medallion_store_bronze(spark, feed.raw_logs(), f"{base}_bronze", feed.file_dates())
    medallion_optimize(spark, f"{base}_bronze")
    medallion_gold(spark, f"{base}_bronze", feed.app_categories(), f"{base}_gold")
    return tables.read_table(spark, f"{base}_gold")


def run_gold_history(
    spark: SparkSession,
    raw: DataFrame,
    mapping: DataFrame,
    name: str,
    *,
    first_day: dt.date = WINDOW_START,
    first_report_day: dt.date = dt.date(2025, 6, 2),
    last_report_day: dt.date = REPORT_DATE,
    dates: DataFrame | None = None,
) -> list[dt.date]:
    """Apply report days in order to the gold history at ``name``, committing after each day.

    The history is stored as the log of opened versions, partitioned by
    report day ``d``; a day's commit replaces only its own partition and
    records it as applied, so a restart continues with the first day not yet
    applied.  The versions of all pending days are derived in one pass and
    checkpointed first.  Returns the days applied by this run.
    """
    done = tables.marks(spark, name).get("applied_through")
    start = max(first_report_day, dt.date.fromisoformat(done) + dt.timedelta(days=1)) if done else first_report_day
    if start > last_report_day:
        return []
    opened = cut_lineage(
        gold_history.opened_versions(to_bronze(raw, dates=dates, start=first_day, end=last_report_day), mapping, first_day, first_report_day, last_report_day, divisor=DIVISOR)
    )
    applied = []
    day = start
    while day <= last_report_day:
        rows = opened.filter(F.col("d") == F.lit(day))
        tables.replace_partitions(rows, name, "d", values=[day], marks={"applied_through": day.isoformat()})
        applied.append(day)
        day += dt.timedelta(days=1)
    return applied


def read_gold_history(spark: SparkSession, name: str) -> DataFrame:
    """The stored gold history with its validity columns."""
    return gold_history.with_validity(tables.read_table(spark, name))


def gold_scd2_daily(spark: SparkSession, root: str) -> DataFrame:
    """Gold as type-2 history over the report days 2025-06-02 to 2025-07-01, committed day by day."""
    feed = Feed(spark, root)
    name = work_table(spark, "gold_history")
    run_gold_history(spark, feed.raw_logs(), feed.app_categories(), name, dates=feed.file_dates())
    return read_gold_history(spark, name)


def segment_transition_daily(spark: SparkSession, root: str) -> DataFrame:
    """Segment moves per report day, read from the gold history of the month."""
    return gold_history.segment_transitions(gold_scd2_daily(spark, root))


def run_churn_scores(days: DataFrame, cutoff: dt.date, until: dt.date, model_location: str) -> DataFrame:
    """Risk of each contract seen by ``cutoff`` to have no row up to ``until``, and whether it came true.

    The model learns only from days up to ``cutoff`` and is stored at
    ``model_location`` for later scoring.  Where no contract was seen early
    enough to learn from, every risk is 0.5 and no model is stored.
    """
    known = churn.habits(days, cutoff)
    if known.isEmpty():
        return days.sparkSession.createDataFrame([], "Contract string, risk double, stopped boolean")
    horizon = (until - cutoff).days
    if churn.habits(days, cutoff - dt.timedelta(days=horizon)).isEmpty():
        risks = known.select("Contract", F.lit(0.5).alias("risk"))
    else:
        model = churn.train_churn_model(days, cutoff, horizon)
        model.write().save(model_location)
        risks = churn.churn_risk(model, known)
    return churn.stopped(days, risks, cutoff, until).select("Contract", "risk", "stopped")


def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Which contracts are about to stop watching in the last nine days of the month."""
    month = Feed(spark, root).month()
    return run_churn_scores(cut_lineage(churn.active_days(month)), dt.date(2025, 6, 21), WINDOW_END, work_location(spark, "churn-model"))
