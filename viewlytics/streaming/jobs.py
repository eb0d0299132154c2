"""Streaming jobs: incremental bronze, running totals, keyed upserts, dedup and quarantine.

Sums are kept in stored tables, split by day or by key.  A trigger replaces the
partitions it changes, and each partition's rows name the last trigger that they
contain.  So one that is repeated after a stop finds what it had already added,
and files count exactly once (see :func:`add_sums`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.functions.columns import valid_contract
from viewlytics.functions.dates import file_date
from viewlytics.operators import gold
from viewlytics.operators.viewing import category_pivot, counted_viewing
from viewlytics.plans.jobs import store_checked_gold
from viewlytics.schemas import BRONZE_COLUMNS, CATEGORY_COLUMNS
from viewlytics.session import cut_lineage, settings, stored
from viewlytics.sinks import tables
from viewlytics.sources import lines as line_parser
from viewlytics.sources.logs import to_bronze, undated_files
from viewlytics.streaming.sources import line_file_stream, log_file_stream


#: Settings of a query whose state outgrows memory; counting its rows would cost a lookup for each.
SEEN_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and its output.

    ``output`` is the folder of rows written by Spark's file sink, and
    ``table`` begins the names of tables that a job keeps up to date.
    """

    landing: str
    output: str
    checkpoint: str
    table: str = "viewlytics.stream"
    max_files_per_trigger: int | None = None
    available_now: bool = True


def start_stream(writer, run: StreamRun, name: str):
    writer = writer.option("checkpointLocation", f"{run.checkpoint}/{name}")
    writer = writer.trigger(availableNow=True) if run.available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _wait(queries) -> None:
    for q in queries:
        q.awaitTermination()


def incremental_bronze(spark: SparkSession, run: StreamRun) -> None:
    """Append the bronze rows of newly arrived files to ``output/bronze`` (partitioned by Date).

    Files without a date in their name are skipped and listed in
    ``output/undated``.  Both sinks are Spark's exactly-once file sinks.
    """
    raw = log_file_stream(spark, run.landing, max_files_per_trigger=run.max_files_per_trigger)
    bronze = to_bronze(raw).select(*BRONZE_COLUMNS)
    q1 = start_stream(bronze.writeStream.format("parquet").options(**tables.OPTIONS).partitionBy("Date").option("path", f"{run.output}/bronze"), run, "bronze")
    undated = raw.filter(file_date(F.col("file_path")).isNull()).select("file_path", "file_modified")
    q2 = start_stream(undated.writeStream.format("parquet").option("path", f"{run.output}/undated"), run, "undated")
    _wait([q1, q2])


def dedup_by_id(spark: SparkSession, run: StreamRun) -> None:
    """Bronze rows passing each non-null Id once, from the first file that holds it; null-Id rows always pass.

    Seen Ids live in the deduplication state, so they survive restarts; RocksDB
    keeps them on disk instead of in the executors' memory.  Each trigger takes
    one file, because Spark picks any of a trigger's rows.
    """
    raw = log_file_stream(spark, run.landing, max_files_per_trigger=1)
    bronze = to_bronze(raw).select(*BRONZE_COLUMNS)
    once = bronze.filter(F.col("Id").isNotNull()).dropDuplicates(["Id"])
    passed = once.unionByName(bronze.filter(F.col("Id").isNull()))
    with settings(spark, SEEN_ON_DISK):
        _wait([start_stream(passed.writeStream.format("parquet").options(**tables.OPTIONS).option("path", f"{run.output}/bronze"), run, "dedup")])


def add_sums(new: DataFrame, name: str, partition: str, keys: list[str], batch_id: int) -> list:
    """Add one trigger's sums to the stored ones of the partitions it touches; returns the values of ``partition``.

    ``new`` has the partition column, ``keys`` and columns to add up.  A
    partition changes at once and holds the number of the last trigger added, so
    repeating a trigger adds nothing twice.
    """
    spark = new.sparkSession
    new = stored(new, "trigger-sums")
    touched = pending = sorted(r[0] for r in new.select(partition).distinct().collect())
    columns = [c for c in new.columns if c not in (partition, *keys)]
    if tables.exists(spark, name):
        old = tables.read_table(spark, name).filter(F.col(partition).isin(touched))
        added = {r[0] for r in old.filter(F.col("batch_id") >= batch_id).select(partition).distinct().collect()}
        pending = [v for v in touched if v not in added]
        new = new.unionByName(old.drop("batch_id")).filter(F.col(partition).isin(pending))
    sums = new.groupBy(partition, *keys).agg(*(F.sum(c).alias(c) for c in columns)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    if pending:
        tables.replace_partitions(sums, name, partition, values=pending)
    return touched


def _add_viewing(rows: DataFrame, table: str, batch_id: int) -> None:
    """Add counted rows to ``<table>_contract_days`` and bring the totals of their days up to date."""
    new = rows.groupBy("Date", "category", "Contract").agg(F.sum("TotalDuration").alias("watch"), F.count(F.lit(1)).alias("row_count"))
    days = add_sums(new, f"{table}_contract_days", "Date", ["category", "Contract"], batch_id)
    if days:
        stored_days = tables.read_table(rows.sparkSession, f"{table}_contract_days").filter(F.col("Date").isin(days))
        totals = stored_days.groupBy("Date", "category").agg(
            F.sum("watch").alias("watch"), F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("contracts")
        )
        tables.replace_partitions(totals, f"{table}_totals", "Date", values=days)


def daily_totals(spark: SparkSession, run: StreamRun, mapping: Mapping[str, str] | DataFrame) -> None:
    """Keep ``<table>_totals`` current: watch time, rows and distinct contracts per day and category.

    Late files still change their day: there is no watermark.
    """
    raw = log_file_stream(spark, run.landing, max_files_per_trigger=run.max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        _add_viewing(counted_viewing(to_bronze(batch), mapping), run.table, batch_id)

    _wait([start_stream(raw.writeStream.foreachBatch(add), run, "daily_totals")])


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals of :func:`daily_totals` or :func:`totals_with_watermark`."""
    return tables.read_table(spark, f"{table}_totals").select("Date", "category", "watch", "row_count", "contracts")


def apply_watermark_batch(batch: DataFrame, batch_id: int, table: str, mapping: Mapping[str, str] | DataFrame, watermark_days: int = 2) -> None:
    """One micro-batch of :func:`totals_with_watermark`; safe to run again with the same id."""
    spark, state = batch.sparkSession, f"{table}_contract_days"
    marks = tables.marks(spark, state)
    high = dt.date.fromisoformat(marks["high_water"]) if "high_water" in marks else None
    allowed = dt.timedelta(days=watermark_days)
    if int(marks.get("batch_id", -1)) < batch_id:
        arrived = batch.groupBy("file_path").agg(F.min("file_modified").alias("m")).withColumn("Date", file_date(F.col("file_path")))
        accepted, dropped = [], []
        for f in arrived.filter("Date is not null").orderBy("m", "file_path").collect():
            late = high is not None and f["Date"] < high - allowed
            (dropped if late else accepted).append((f["file_path"], f["Date"]))
            high = f["Date"] if high is None else max(high, f["Date"])
        _add_viewing(counted_viewing(to_bronze(batch.filter(F.col("file_path").isin([path for path, _ in accepted]))), mapping), table, batch_id)
        if dropped:
            report = spark.createDataFrame(dropped, "file_path string, Date date").withColumn("batch_id", F.lit(batch_id))
            tables.replace_partitions(report, f"{table}_dropped", "batch_id", values=[batch_id])
        if high is None or not tables.exists(spark, state):
            return
        tables.set_marks(spark, state, {"batch_id": batch_id, "high_water": high.isoformat()})
    rows = tables.read_table(spark, state)
    released = [r[0] for r in rows.filter(F.col("Date") < F.lit(high - allowed)).select("Date").distinct().collect()]
    if released:
        tables.replace_partitions(rows.limit(0), state, "Date", values=[], drop=released)


def totals_with_watermark(spark: SparkSession, run: StreamRun, mapping: Mapping[str, str] | DataFrame, watermark_days: int = 2) -> None:
    """Daily category totals that drop files arriving too late for their day.

    A file is accepted when its day is no earlier than ``watermark_days``
    before the greatest day among files that arrived strictly before it
    (arrival order: modification time, then path).  Each micro-batch applies
    that rule to its files in order, adds the accepted rows to the sums of
    their days, lists the others in ``<table>_dropped``, records how far it
    came, and then releases the sums of days behind the watermark.
    """
    raw = log_file_stream(spark, run.landing, max_files_per_trigger=run.max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_watermark_batch(batch, batch_id, run.table, mapping, watermark_days)

    _wait([start_stream(raw.writeStream.foreachBatch(apply), run, "watermark_totals")])


def contract_totals(spark: SparkSession, run: StreamRun, mapping: Mapping[str, str] | DataFrame, buckets: int = 64) -> None:
    """Keyed table of each contract's category sums, upserted per micro-batch.

    The table is partitioned by a hash bucket of Contract, so a micro-batch
    rewrites only the buckets of the contracts it changed; more buckets suit
    small triggers.
    """
    raw = log_file_stream(spark, run.landing, max_files_per_trigger=run.max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = category_pivot(to_bronze(batch), mapping)
        keyed = sums.withColumn("bucket", F.pmod(F.xxhash64("Contract"), F.lit(buckets)))
        add_sums(keyed, f"{run.table}_contract_totals", "bucket", ["Contract"], batch_id)

    _wait([start_stream(raw.writeStream.foreachBatch(add), run, "contract_totals")])


def read_contract_totals(spark: SparkSession, table: str) -> DataFrame:
    t = tables.read_table(spark, f"{table}_contract_totals")
    total = sum((F.col(c) for c in CATEGORY_COLUMNS), F.lit(0).cast("long"))
    return t.select("Contract", *CATEGORY_COLUMNS, total.alias("SumDuration"))


def active_contracts(spark: SparkSession, run: StreamRun) -> None:
    """Distinct valid contracts per day; the (Date, Contract) pairs seen are Spark state.

    The per-day counts are rewritten in full each micro-batch (one row per
    day) into ``<table>_active``.
    """
    raw = log_file_stream(spark, run.landing, max_files_per_trigger=run.max_files_per_trigger)
    pairs = to_bronze(raw).filter(valid_contract()).select("Date", "Contract").dropDuplicates(["Date", "Contract"])
    per_day = pairs.groupBy("Date").agg(F.count(F.lit(1)).alias("active"))

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_table(batch, f"{run.table}_active", "overwrite")

    _wait([start_stream(per_day.writeStream.outputMode("complete").foreachBatch(write), run, "active")])


def quarantine_stream(spark: SparkSession, run: StreamRun) -> None:
    """Parse arriving line files: valid lines to ``output/bronze``, the rest to ``output/quarantine``."""
    parsed = line_parser.parse_lines(line_file_stream(spark, run.landing, max_files_per_trigger=run.max_files_per_trigger))
    good = line_parser.valid_rows(parsed)
    bad = line_parser.quarantined(parsed)
    q1 = start_stream(good.writeStream.format("parquet").option("path", f"{run.output}/bronze"), run, "good")
    q2 = start_stream(bad.writeStream.format("parquet").option("path", f"{run.output}/quarantine"), run, "bad")
    _wait([q1, q2])


def live_gold(
    spark: SparkSession, run: StreamRun, mapping: Mapping[str, str] | DataFrame, report_date: dt.date, *, start: dt.date, end: dt.date, divisor: int = 30
) -> None:
    """Keep the gold table ``<table>_gold`` current: after each trigger it covers all files so far.

    Each contract's sums are kept by day, so a trigger changes only the days of
    its files.  Gold is built from these sums, checked and swapped in whole.
    Files without a date in their name are listed in ``<table>_undated``.
    """
    raw = log_file_stream(spark, run.landing, max_files_per_trigger=run.max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        undated = undated_files(batch).withColumn("batch_id", F.lit(batch_id))
        tables.replace_partitions(undated, f"{run.table}_undated", "batch_id", values=[batch_id])
        days = gold.contract_days(to_bronze(batch), mapping, start=start, end=end)
        add_sums(days, f"{run.table}_days", "Date", ["Contract"], batch_id)
        if tables.exists(spark, f"{run.table}_days"):
            profile = cut_lineage(gold.profile_of_days(tables.read_table(batch.sparkSession, f"{run.table}_days"), report_date, divisor=divisor))
            store_checked_gold(gold.gold_from_profile(profile, report_date), f"{run.table}_gold")

    _wait([start_stream(raw.writeStream.foreachBatch(write), run, "gold")])
