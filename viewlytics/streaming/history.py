"""Contract dimension kept as type-2 history from a stream of daily update files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from viewlytics.operators import scd2
from viewlytics.schemas import DIMENSION_ATTRIBUTES, DIMENSION_KEY
from viewlytics.streaming.jobs import StreamRun, start_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class VersionKeeper(StatefulProcessor):
    """Keeps each key's current version and judges its updates day by day.

    Rows are (key, attributes, start).  It returns them with a reason if they
    are set aside, and without one if they open a version; updates that change
    nothing are dropped.
    """

    def __init__(self, columns: Sequence[str], state: T.StructType):
        self.columns, self.state = list(columns), state

    def init(self, handle) -> None:
        self.current = handle.getValueState("current", self.state)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.current.update(self._values(initialState)[1:])

    def _values(self, row) -> tuple:
        return tuple(row[c] for c in self.columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now = tuple(self.current.get()) if self.current.exists() else None
        of_day = lambda update: update[-1].date()
        for _, found in groupby(sorted({self._values(r) for r in rows}, key=lambda u: u[-1]), of_day):
            updates = list(found)
            reason = "repeated_key" if len(updates) > 1 else "late" if now and updates[0][-1] <= now[-1] else None
            if reason is None and now and updates[0][1:-1] == now[:-1]:
                continue
            if reason is None:
                now = updates[0][1:]
                self.current.update(now)
            for update in updates:
                yield Row(**dict(zip(self.columns, update)), reason=reason)

    def close(self) -> None:
        pass


def contract_history(
    spark: SparkSession,
    run: StreamRun,
    history: DataFrame,
    key: str = DIMENSION_KEY,
    attrs: Sequence[str] = DIMENSION_ATTRIBUTES,
    validity: Sequence[str] = scd2.VALIDITY,
) -> None:
    """Apply arriving update files to ``history``, each calendar day as one type-2 batch.

    ``validity`` names the flag, start and end columns of the history; updates
    carry the start.  The current version of each key is kept in Spark's state
    store, which needs RocksDB here and starts from ``history``.  What each
    update does is appended to ``output/judged`` exactly once, also across
    restarts, so a trigger writes as much as it changes, not the whole history.
    """
    flag, start, _ = validity
    columns = [key, *attrs, start]
    schema = history.select(columns).schema
    updates = spark.readStream.schema(schema)
    if run.max_files_per_trigger:
        updates = updates.option("maxFilesPerTrigger", run.max_files_per_trigger)
    updates = updates.parquet(run.landing)
    keeper = VersionKeeper(columns, T.StructType(schema.fields[1:]))
    judged_schema = T.StructType([*schema.fields, T.StructField("reason", T.StringType())])
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        current = history.where(flag).select(columns).groupBy(key)
        judged = updates.where(F.col(key).isNotNull()).groupBy(key).transformWithState(keeper, judged_schema, "Append", "None", initialState=current)
        nameless = updates.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
        sink = judged.union(nameless).writeStream.format("parquet").option("path", f"{run.output}/judged")
        start_stream(sink, run, "contract_history").awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def read_history(
    run: StreamRun,
    history: DataFrame,
    key: str = DIMENSION_KEY,
    attrs: Sequence[str] = DIMENSION_ATTRIBUTES,
    validity: Sequence[str] = scd2.VALIDITY,
) -> tuple[DataFrame, DataFrame]:
    """The history as it stands, and the updates set aside with their reason; ``history`` is what the stream started from."""
    judged = history.sparkSession.read.parquet(f"{run.output}/judged")
    opened = scd2.standard_names(judged.where("reason is null").drop("reason"), validity)
    now = scd2.continued(scd2.standard_names(history, validity), opened, key, attrs)
    return scd2.own_names(now, validity), judged.where("reason is not null")
