"""Type-2 slowly changing dimension: checks, staging and application of an update batch.

Rules of one batch (key ``Contract``, attributes compared exactly with null
equal to null):

* identical update rows count once;
* quarantined, never applied: null keys; every row of a key with two or more
  distinct updates; updates not later than the key's current version;
* a key whose current version has the same attributes is left alone; one
  whose attributes differ gets its current version closed at the update's
  time and a new version opened; a key without a current version (absent,
  or only ended versions) gets a new version.

Every step is a join or aggregation keyed by the business key; the batch is
reduced to one row per key before it meets the history, so the history is
shuffled once, whatever the batch holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlytics.functions.columns import any_changed
from viewlytics.schemas import DIMENSION_ATTRIBUTES, DIMENSION_KEY


class Scd2InputError(ValueError):
    pass


#: Names of the flag, start and end of a version, as the rules of one batch use them.
VALIDITY = ("is_current", "effective_time", "end_time")


def standard_names(df: DataFrame, validity: Sequence[str]) -> DataFrame:
    """A history or its updates with validity columns renamed from ``validity`` to those used here."""
    return df.withColumnsRenamed(dict(zip(validity, VALIDITY, strict=True)))


def own_names(df: DataFrame, validity: Sequence[str]) -> DataFrame:
    """The other way round."""
    return df.withColumnsRenamed(dict(zip(VALIDITY, validity, strict=True)))


def _names(key: str, attrs: Sequence[str]) -> tuple[list[str], list[str]]:
    hist = [key, *attrs, "is_current", "effective_time", "end_time"]
    upd = [key, *attrs, "effective_time"]
    return hist, upd


def input_checks(
    history: DataFrame, updates: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES
) -> DataFrame:
    """Violations per input and check, before an upsert.

    'columns' and 'types' read only schemas.  Row checks: updates 'null_key',
    'repeated_key' (keys with two or more distinct rows) and 'late' (rows not
    later than the key's current version); history 'multiple_current'.
    """
    spark = history.sparkSession
    hist_cols, upd_cols = _names(key, attrs)
    rows = []
    ts_types = (T.TimestampNTZType, T.TimestampType)

    def types_ok(df, need_current):
        t = {f.name: f.dataType for f in df.schema.fields}
        ok = isinstance(t.get("effective_time"), ts_types)
        if need_current:
            ok = ok and isinstance(t.get("end_time"), ts_types) and isinstance(t.get("is_current"), T.BooleanType)
        return ok

    hist_columns_ok = set(history.columns) == set(hist_cols)
    upd_columns_ok = set(updates.columns) == set(upd_cols)
    rows.append(("history", "columns", 0 if hist_columns_ok else 1))
    rows.append(("history", "types", 0 if types_ok(history, True) else 1))
    rows.append(("updates", "columns", 0 if upd_columns_ok else 1))
    rows.append(("updates", "types", 0 if types_ok(updates, False) else 1))
    if hist_columns_ok and upd_columns_ok:
        multi = (
            history.filter(F.col("is_current"))
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("v"))
            .first()["v"]
        )
        distinct = updates.select(*upd_cols).distinct()
        per_key = distinct.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        repeated = per_key.agg(F.count_if(F.col("n") > 1).alias("v")).first()["v"]
        null_key = updates.agg(F.count_if(F.col(key).isNull()).alias("v")).first()["v"]
        current = history.filter(F.col("is_current")).select(key, F.col("effective_time").alias("cur_eff"))
        late = (
            updates.filter(F.col(key).isNotNull())
            .join(current, key)
            .agg(F.count_if(F.col("effective_time") <= F.col("cur_eff")).alias("v"))
            .first()["v"]
        )
        rows += [
            ("updates", "null_key", null_key),
            ("updates", "repeated_key", repeated),
            ("updates", "late", late),
            ("history", "multiple_current", multi),
        ]
    return spark.createDataFrame(rows, "input string, check string, violations bigint")


def check_inputs(history: DataFrame, updates: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES) -> None:
    """Raise before reading rows when a column set or a validity-column type is wrong."""
    hist_cols, upd_cols = _names(key, attrs)
    if set(history.columns) != set(hist_cols):
        raise Scd2InputError(f"history columns {sorted(history.columns)} != {sorted(hist_cols)}")
    if set(updates.columns) != set(upd_cols):
        raise Scd2InputError(f"update columns {sorted(updates.columns)} != {sorted(upd_cols)}")
    t = {f.name: f.dataType for f in history.schema.fields}
    u = {f.name: f.dataType for f in updates.schema.fields}
    ts = (T.TimestampNTZType, T.TimestampType)
    if not (isinstance(t["effective_time"], ts) and isinstance(t["end_time"], ts) and isinstance(u["effective_time"], ts)):
        raise TypeError("effective_time and end_time must be timestamps")
    if not isinstance(t["is_current"], T.BooleanType):
        raise TypeError("is_current must be boolean")


def classify(
    history: DataFrame,
    updates: DataFrame,
    key: str = DIMENSION_KEY,
    attrs: Sequence[str] = DIMENSION_ATTRIBUTES,
    *,
    version_unchanged: bool = False,
) -> DataFrame:
    """Each distinct update row with its outcome against the current version.

    Columns: the update's columns, ``cur_*`` attributes and ``cur_eff`` of
    the current version (null when none), and ``outcome``: 'null_key',
    'repeated_key', 'late', 'unchanged', 'changed' or 'new'.  With
    ``version_unchanged`` every matched update opens a new version, even
    when its attributes equal the current ones.
    """
    attrs = list(attrs)
    _, upd_cols = _names(key, attrs)
    distinct = updates.select(*upd_cols).distinct()
    counts = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    current = history.filter(F.col("is_current")).select(
        key, *[F.col(a).alias(f"cur_{a}") for a in attrs], F.col("effective_time").alias("cur_eff")
    )
    joined = distinct.join(counts, key, "left").join(current, key, "left")
    changed = any_changed([F.col(a) for a in attrs], [F.col(f"cur_{a}") for a in attrs])
    if version_unchanged:
        changed = F.lit(True)
    outcome = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("__n") > 1, "repeated_key")
        .when(F.col("cur_eff").isNotNull() & (F.col("effective_time") <= F.col("cur_eff")), "late")
        .when(F.col("cur_eff").isNull(), "new")
        .when(changed, "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn("outcome", outcome).drop("__n")


QUARANTINE_OUTCOMES = ["null_key", "repeated_key", "late"]


def quarantine(classified: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """Rejected update rows with their reason."""
    return classified.filter(F.col("outcome").isin(QUARANTINE_OUTCOMES)).select(
        key, *attrs, "effective_time", F.col("outcome").alias("reason")
    )


def staged_changes(
    classified: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES
) -> DataFrame:
    """Rows to write: 'new' and 'open' versions, and 'close' rows of replaced versions."""
    attrs = list(attrs)
    null_ts = F.lit(None).cast("timestamp_ntz")
    opened = classified.filter(F.col("outcome").isin("new", "changed")).select(
        F.when(F.col("outcome") == "new", "new").otherwise("open").alias("action"),
        key,
        *attrs,
        F.lit(True).alias("is_current"),
        F.col("effective_time").cast("timestamp_ntz").alias("effective_time"),
        null_ts.alias("end_time"),
    )
    closed = classified.filter(F.col("outcome") == "changed").select(
        F.lit("close").alias("action"),
        key,
        *[F.col(f"cur_{a}").alias(a) for a in attrs],
        F.lit(False).alias("is_current"),
        F.col("cur_eff").cast("timestamp_ntz").alias("effective_time"),
        F.col("effective_time").cast("timestamp_ntz").alias("end_time"),
    )
    return opened.unionByName(closed)


def apply_changes(
    history: DataFrame, staged: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES
) -> DataFrame:
    """The history with staged changes applied, matched on (key, effective_time).

    'close' rows replace the version they close; 'new' and 'open' rows are
    inserted.  Versions are never matched on the key alone, so history rows
    other than the closed ones are kept as they were.
    """
    hist_cols, _ = _names(key, attrs)
    closes = staged.filter(F.col("action") == "close").select(
        key, "effective_time", F.col("end_time").alias("__end")
    )
    kept = history.select(*hist_cols).join(closes, [key, "effective_time"], "left")
    closed_now = F.col("__end").isNotNull()
    kept = kept.select(
        key,
        *attrs,
        F.when(closed_now, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "effective_time",
        F.when(closed_now, F.col("__end")).otherwise(F.col("end_time")).alias("end_time"),
    )
    inserted = staged.filter(F.col("action").isin("new", "open")).select(*hist_cols)
    return kept.unionByName(inserted)


def merge_counts(staged: DataFrame) -> dict[str, int]:
    row = staged.agg(
        F.count_if(F.col("action").isin("new", "open")).alias("inserted"),
        F.count_if(F.col("action") == "close").alias("closed"),
    ).first()
    return {"inserted": row["inserted"], "closed": row["closed"]}


def upsert(
    history: DataFrame,
    updates: DataFrame,
    key: str = DIMENSION_KEY,
    attrs: Sequence[str] = DIMENSION_ATTRIBUTES,
    *,
    version_unchanged: bool = False,
    validity: Sequence[str] = VALIDITY,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new history, staged changes, quarantine) of one batch; inputs are checked first.

    ``validity`` names the flag, start and end columns of the history; updates
    carry the start.
    """
    history, updates = standard_names(history, validity), standard_names(updates, validity)
    check_inputs(history, updates, key, attrs)
    classified = classify(history, updates, key, attrs, version_unchanged=version_unchanged)
    staged = staged_changes(classified, key, attrs)
    results = apply_changes(history, staged, key, attrs), staged, quarantine(classified, key, attrs)
    return tuple(own_names(x, validity) for x in results)


def matched_versions(history: DataFrame, updates: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """Distinct updates paired with their key's current version where an attribute really changed."""
    attrs = list(attrs)
    _, upd_cols = _names(key, attrs)
    u = updates.select(*upd_cols).distinct().filter(F.col(key).isNotNull())
    cur = history.filter(F.col("is_current")).select(
        key, *[F.col(a).alias(f"{a}_old") for a in attrs], F.col("effective_time").alias("effective_time_old")
    )
    pairs = u.select(key, *[F.col(a).alias(f"{a}_new") for a in attrs], F.col("effective_time").alias("effective_time_new")).join(cur, key)
    changed = any_changed([F.col(f"{a}_old") for a in attrs], [F.col(f"{a}_new") for a in attrs])
    return pairs.filter(changed).select(
        key, *[f"{a}_old" for a in attrs], "effective_time_old", *[f"{a}_new" for a in attrs], "effective_time_new"
    )


def new_keys(history: DataFrame, updates: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """Distinct updates whose key never appears in the history."""
    _, upd_cols = _names(key, attrs)
    u = updates.select(*upd_cols).distinct().filter(F.col(key).isNotNull())
    return u.join(history.select(key).distinct(), key, "left_anti")


def deleted_keys(history: DataFrame, updates: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """Current versions whose key the batch does not mention; reported, never applied."""
    mentioned = updates.select(key).filter(F.col(key).isNotNull()).distinct()
    return history.filter(F.col("is_current")).join(mentioned, key, "left_anti").select(key, *attrs, "effective_time")


def as_of(history: DataFrame, moment: dt.datetime, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """The version of each key in force at ``moment`` (a zone-free time)."""
    t = F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    live = (F.col("effective_time") <= t) & (F.col("end_time").isNull() | (F.col("end_time") > t))
    return history.filter(live).select(key, *attrs, "effective_time")


def as_of_current(history: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """Snapshot of current versions: key, attributes and effective_time."""
    return history.filter(F.col("is_current")).select(key, *attrs, "effective_time")


def latest_per_key(updates: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """One update per key: the latest effective_time, then the smallest attributes (nulls first).

    A single aggregation with ``min_by``-style struct ordering: the struct is
    (negated time, attributes), so ``min`` picks the winner without a window
    or sort of a key's rows.
    """
    attrs = list(attrs)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rank = F.struct(
        (-F.timestamp_diff("MICROSECOND", epoch, F.col("effective_time"))).alias("t"),
        *[F.col(a).alias(a) for a in attrs],
        F.col("effective_time").alias("effective_time"),
    )
    best = updates.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(rank).alias("w"))
    return best.select(key, *[F.col(f"w.{a}").alias(a) for a in attrs], F.col("w.effective_time").alias("effective_time"))


def keyed_upsert(target: DataFrame, source: DataFrame, key: str = DIMENSION_KEY) -> DataFrame:
    """Rows of ``target`` whose key is not in ``source``, plus all of ``source``."""
    return target.join(source.select(key), key, "left_anti").unionByName(source)


def daily_versions(
    history: DataFrame, updates: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES
) -> DataFrame:
    """Versions (key, attributes, effective_time) that open when updates are applied one calendar day at a time.

    Same rules as one batch per day.  Days need no loop: within a day the
    rules look at one update per key, and across days a key's valid updates
    have increasing times, so

    * an update is late only against the key's current version before the
      first day, and
    * the version an update meets is the one left by the key's previous
      valid update (an unchanged update leaves attributes equal to it).

    So a window over each key's valid updates finds which ones open a version.
    """
    attrs = list(attrs)
    _, upd_cols = _names(key, attrs)
    u = updates.select(*upd_cols).distinct().filter(F.col(key).isNotNull()).withColumn("__day", F.to_date("effective_time"))
    per_day = u.groupBy(key, "__day").agg(
        F.count(F.lit(1)).alias("__n"), F.min(F.struct(*[F.col(a) for a in attrs], F.col("effective_time"))).alias("__u")
    )
    single = per_day.filter(F.col("__n") == 1).select(key, *[F.col(f"__u.{a}").alias(a) for a in attrs], F.col("__u.effective_time").alias("effective_time"))
    current = history.filter(F.col("is_current")).select(
        key, *[F.col(a).alias(f"cur_{a}") for a in attrs], F.col("effective_time").alias("cur_eff")
    )
    valid = single.join(current, key, "left").filter(F.col("cur_eff").isNull() | (F.col("effective_time") > F.col("cur_eff")))
    w = Window.partitionBy(key).orderBy("effective_time")
    prev = [F.lag(F.col(a)).over(w) for a in attrs]
    first = F.row_number().over(w) == 1
    before = [F.when(first, F.col(f"cur_{a}")).otherwise(p) for a, p in zip(attrs, prev)]
    had_version = F.col("cur_eff").isNotNull() | ~first
    opens = ~had_version | any_changed([F.col(a) for a in attrs], before)
    return valid.withColumn("__opens", opens).filter("__opens").select(key, *attrs, F.col("effective_time").cast("timestamp_ntz").alias("effective_time"))


def continued(history: DataFrame, opened: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES) -> DataFrame:
    """The history with versions that opened since (key, attributes, effective_time); each ends what was current before it."""
    hist_cols, _ = _names(key, attrs)
    w = Window.partitionBy(key).orderBy("effective_time")
    following = F.lead("effective_time").over(w)
    versions = opened.select(key, *attrs, following.isNull().alias("is_current"), "effective_time", following.alias("end_time"))
    ends = opened.groupBy(key).agg(F.min("effective_time").alias("__end"))
    closes = F.col("is_current") & F.col("__end").isNotNull()
    kept = history.select(*hist_cols).join(ends, key, "left").select(
        key,
        *attrs,
        (F.col("is_current") & ~closes).alias("is_current"),
        "effective_time",
        F.when(closes, F.col("__end")).otherwise(F.col("end_time")).alias("end_time"),
    )
    return kept.unionByName(versions)


def replay_daily(
    history: DataFrame, updates: DataFrame, key: str = DIMENSION_KEY, attrs: Sequence[str] = DIMENSION_ATTRIBUTES
) -> DataFrame:
    """The history after applying the updates one calendar day at a time, in day order."""
    return continued(history, daily_versions(history, updates, key, attrs), key, attrs)


def backdated(
    history: DataFrame,
    updates: DataFrame,
    key: str = DIMENSION_KEY,
    attrs: Sequence[str] = DIMENSION_ATTRIBUTES,
    *,
    validity: tuple[str, str, str] = ("is_current", "effective_time", "end_time"),
    moment: str = "effective_time",
) -> tuple[DataFrame, DataFrame]:
    """(new history, updates set aside): every update applies from its own moment on, also in the past.

    ``validity`` names the history's flag, start and end columns, and
    ``moment`` the time column of the updates.  A version's start and an
    update set a key's attributes until its next event, and a version's end
    leaves the key without any; at one moment an update overrides a start, and
    a start an end.  Neighbours with the same attributes become one version.
    Set aside are updates without key or moment, and those of one key and
    moment that contradict each other.
    """
    flag, start, end = validity
    attrs = list(attrs)
    distinct = updates.select(key, *attrs, moment).distinct()
    counts = distinct.groupBy(key, moment).agg(F.count(F.lit(1)).alias("__n"))
    reason = F.when(F.col(key).isNull(), "null_key").when(F.col(moment).isNull(), "null_time").when(F.col("__n") > 1, "contradiction")
    judged = distinct.join(counts, [key, moment], "left").withColumn("reason", reason)

    def events(df: DataFrame, time: str, rank: int) -> DataFrame:
        return df.select(key, F.col(time).cast("timestamp_ntz").alias("__at"), F.struct(F.lit(rank).alias("rank"), *attrs).alias("__event"))

    starts, ends = events(history, start, 2), events(history.filter(F.col(end).isNotNull()), end, 1)
    last = starts.union(ends).union(events(judged.filter("reason is null"), moment, 3)).groupBy(key, "__at").agg(F.max("__event").alias("__event"))
    state = last.select(key, "__at", F.when(F.col("__event.rank") > 1, F.struct(*(F.col(f"__event.{a}").alias(a) for a in attrs))).alias("__state"))
    ordered = Window.partitionBy(key).orderBy("__at")
    changes = state.withColumn("__before", F.lag("__state").over(ordered)).filter(~F.col("__state").eqNullSafe(F.col("__before")))
    versions = changes.withColumn("__until", F.lead("__at").over(ordered)).filter(F.col("__state").isNotNull())
    out = versions.select(
        key, *(F.col(f"__state.{a}").alias(a) for a in attrs), F.col("__until").isNull().alias(flag), F.col("__at").alias(start), F.col("__until").alias(end)
    )
    return out, judged.filter("reason is not null").select(key, *attrs, moment, "reason")
