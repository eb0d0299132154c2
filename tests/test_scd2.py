"""Type-2 rules on hand-made batches, replays and properties."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from viewlytics.operators import scd2
from viewlytics.plans import dimension
from viewlytics.plans.feed import Feed
from viewlytics.session import work_table
from viewlytics.sinks import tables

HIST = "Contract string, Plan string, Region string, Device string, is_current boolean, effective_time timestamp_ntz, end_time timestamp_ntz"
UPD = "Contract string, Plan string, Region string, Device string, effective_time timestamp_ntz"
T0, T1, T2 = dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1), dt.datetime(2020, 9, 15)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_one_batch_rules(spark):
    march, june, late = dt.datetime(2024, 3, 5), dt.datetime(2024, 6, 1, 8), dt.datetime(2023, 12, 31)
    start = dt.datetime(2024, 1, 1)
    moved, steady, behind = ("HN-77", "Basic", "Hue", "box"), ("DN-12", "Family", None, "tv"), ("SG-05", "Sport", "Can Tho", "phone")
    history = spark.createDataFrame([(*x, True, start, None) for x in (moved, steady, behind)], HIST)
    to_sea = ("HN-77", "Basic", "Nha Trang", "box")
    first_box = ("QN-31", "Kids", "Vinh", "box")
    updates = spark.createDataFrame(
        [(*to_sea, march)] * 3  # repeats count once
        + [(*steady, june), (*first_box, june), ("SG-05", "Basic", "Can Tho", "phone", late), (None, "Kids", "Vinh", "tv", june)],
        UPD,
    )
    new_history, staged, quarantine = scd2.upsert(history, updates)
    expected = [(*moved, False, start, march), (*to_sea, True, march, None), (*first_box, True, june, None)]
    expected += [(*steady, True, start, None), (*behind, True, start, None)]
    assert rows(new_history) == rows(spark.createDataFrame(expected, HIST))
    assert {(r["action"], r["Contract"]) for r in staged.collect()} == {("close", "HN-77"), ("open", "HN-77"), ("new", "QN-31")}
    assert {(r["reason"], r["Contract"]) for r in quarantine.collect()} == {("late", "SG-05"), ("null_key", None)}
    again, _, _ = scd2.upsert(new_history, updates)
    assert rows(again) == rows(new_history)


def test_repeated_key_is_quarantined(spark):
    history = spark.createDataFrame([("K1", "A", "A", "A", True, T0, None)], HIST)
    updates = spark.createDataFrame([("K1", "B", "B", "B", T1), ("K1", "C", "C", "C", T1)], UPD)
    new_history, staged, quarantine = scd2.upsert(history, updates)
    assert staged.count() == 0
    assert [r["reason"] for r in quarantine.collect()] == ["repeated_key", "repeated_key"]
    assert rows(new_history) == rows(history)


def test_null_equals_null_and_ended_key_reopens(spark):
    history = spark.createDataFrame(
        [("K1", None, "A", "A", True, T0, None), ("K2", "B", "B", "B", False, T0, T1)], HIST
    )
    updates = spark.createDataFrame([("K1", None, "A", "A", T1), ("K2", "B", "B", "B", T2)], UPD)
    _, staged, _ = scd2.upsert(history, updates)
    assert [(r["action"], r["Contract"]) for r in staged.collect()] == [("new", "K2")]


def test_bad_inputs_raise_before_reading(spark):
    history = spark.createDataFrame([("K1", "A", "A", "A", True, T0, None)], HIST)
    with pytest.raises(scd2.Scd2InputError):
        scd2.upsert(history, spark.createDataFrame([("K1", "A", T1)], "Contract string, Plan string, effective_time timestamp_ntz"))
    with pytest.raises(TypeError):
        scd2.upsert(history, spark.createDataFrame([("K1", "A", "A", "A", "2020")], "Contract string, Plan string, Region string, Device string, effective_time string"))


def _brute_replay(history: pd.DataFrame, updates: pd.DataFrame) -> list[tuple]:
    out = [dict(r) for _, r in history.iterrows()]
    u = updates.drop_duplicates()
    u = u[u["Contract"].notna()]
    u = u.assign(day=u["effective_time"].dt.date)

    def same(a, b):
        return (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and a == b)

    for _, grp in sorted(u.groupby("day"), key=lambda x: x[0]):
        counts = grp.groupby("Contract").size()
        for _, up in grp.iterrows():
            if counts[up["Contract"]] > 1:
                continue
            cur = [r for r in out if r["Contract"] == up["Contract"] and r["is_current"]]
            cur = cur[0] if cur else None
            if cur is not None and up["effective_time"] <= cur["effective_time"]:
                continue
            if cur is not None and all(same(up[a], cur[a]) for a in ["Plan", "Region", "Device"]):
                continue
            if cur is not None:
                cur["is_current"], cur["end_time"] = False, up["effective_time"]
            out.append({**{c: up[c] for c in ["Contract", "Plan", "Region", "Device", "effective_time"]}, "is_current": True, "end_time": pd.NaT})
    cols = ["Contract", "Plan", "Region", "Device", "is_current", "effective_time", "end_time"]
    def norm(v):
        if v is None or (not isinstance(v, str) and pd.isna(v)):
            return None
        return v.to_pydatetime() if hasattr(v, "to_pydatetime") else v

    return sorted((tuple(norm(r[c]) for c in cols) for r in out), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_day_by_day_loop(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = rows(dimension.scd2_replay_batches(spark, root))
    history = pd.read_parquet(f"{root}/contract_history.parquet")
    updates = pd.read_parquet(f"{root}/contract_updates.parquet")
    assert got == _brute_replay(history, updates)


def test_replay_restart_skips_applied_days(spark, sf01):
    feed, name = Feed(spark, sf01), work_table(spark, "replay_restart")
    history, updates = feed.history(), feed.updates()
    middle = updates.selectExpr("percentile_approx(unix_date(date(effective_time)), 0.5)").first()[0]
    dimension.run_replay(spark, history, updates.filter(F.unix_date(F.to_date("effective_time")) <= middle), name)
    files = set(tables.files(spark, name))
    got = dimension.run_replay(spark, history, updates, name)
    assert files < set(tables.files(spark, name))
    assert rows(got) == rows(dimension.scd2_replay_batches(spark, sf01))
    whole = tables.files(spark, name)
    dimension.run_replay(spark, history, updates, name)
    assert tables.files(spark, name) == whole


def test_own_names_of_validity_columns(spark):
    at, day = dt.datetime(2022, 5, 2), dt.datetime(2022, 5, 30)
    history = spark.createDataFrame([("a", 1, True, at, None)], "k string, v int, live boolean, since timestamp_ntz, until timestamp_ntz")
    updates = spark.createDataFrame([("a", 2, day), ("b", 3, day), (None, 4, day)], "k string, v int, since timestamp_ntz")
    name = work_table(spark, "own_names")
    tables.write_table(history, name)
    done = dimension.run_scd2_upsert(spark, name, updates, f"{name}_aside", "k", ["v"], ("live", "since", "until"))
    assert (done.inserted, done.closed, done.quarantined) == (2, 1, 1)
    got = tables.read_table(spark, name)
    assert got.columns == history.columns
    assert sorted(map(tuple, got.collect())) == [("a", 1, False, at, day), ("a", 2, True, day, None), ("b", 3, True, day, None)]


STORE_HISTORY = "store int, manager string, floor double, is_current boolean, effective_time timestamp_ntz, end_time timestamp_ntz"
STORE_UPDATES = "store int, manager string, floor double, effective_time timestamp_ntz"


def test_other_keys_and_attributes(spark):
    opened, day = dt.datetime(2022, 5, 2), dt.datetime(2022, 5, 30)
    history = spark.createDataFrame([(k, "Lan", 80.5 + k, True, opened, None) for k in range(10, 16)], STORE_HISTORY)
    updates = spark.createDataFrame([(12, "Minh", 92.5, day), (14, "Lan", 94.5, day), (40, "Thu", None, day)], STORE_UPDATES)
    given = {"key": "store", "attrs": ["manager", "floor"]}
    new_history, staged, _ = scd2.upsert(history, updates, **given)
    assert sorted((r["store"], r["action"]) for r in staged.collect()) == [(12, "close"), (12, "open"), (40, "new")]
    assert rows(new_history.filter("store in (12, 40)")) == rows(
        spark.createDataFrame([(12, "Lan", 92.5, False, opened, day), (12, "Minh", 92.5, True, day, None), (40, "Thu", None, True, day, None)], STORE_HISTORY)
    )
    assert {r["store"] for r in scd2.deleted_keys(history, updates, **given).collect()} == {10, 11, 13, 15}
    # on request, store 14 gets a new version although nothing about it changed
    every, _, _ = scd2.upsert(history, updates, **given, version_unchanged=True)
    assert every.filter("store = 14").count() == 2 and every.count() == new_history.count() + 1
