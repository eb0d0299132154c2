"""Streaming jobs on small landed files, stopped and restarted between arrivals."""

import datetime as dt
import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from viewlytics.operators import activity, scd2
from viewlytics.schemas import DEFAULT_APP_CATEGORIES
from viewlytics.session import cut_lineage, work_table
from viewlytics.sinks import tables
from viewlytics.sources.logs import read_log_files, to_bronze
from viewlytics.streaming import history
from viewlytics.streaming import jobs as sj


def _line(i, contract, app, duration, doc_id=None):
    return json.dumps({"_index": "logs", "_type": "view", "_id": doc_id if doc_id is not None else f"id{i}", "_score": 0,
                       "_source": {"Contract": contract, "Mac": "M1", "TotalDuration": duration, "AppName": app}})


# (relative path, arrival time in hours, lines); the late file for day 1 arrives after day 5
ARRIVALS = [
    ("feed/20250601.json", 1, [_line(1, "AA1", "VOD", 10), _line(2, "BB2", "SPORT", 5), _line(2, "BB2", "SPORT", 5)]),
    ("feed/20250602.json", 2, [_line(3, "AA1", "VOD", 7), _line(4, "A", "VOD", 99), _line(5, "CC3", "APP", 3)]),
    ("feed/20250603.json", 3, [_line(6, "CC3", "RELAX", 8), _line(7, "AA1", "CHANNEL", -1)]),
    ("feed/notes.json", 4, [_line(8, "AA1", "VOD", 1)]),
    ("feed/20250605.json", 5, [_line(9, "DD4", "CHILD", 4), _line(10, "AA1", "KPLUS", 2, doc_id=None)]),
    ("feed/late/20250601.json", 6, [_line(2, "BB2", "SPORT", 5), _line(11, "EE5", "VOD", 6)]),
]


def _land(root, upto):
    for rel, hours, lines in ARRIVALS[:upto]:
        path = os.path.join(root, rel)
        if os.path.exists(path):
            continue
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        stamp = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc).timestamp() + hours * 3600
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def run(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    return sj.StreamRun(landing=str(landing), output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"), table=work_table(spark, "stream"), max_files_per_trigger=1)


def _batch_bronze(spark, landing):
    return to_bronze(read_log_files(spark, landing))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_incremental_bronze_survives_restart(spark, run):
    _land(run.landing, 3)
    sj.incremental_bronze(spark, run)
    _land(run.landing, 6)
    sj.incremental_bronze(spark, run)
    sj.incremental_bronze(spark, run)  # nothing new: nothing appended
    got = spark.read.parquet(f"{run.output}/bronze")
    want = _batch_bronze(spark, run.landing)
    assert _rows(got.select(*want.columns)) == _rows(want)
    assert [r["file_path"] for r in spark.read.parquet(f"{run.output}/undated").collect()] == ["feed/notes.json"]


def test_daily_totals_survive_restart(spark, run):
    _land(run.landing, 2)
    sj.daily_totals(spark, run, DEFAULT_APP_CATEGORIES)
    _land(run.landing, 6)
    sj.daily_totals(spark, run, DEFAULT_APP_CATEGORIES)
    want = activity.daily_category_watch(_batch_bronze(spark, run.landing), DEFAULT_APP_CATEGORIES)
    assert _rows(sj.read_totals(spark, run.table)) == _rows(want.select("Date", "category", "watch", "row_count", "contracts"))


def test_watermark_drops_late_file_and_reports_it(spark, run):
    _land(run.landing, 4)
    sj.totals_with_watermark(spark, run, DEFAULT_APP_CATEGORIES, watermark_days=2)
    _land(run.landing, 6)
    sj.totals_with_watermark(spark, run, DEFAULT_APP_CATEGORIES, watermark_days=2)
    kept = to_bronze(read_log_files(spark, run.landing).filter(F.col("file_path") != "feed/late/20250601.json"))
    want = activity.daily_category_watch(kept, DEFAULT_APP_CATEGORIES)
    got = sj.read_totals(spark, run.table)
    assert _rows(got) == _rows(want.select("Date", "category", "watch", "row_count", "contracts"))
    dropped = [(r["file_path"], r["Date"]) for r in tables.read_table(spark, f"{run.table}_dropped").collect()]
    assert dropped == [("feed/late/20250601.json", dt.date(2025, 6, 1))]
    # days behind the watermark no longer hold state
    live = {r.Date.day for r in tables.read_table(spark, f"{run.table}_contract_days").collect()}
    assert live == {3, 5}


def test_contract_totals_upsert(spark, run):
    _land(run.landing, 3)
    sj.contract_totals(spark, run, DEFAULT_APP_CATEGORIES, buckets=4)
    _land(run.landing, 6)
    sj.contract_totals(spark, run, DEFAULT_APP_CATEGORIES, buckets=4)
    got = {r["Contract"]: (r["MovieDuration"], r["SportDuration"], r["SumDuration"]) for r in sj.read_contract_totals(spark, run.table).collect()}
    assert got == {"AA1": (17, 0, 19), "BB2": (0, 15, 15), "CC3": (0, 0, 8), "DD4": (0, 0, 4), "EE5": (6, 0, 6)}


def test_dedup_and_active_contracts(spark, run):
    _land(run.landing, 6)
    sj.dedup_by_id(spark, run)
    ids = [r["Id"] for r in spark.read.parquet(f"{run.output}/bronze").collect()]
    assert sorted(ids) == sorted({f"id{i}" for i in [1, 2, 3, 4, 5, 6, 7, 9, 10, 11]})
    sj.active_contracts(spark, run)
    got = dict((r["Date"], r["active"]) for r in tables.read_table(spark, f"{run.table}_active").collect())
    assert got == {dt.date(2025, 6, 1): 3, dt.date(2025, 6, 2): 2, dt.date(2025, 6, 3): 2, dt.date(2025, 6, 5): 2}


def test_quarantine_stream_each_line_once(spark, tmp_path):
    import pandas as pd

    landing = tmp_path / "lines"
    landing.mkdir()
    files = {
        "raw/h1/20250601.json": [_line(1, "AA1", "VOD", 3), "", '{"_id": "x"', '[1]'],  # blank, truncated and non-object lines, made up
        "raw/h1/20250602.json": [_line(2, "BB2", "VOD", 4), '{"_id": "y", "_score": 1.5}'],
        "raw/h1/dump.json": [_line(3, "CC3", "VOD", 5)],
    }
    run = sj.StreamRun(landing=str(landing), output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"), max_files_per_trigger=1)
    for i, (path, lines) in enumerate(files.items()):
        frame = pd.DataFrame({"file_path": path, "line_no": range(1, len(lines) + 1), "line": lines})
        frame.to_parquet(landing / f"{i:03d}.parquet", index=False)
        sj.quarantine_stream(spark, run)
    good = sorted((r["file_path"], r["line_no"]) for r in spark.read.parquet(f"{run.output}/bronze").collect())
    bad = sorted((r["file_path"], r["line_no"], r["reason"]) for r in spark.read.parquet(f"{run.output}/quarantine").collect())
    assert good == [("raw/h1/20250601.json", 1), ("raw/h1/20250602.json", 1)]
    assert bad == [
        ("raw/h1/20250601.json", 2, "blank"),
        ("raw/h1/20250601.json", 3, "broken_json"),
        ("raw/h1/20250601.json", 4, "not_object"),
        ("raw/h1/20250602.json", 2, "wrong_type:Score"),
        ("raw/h1/dump.json", 1, "undated_file"),
    ]


def test_replayed_watermark_batch_is_not_counted_twice(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(str(landing), 6)
    raw = read_log_files(spark, str(landing))
    out = work_table(spark, "watermark")
    order = [rel for rel, _, _ in ARRIVALS]
    for i, rel in enumerate(order):
        batch = raw.filter(F.col("file_path") == rel)
        sj.apply_watermark_batch(batch, i, out, DEFAULT_APP_CATEGORIES)
        sj.apply_watermark_batch(batch, i, out, DEFAULT_APP_CATEGORIES)  # replay after a failure
    kept = to_bronze(raw.filter(F.col("file_path") != "feed/late/20250601.json"))
    want = activity.daily_category_watch(kept, DEFAULT_APP_CATEGORIES)
    got = sj.read_totals(spark, out)
    assert _rows(got) == _rows(want.select("Date", "category", "watch", "row_count", "contracts"))
    assert [r["file_path"] for r in tables.read_table(spark, f"{out}_dropped").collect()] == ["feed/late/20250601.json"]


def test_a_day_accepted_and_overtaken_in_one_trigger_is_released(spark, run):
    _land(run.landing, 5)
    raw = read_log_files(spark, run.landing)
    for _ in range(2):  # the second time after a stop
        sj.apply_watermark_batch(raw, 0, run.table, DEFAULT_APP_CATEGORIES)
        assert {r.Date.day for r in tables.read_table(spark, f"{run.table}_contract_days").collect()} == {3, 5}
        want = activity.daily_category_watch(to_bronze(raw), DEFAULT_APP_CATEGORIES)
        assert _rows(sj.read_totals(spark, run.table)) == _rows(want.select("Date", "category", "watch", "row_count", "contracts"))


def test_the_first_file_with_an_id_decides(spark, run):
    for hours, (rel, app) in enumerate([("20250603.json", "VOD"), ("20250601.json", "SPORT"), ("20250602.json", "CHILD")]):
        path = os.path.join(run.landing, rel)
        with open(path, "w") as f:
            f.write("\n".join([_line(1, "AA1", app, 1), _line(hours + 10, "AA1", app, 1)]))
        os.utime(path, (1_751_400_000 + hours, 1_751_400_000 + hours))
    run.max_files_per_trigger = None
    sj.dedup_by_id(spark, run)
    got = {r.Id: r.AppName for r in spark.read.parquet(f"{run.output}/bronze").collect()}
    assert got == {"id1": "VOD", "id10": "VOD", "id11": "SPORT", "id12": "CHILD"}


def test_streamed_history_equals_daily_batches_also_after_stops(spark, run):
    rng = random.Random(3)
    names = {"key": "k", "attrs": ["v", "w"], "validity": ("live", "since", "until")}
    at = lambda day, hour=0: dt.datetime(2025, 6, day, hour)
    versions = [(f"k{n}", rng.choice("ab"), None, n % 5 > 0, at(1 + n % 4), None if n % 5 else at(6)) for n in range(20)]
    start = spark.createDataFrame(versions, "k string, v string, w int, live boolean, since timestamp_ntz, until timestamp_ntz")
    updates = [(rng.choice([None, *(f"k{n}" for n in range(30))]), rng.choice("ab"), rng.choice([None, 1]), at(rng.randint(2, 12), rng.randint(0, 2))) for _ in range(300)]
    updates += updates[:50]
    landed = spark.createDataFrame(updates, "k string, v string, w int, since timestamp_ntz")
    run.max_files_per_trigger = 3
    for last in (5, 5, 12):
        for day in range(2, last + 1):
            path = os.path.join(run.landing, f"{day:02}.parquet")
            if not os.path.exists(path):
                pq.write_table(landed.where(F.dayofmonth("since") == day).toArrow(), path)
                os.utime(path, (1_751_400_000 + day, 1_751_400_000 + day))
        history.contract_history(spark, run, start, **names)
        now, aside = history.read_history(run, start, **names)
        arrived = landed.where(F.dayofmonth("since") <= last)
        want = scd2.standard_names(start, names["validity"])
        reasons = []
        for day in range(2, last + 1):
            batch = scd2.standard_names(arrived, names["validity"]).where(F.dayofmonth("effective_time") == day)
            want, _, rejected = scd2.upsert(cut_lineage(want), cut_lineage(batch), "k", ["v", "w"])
            reasons += _rows(rejected)
        assert _rows(now) == _rows(scd2.own_names(want, names["validity"]))
        assert sorted(set(map(str, _rows(aside)))) == sorted(set(map(str, reasons)))


def test_seen_ids_are_kept_on_disk(spark, run):
    _land(run.landing, 2)
    sj.dedup_by_id(spark, run)
    state = [name for _, _, names in os.walk(f"{run.checkpoint}/dedup/state") for name in names]
    assert any(name.endswith((".changelog", ".zip")) for name in state)
    assert not any(name.endswith(".delta") for name in state)
