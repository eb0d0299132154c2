"""Plan changes, backdated dimension updates, gold from both feeds, row accounting and churn risk."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from viewlytics.operators import enrich, scd2
from viewlytics.plans import dimension, jobs, profile
from viewlytics.plans.feed import Feed
from viewlytics.session import work_location, work_table
from viewlytics.sinks import tables

HISTORY = "k string, a string, now boolean, since timestamp_ntz, until timestamp_ntz"
UPDATES = "k string, a string, at timestamp_ntz"
NAMES = {"key": "k", "attrs": ["a"], "validity": ("now", "since", "until"), "moment": "at"}


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def replayed(history, updates):
    """Versions found by asking, for each key and event time, what holds from then on."""
    out, given = [], {}
    for k, a, at in set(updates):
        given.setdefault((k, at), set()).add(a)
    for k in {r[0] for r in history} | {u[0] for u in updates if u[0]}:
        events = {}
        for _, a, _, since, until in (r for r in history if r[0] == k):
            events[since] = max(events.get(since, (0,)), (2, (a,)), key=lambda e: e[0])
            if until:
                events.setdefault(until, (1, None))
        for (key, at), values in given.items():
            if key == k and len(values) == 1:
                events[at] = (3, tuple(values))
        state = None
        for at in sorted(events):
            new = events[at][1]
            if new != state:
                if state is not None:
                    out[-1] = (*out[-1][:4], at)
                    out[-1] = (*out[-1][:2], False, *out[-1][3:])
                if new is not None:
                    out.append((k, new[0], True, at, None))
                state = new
    return out


def test_backdated_updates_equal_a_replay_and_settle(spark):
    rng = random.Random(5)
    history, updates = [], []
    for k in "ABCDEFGH":
        at = 0
        for _ in range(rng.randint(0, 4)):
            since, at = at + rng.randint(0, 2), at + rng.randint(3, 6)
            history.append((k, rng.choice(["x", "y", None]), False, day(since), day(at)))
        updates += [(k, rng.choice(["x", "y", None]), day(rng.randint(0, 25))) for _ in range(rng.randint(0, 6))]
    updates += [*updates[:3], (None, "x", day(3))]
    new, aside = scd2.backdated(spark.createDataFrame(history, HISTORY), spark.createDataFrame(updates, UPDATES), **NAMES)
    key = lambda r: (r[0], r[3])
    assert sorted(map(tuple, new.collect()), key=key) == sorted(replayed(history, updates), key=key)
    assert "null_key" in {r.reason for r in aside.collect()}
    again, _ = scd2.backdated(new, spark.createDataFrame(updates, UPDATES), **NAMES)
    assert sorted(map(tuple, again.collect()), key=key) == sorted(map(tuple, new.collect()), key=key)


def test_plan_change_compares_days_on_both_sides(spark):
    june = lambda d: dt.date(2025, 6, d)
    at = lambda d: dt.datetime(2025, 6, d, 9)
    history = spark.createDataFrame(
        [("C1", "A", dt.datetime(2025, 1, 1), at(3)), ("C1", "B", at(3), at(6)), ("C1", "B", at(6), None),
         ("C2", "A", dt.datetime(2025, 1, 1), at(1)), ("C2", "B", at(1), None)],
        "Contract string, Plan string, effective_time timestamp_ntz, end_time timestamp_ntz",
    )
    bronze = spark.createDataFrame(
        [(june(1), "C1", "VOD", 10), (june(2), "C1", "VOD", 30), (june(3), "C1", "VOD", 999), (june(4), "C1", "VOD", 70), (june(4), "C1", "?", 5)],
        "Date date, Contract string, AppName string, TotalDuration bigint",
    )
    got = enrich.plan_change_effect(history, bronze, {"VOD": "MovieDuration"}, june(1), june(10)).collect()
    assert [tuple(r) for r in got] == [("A", "B", 1, 20.0, 10.0)]


def test_every_row_is_accounted_for_and_totals_meet_gold(spark, sf0001):
    feed, base = Feed(spark, sf0001), work_table(spark, "accounts")
    files = jobs.run_reconciliation(spark, feed.raw_logs(), feed.app_categories(), profile.gold_table(spark, sf0001), base)
    assert files.filter("undated + bad_contract + unmapped_app + no_duration + counted <> row_count").count() == 0
    assert files.agg(F.sum("row_count")).first()[0] == feed.raw_logs().count()
    [totals] = tables.read_table(spark, f"{base}_totals").collect()
    assert totals.counted > 0 and totals.difference == 0
    assert tables.read_table(spark, f"{base}_undated").count() == files.filter("file_date is null").count() > 0


def test_delivering_files_again_changes_no_profile(spark, sf0001):
    feed, base = Feed(spark, sf0001), work_table(spark, "feeds")
    again = lambda df: df.union(df.withColumn("file_path", F.concat(F.lit("again/"), "file_path")))
    jobs.run_all_feeds(spark, again(feed.raw_logs()), again(feed.log_lines()), feed.app_categories(), base)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(tables.read_table(spark, f"{base}_gold")) == rows(jobs.gold_all_feeds_job(spark, sf0001))


def test_own_categories_keep_contracts_and_segments(spark, sf0001):
    own = {r.Contract: r for r in profile.gold_custom_categories(spark, sf0001).collect()}
    usual = profile.gold_table(spark, sf0001).collect()
    assert all((own[r.Contract].RFM, own[r.Contract].TypeOfCustomers) == (r.RFM, r.TypeOfCustomers) for r in usual)
    assert all(own[r.Contract].SumDuration - own[r.Contract].AppDuration == r.SumDuration for r in usual)
    with pytest.raises(ValueError):
        profile.gold_with_categories(Feed(spark, sf0001).bronze(), ["VOD", "BHD"], ["MovieDuration"])


def test_grid_files_narrow_day_and_contract(spark, sf01):
    stored = jobs.bronze_zorder(spark, sf01)
    assert stored.exceptAll(Feed(spark, sf01).bronze()).count() == 0 and stored.count() == Feed(spark, sf01).bronze().count()
    ranges = stored.groupBy(F.input_file_name()).agg(F.min("Date").alias("d0"), F.max("Date").alias("d1"), F.min("Contract").alias("c0"), F.max("Contract").alias("c1")).collect()
    assert len(ranges) == 16
    assert sum(r.d0 <= dt.date(2025, 6, 12) <= r.d1 for r in ranges) <= 4
    assert sum(r.c0 <= "HNX0000273" <= r.c1 for r in ranges) <= 8


def test_churn_risk_ranks_contracts_and_ignores_later_rows(spark, sf01):
    rows = jobs.churn_risk_scores(spark, sf01).collect()
    gone, here = [r.risk for r in rows if r.stopped], [r.risk for r in rows if not r.stopped]
    better = sum((g > h) + (g == h) / 2 for g in gone for h in here) / (len(gone) * len(here))
    assert better >= 0.85
    assert sum((r.risk - r.stopped) ** 2 for r in rows) / len(rows) <= 0.15
    days = spark.createDataFrame([(f"C{n}", dt.date(2025, 6, 1 + n % 20)) for n in range(60)], "Contract string, Date date")
    later = days.union(spark.createDataFrame([("C7", dt.date(2025, 6, 25))], days.schema))
    score = lambda d: jobs.run_churn_scores(d, dt.date(2025, 6, 21), dt.date(2025, 6, 30), work_location(spark, "churn"))
    before, after = ({r.Contract: r for r in score(d).collect()} for d in (days, later))
    assert all(before[c].risk == pytest.approx(after[c].risk) for c in before)
    assert before["C7"].stopped and not after["C7"].stopped
    recent = spark.createDataFrame([("C1", dt.date(2025, 6, 15)), ("C2", dt.date(2025, 6, 25))], days.schema)
    assert score(recent).collect() == [("C1", 0.5, True)]


def test_backdated_history_has_no_overlaps(spark, sf0001):
    history = dimension.scd2_backdated_updates(spark, sf0001)
    nxt = history.selectExpr("*", "lead(valid_from) over (partition by Contract order by valid_from) as next")
    assert nxt.filter("next < coalesce(valid_to, timestamp_ntz'9999-01-01')").count() == 0
    assert history.filter("active <> (valid_to is null)").count() == 0
