"""Jobs on how customers watch, against statements, brute force and hand-worked cases."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from viewlytics.operators import moves, shifts, summaries, tenure
from viewlytics.plans import customers, oracle
from viewlytics.session import settings, work_table
from viewlytics.sinks import tables

STATED = ["contract_data_request", "contract_retention", "peak_concurrent_playbacks", "viewing_sessions", "watch_cube"]


@pytest.mark.parametrize("name", STATED)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_their_statements(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(customers, name)(spark, root), root, oracle.statement(name))


def test_quantiles_of_periods_stay_within_one_percent_of_the_ranks(spark, sf01):
    _, values = duckdb_rows(sf01, oracle.statement("counted_month").replace("SELECT b.*, c.category", 'SELECT b."Date", c.category, b.TotalDuration', 1))
    rows = customers.period_watch_quantiles(spark, sf01).collect()
    assert len(rows) == 25
    for r in rows:
        mine = sorted(v for day, category, v in values if category == r.category and r.first_date <= day <= r.last_date)
        assert r.row_count == len(mine)
        for p, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = (min(len(mine), max(1, math.ceil((p + e) * len(mine)))) for e in (-0.01, 0.01))
            assert mine[low - 1] <= found <= mine[high - 1]


def test_sketches_of_many_values_and_late_days(spark):
    day = lambda k: dt.date(2025, 6, k)
    name, seen = work_table(spark, "quantiles"), work_table(spark, "contracts")
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(day(1))).otherwise(F.lit(day(2))).alias("Date"), F.lit("TV").alias("category"),
        F.col("id").alias("TotalDuration"), F.format_string("C%d", F.col("id") % 150_000).alias("Contract"),
    )
    summaries.store_watch_summaries(rows, name)
    summaries.store_contract_summaries(rows, seen)
    [both] = summaries.watch_quantiles(tables.read_table(spark, name), [(day(1), day(2))]).collect()
    assert abs(both.p50 - 150_000) <= 3000 and abs(both.p99 - 297_000) <= 3000
    [pair] = summaries.retention(tables.read_table(spark, seen), {"day": [(day(1), day(1)), (day(2), day(2))]}).collect()
    assert abs(pair.active - 50_000) <= 0.03 * 150_000 and pair.retained <= 0.03 * 150_000
    kept = {f for f in tables.files(spark, name) if "2025-06-01" in f}
    summaries.store_watch_summaries(rows.where(F.col("Date") == day(2)).limit(10), name)
    assert kept <= set(tables.files(spark, name))
    assert sorted(r.row_count for r in tables.read_table(spark, name).collect()) == [10, 100_000]


def test_move_patterns_by_trying_all(spark):
    rng = random.Random(5)
    day = lambda k: dt.date(2025, 6, k)
    rows = [(f"C{c:02}", day(d), rng.choice("ABC"), rng.choice([5, 5, 9])) for c in range(60) for d in range(1, 7) for _ in range(rng.randint(0, 3))]
    rows += [("Z1", day(1), "D", 1), ("Z1", day(3), "A", 1), ("Z1", day(4), "A", 2)]
    paths = {}
    for contract in {r[0] for r in rows}:
        top = []
        for d in sorted({r[1] for r in rows if r[0] == contract}):
            watch = {app: sum(r[3] for r in rows if r[:3] == (contract, d, app)) for _, _, app, _ in [r for r in rows if r[:2] == (contract, d)]}
            top.append(max(watch, key=lambda app: (watch[app], app)))
        paths[contract] = [a for a, _ in itertools.groupby(top)]

    def holds(path, pattern):
        rest = iter(path)
        return all(app in rest for app in pattern)

    want = {}
    for n in (2, 3, 4):
        for pattern in itertools.product("ABCD", repeat=n):
            found = sum(holds(path, pattern) for path in paths.values())
            if found * 20 >= len(paths):
                want[" > ".join(pattern)] = (found, found / len(paths))
    made = moves.app_paths(spark.createDataFrame(rows, "Contract string, Date date, AppName string, TotalDuration long"))
    assert {r.Contract: r.apps for r in made.collect()} == paths
    assert {r.apps: (r.contracts, pytest.approx(r.share)) for r in moves.move_patterns(made).collect()} == want
    assert moves.move_patterns(made.limit(0)).count() == 0


def test_survival_curve_by_hand(spark):
    at = lambda month, day=1, hour=0: dt.datetime(2025, month, day, hour)
    history = [
        ("a", "X", at(1), at(1, 11)), ("a", "X", at(1, 11), at(1, 21)),  # one stay of 20 days
        ("b", "X", at(1), at(1, 11, 23)),  # 10 whole days
        ("c", "X", at(6, 11), None), ("d", "X", at(6, 26), at(8)),  # still running: 20 and 5 days
        ("e", "X", at(1), at(1, 11)), ("e", "X", at(1, 12), at(1, 22)),  # a gap: two stays of 10 days
        ("f", "X", at(1), at(1, 11)), ("f", "Y", at(1, 11), at(1, 21)),  # another plan ends the stay
        ("g", "X", at(1), at(1)), ("g", "X", at(7), None),  # no length; after the end of observation
        ("h", None, at(1), at(1, 2)), ("h", None, at(1, 2), at(1, 3)),
    ]
    rows = spark.createDataFrame(history, "Contract string, Plan string, effective_time timestamp_ntz, end_time timestamp_ntz")
    got = {(r.Plan, r.days): (r.at_risk, r.ended, round(r.surviving, 9)) for r in tenure.survival_curve(tenure.plan_stays(rows, at(7))).collect()}
    # plan X has stays of 20, 10, 10, 10 and 10 days that ended, and of 20 and 5 that run
    assert got == {("X", 10): (6, 4, round(1 / 3, 9)), ("X", 20): (2, 1, round(1 / 6, 9)), ("Y", 10): (1, 1, 0.0), (None, 2): (1, 1, 0.0)}


def test_planted_shifts_are_found_and_steady_series_left_alone():
    rng = random.Random(2)
    noise = lambda level, n: [level + rng.gauss(0, 5) for _ in range(n)]
    assert shifts.stretches(noise(100, 12) + noise(300, 10) + noise(50, 8)) == [0, 12, 22]
    assert shifts.stretches([7.1] * 30) == shifts.stretches([0] * 30) == shifts.stretches([3]) == [0] and shifts.stretches([]) == []


@pytest.mark.parametrize("seed", range(5))
def test_stretches_cost_least_of_all_divisions(seed):
    rng = random.Random(seed)
    x = [rng.randint(0, 9) + 12 * (k > rng.randint(2, 8)) for k in range(9)]
    penalty = 3 * math.log(9) * sum((a - b) ** 2 for a, b in zip(x, x[1:])) / 8 / 2

    def cost(starts):
        parts = [x[a:b] for a, b in zip(starts, [*starts[1:], 9])]
        return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + penalty for p in parts)

    every = [[0, *cut] for n in range(9) for cut in itertools.combinations(range(1, 9), n)]
    assert cost(shifts.stretches(x)) == pytest.approx(min(map(cost, every)))


def test_files_without_the_contract_are_not_read(spark):
    # each day's codes span the same range, so only the Bloom filters tell the days apart
    bronze = spark.range(40_000).select(
        F.expr("date'2025-06-01' + int(id % 4)").alias("Date"), F.format_string("C%05d", F.col("id")).alias("Contract"), F.lit("x").alias("Id")
    )
    name = work_table(spark, "searchable")
    customers.store_searchable(bronze.repartition(4, "Date"), name)
    found = customers.rows_of(tables.read_table(spark, name), ["C20001", "C20005", None, "C1", "C99999"])
    plan = found._jdf.queryExecution().executedPlan()
    assert {r.Contract for r in found.collect()} == {"C20001", "C20005"}
    while plan.children().nonEmpty():
        plan = plan.children().head()
    found._jdf.queryExecution().executedPlan().executeCollect()
    assert 0 < plan.metrics().apply("numOutputRows").value() <= 20_000
    assert customers.rows_of(tables.read_table(spark, name), [None]).count() == 0


def test_long_lists_are_looked_up_like_short_ones(spark, monkeypatch):
    monkeypatch.setattr(customers, "LOOKUPS", 20)
    bronze = spark.range(40_000).select(
        F.expr("date'2025-06-01' + int(id % 4)").alias("Date"), F.format_string("C%05d", F.col("id")).alias("Contract"), F.lit("x").alias("Id")
    )
    name = work_table(spark, "searchable")
    customers.store_searchable(bronze.repartition(4, "Date"), name)
    asked = [f"C{n:05d}" for n in range(1, 40_000, 800)]  # 50 contracts of one day
    with settings(spark, {customers.LOOKUP_LIMIT: customers.LOOKUPS}):
        found = customers.rows_of(tables.read_table(spark, name), [*asked, None, "C1"])
        plan = found._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        while plan.children().nonEmpty():
            plan = plan.children().head()
        assert 0 < plan.metrics().apply("numOutputRows").value() <= 20_000
    limit = spark.conf.get(customers.LOOKUP_LIMIT)
    assert sorted(r.Contract for r in customers.store_rows_of(tables.read_table(spark, name), asked * 2).collect()) == asked
    assert spark.conf.get(customers.LOOKUP_LIMIT) == limit
    condition = found._jdf.queryExecution().optimizedPlan().toString()
    assert " = C" not in condition  # no comparison of each row with each contract
