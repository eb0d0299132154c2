"""Approximate queries stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from viewlytics.operators import activity, rfm, sketches
from viewlytics.plans import profile
from viewlytics.plans.feed import Feed


def test_heavy_contracts_bounds(spark, sf01):
    bronze = Feed(spark, sf01).bronze()
    total = bronze.count()
    exact = {
        r["Contract"]: r["n"] / total
        for r in bronze.filter(F.length("Contract") > 1).groupBy("Contract").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r["Contract"]: r["share"] for r in sketches.heavy_contracts(bronze).collect()}
    assert all(c in got for c, s in exact.items() if s >= 0.01)
    assert all(exact[c] >= 0.005 for c in got)
    assert all(abs(got[c] - exact[c]) <= 0.001 for c in got)


def test_heavy_contracts_small_capacity_still_bounded(spark, sf01):
    bronze = Feed(spark, sf01).bronze().repartition(4)
    total = bronze.count()
    exact = dict(bronze.filter(F.length("Contract") > 1).groupBy("Contract").count().collect())
    got = {r["Contract"]: r["share"] for r in sketches.heavy_contracts(bronze, capacity=200).collect()}
    for c, share in got.items():
        assert exact[c] / total - share <= 1 / 201 + 1e-12


def test_approx_distinct_within_five_percent(spark, sf01):
    bronze = Feed(spark, sf01).bronze()
    exact = dict(activity.daily_active_contracts(bronze).collect())
    for day, est in activity.approx_daily_active_contracts(bronze).collect():
        assert abs(est - exact[day]) <= 0.05 * exact[day]


def test_watch_quantiles_rank_bounds(spark, sf01):
    feed = Feed(spark, sf01)
    got = sketches.watch_quantiles(feed.bronze(), feed.app_categories()).collect()
    from viewlytics.operators.viewing import counted_viewing

    rows = counted_viewing(feed.bronze(), feed.app_categories()).select("category", "TotalDuration").collect()
    for r in got:
        xs = sorted(x["TotalDuration"] for x in rows if x["category"] == r["category"])
        n = len(xs)
        assert r["row_count"] == n
        for p, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = xs[min(max(math.ceil((p - 0.01) * n), 1), n) - 1]
            hi = xs[min(max(math.ceil((p + 0.01) * n), 1), n) - 1]
            assert lo <= est <= hi


def test_approx_rfm_scores_differ_only_near_breaks(spark, sf01):
    m = profile.metrics(spark, sf01).persist()
    exact_b, approx_b = rfm.rfm_breaks(m), rfm.rfm_breaks(m, exact=False)
    exact = {r["Contract"]: r for r in rfm.with_scores(m, exact_b).collect()}
    approx = {r["Contract"]: r for r in rfm.with_scores(m, approx_b).collect()}
    for c, e in exact.items():
        a = approx[c]
        for metric, s in rfm.SCORED_METRICS.items():
            if a[s] != e[s]:
                x = e[metric]
                near = any(min(q1, q2) <= x <= max(q1, q2) for q1, q2 in zip(exact_b[metric], approx_b[metric]))
                assert near and abs(a[s] - e[s]) == 1
