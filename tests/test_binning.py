"""Exact tertile breaks against a brute-force sort, ties and tiny inputs included."""

import random
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewlytics.operators import binning


def brute(values, p):
    xs = sorted(values)
    n = len(xs)
    h = Fraction(p) * (n - 1)
    lo = int(h)
    frac = h - lo
    if frac == 0:
        return float(xs[lo])
    return float(Fraction(xs[lo]) + frac * (Fraction(xs[lo + 1]) - Fraction(xs[lo])))


CASES = {
    "one": [5],
    "two": [1, 9],
    "ties": [1] * 50 + [2] * 3 + [3] * 40,
    "all_equal": [7] * 20,
    "spread": list(range(1000)),
    "random": [random.Random(3).randint(-50, 10**9) for _ in range(5000)],
    "heavy_value": [1] * 3000 + list(range(2, 200)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_breaks_match_sort(spark, name):
    values = CASES[name]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x long")
    got = binning.exact_breaks(df, ["x"])["x"]
    assert got == [brute(values, p) for p in binning.TERTILES]


def test_rounds_return_few_rows_however_long_the_column(spark, monkeypatch):
    sizes = []
    frame = type(spark.range(0))
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: (lambda rows: sizes.append(len(rows)) or rows)(collect(df)))
    monkeypatch.setattr(binning, "BINS", 16)
    for n in (1_000, 1_000_000):
        df = spark.range(n).selectExpr("id * id as x", "id % 3 as day")
        assert binning.exact_breaks(df, ["x"])["x"][0] == _square_break(n)
        binning.exact_breaks_by(df, "day", ["x"])
    assert max(sizes) <= 16 * 2 * 3


def _square_break(n):
    """The lower tertile of the squares of 0 .. n - 1."""
    k, third = divmod(n - 1, 3)
    return float(k * k + Fraction(third, 3) * (2 * k + 1))


def test_empty_column_has_no_breaks(spark):
    df = spark.createDataFrame([(None,)], "x long")
    assert binning.exact_breaks(df, ["x"]) == {"x": [None, None]}


def test_scores_right_closed_and_equal_breaks(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "x long")
    rows = df.select(binning.score(F.col("x"), [2.0, 2.0]).alias("s")).collect()
    assert [r["s"] for r in rows] == [1, 1, 3, 3]


def test_approx_breaks_within_rank_tolerance(spark):
    values = CASES["random"]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = binning.approx_breaks(df, ["x"])["x"]
    xs = sorted(values)
    n = len(xs)
    import math

    for p, q in zip(binning.TERTILES, got):
        p = float(p)
        lo = xs[max(0, math.floor((p - 0.005) * (n - 1)))]
        hi = xs[min(n - 1, math.ceil((p + 0.005) * (n - 1)))]
        assert lo <= q <= hi


def test_grouped_breaks_match_sort(spark):
    rng = random.Random(11)
    data = [(g, rng.randint(0, 40 if g % 2 else 10**6)) for g in range(6) for _ in range(rng.randint(1, 400))]
    df = spark.createDataFrame(data, "g int, x long")
    got = binning.exact_breaks_by(df, "g", ["x"])
    for g in range(6):
        values = [x for gg, x in data if gg == g]
        assert got[g]["x"] == [brute(values, p) for p in binning.TERTILES]



@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-5, max_value=60), min_size=1, max_size=300))
def test_exact_breaks_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = binning.exact_breaks(df, ["x"])["x"]
    assert got == [brute(values, p) for p in binning.TERTILES]
