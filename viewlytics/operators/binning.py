"""Quantile breaks and scores ("qcut") over a whole column.

A value scores ``1 + (x > q1) + (x > q2) + ...``: bins are right-closed, ties
share a score, and equal breaks leave the middle score empty.

Exact breaks follow the linear-interpolation rule: with the ``n`` values
sorted as ``x0 .. x(n-1)``, the quantile at ``p`` sits at position
``h = p(n-1)`` and interpolates between ``x[floor(h)]`` and the next value.
They are found by narrowing a range of values around each wanted position:
every round counts the values of the range in a fixed number of bins and goes
on with the bin that holds the position, until that bin has a single value or
the position and the next fall into different bins.  A round returns at most
``BINS`` rows per break, however long the column is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERTILES = (Fraction(1, 3), Fraction(2, 3))
BINS = 1024


def score(value: Column, breaks: Sequence[float | None]) -> Column:
    """1 plus the number of breaks the value exceeds; null stays null."""
    out = F.lit(1)
    for b in breaks:
        if b is not None:
            out = out + (value > F.lit(float(b))).cast("int")
    return F.when(value.isNotNull(), out)


def _position(p: Fraction, n: int) -> tuple[int, Fraction]:
    h = p * (n - 1)
    lo = math.floor(h)
    return lo, h - lo


def exact_breaks(
    df: DataFrame, columns: Sequence[str], probs: Sequence[Fraction] = TERTILES
) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of several numeric columns, without sorting them.

    Returns, per column, one break per probability (None when the column has
    no values).  Null values are ignored.  ``df`` is read once for the range
    and once a round, about twice for values up to a million.
    """
    return exact_breaks_by(df, None, columns, probs).get(None, {c: [None] * len(probs) for c in columns})


def exact_breaks_by(
    df: DataFrame, group: str | None, columns: Sequence[str], probs: Sequence[Fraction] = TERTILES
) -> dict:
    """:func:`exact_breaks` for every value of ``group`` at once (None: one group).

    Returns ``{group value: {column: [break per probability]}}``.  The number
    of groups must be small (such as report days): their brackets travel to
    the tasks as a literal map.
    """
    spark, cols = df.sparkSession, list(columns)
    key = F.col(group) if group else F.lit(None).cast("string")
    values = df.select(
        key.alias("g"), F.explode(F.array(*(F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("x")) for i, c in enumerate(cols)))).alias("v")
    ).select("g", "v.*")
    ranges = values.groupBy("g", "c").agg(F.count("x"), F.min("x"), F.max("x")).collect()
    result = {g: {c: [None] * len(probs) for c in cols} for g, *_ in ranges}
    # (group, column, probability) -> range, values below it, position of the lower neighbour, weight of the upper one
    open_ranges = {(g, c, j): (lo, hi, 0, *_position(Fraction(p), n)) for g, c, n, lo, hi in ranges if n for j, p in enumerate(probs)}
    schema = T.StructType([values.schema["g"], *T.StructType.fromDDL("c int, j int, lo double, hi double").fields])
    while open_ranges:
        wanted = spark.createDataFrame([(*k, lo, hi) for k, (lo, hi, *_) in open_ranges.items()], schema)
        place = F.when(F.col("hi") > F.col("lo"), F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * (BINS - 1))).otherwise(0)
        met = values.alias("v").join(
            F.broadcast(wanted.alias("w")), F.expr("v.g <=> w.g and v.c = w.c and v.x between w.lo and w.hi")
        )
        counted = met.groupBy("w.g", "w.c", "j", place.alias("bin")).agg(F.count("x"), F.min("x"), F.max("x")).collect()
        bins: dict = {}
        for g, c, j, _, n, lo, hi in counted:
            bins.setdefault((g, c, j), []).append((lo, hi, n))
        narrowed = {}
        for k, found in bins.items():
            _, _, below, rank, weight = open_ranges[k]
            found.sort()
            at = 0
            while below + found[at][2] <= rank:
                below += found[at][2]
                at += 1
            lo, hi, n = found[at]
            last = rank == below + n - 1
            if lo < hi and not last:
                narrowed[k] = (lo, hi, below, rank, weight)
                continue
            low = hi if last else lo
            upper = found[at + 1][0] if last and weight else low
            result[k[0]][cols[k[1]]][k[2]] = float(Fraction(low) + weight * (Fraction(upper) - Fraction(low)))
        open_ranges = narrowed
    return result


def approx_breaks(
    df: DataFrame, columns: Sequence[str], probs: Sequence[Fraction] = TERTILES, accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Breaks from Spark's percentile sketch: rank error at most ``1/accuracy`` of the rows."""
    pcts = [float(p) for p in probs]
    row = df.agg(*[F.percentile_approx(c, pcts, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        vals = row[f"q{i}"]
        out[c] = [None] * len(pcts) if vals is None else [float(v) for v in vals]
    return out


def bin_counts(df: DataFrame, breaks: dict[str, list[float | None]], names: dict[str, str] | None = None) -> DataFrame:
    """One row per metric: its breaks and how many values fall in each score."""
    names = names or {c: c for c in breaks}
    spark = df.sparkSession
    counts = df.agg(
        *[
            F.count_if(score(F.col(c), b) == F.lit(s)).alias(f"{c}__{s}")
            for c, b in breaks.items()
            for s in (1, 2, 3)
        ]
    ).first()
    rows = [
        (names[c], b[0], b[1], counts[f"{c}__1"], counts[f"{c}__2"], counts[f"{c}__3"])
        for c, b in breaks.items()
    ]
    return spark.createDataFrame(rows, "metric string, q1 double, q2 double, n1 bigint, n2 bigint, n3 bigint")
