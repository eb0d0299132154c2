"""Days on which a daily series moved to a new level."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stretches(values: Sequence[float]) -> list[int]:
    """First positions of the stretches of about constant level that a series falls into.

    Least squares around each stretch's mean, plus a penalty for each stretch
    that grows with the noise between neighbouring days; of equal costs, the
    fewest stretches.
    """
    x = np.asarray(values, float)
    n = len(x)
    noise = float((np.diff(x) ** 2).mean() / 2) if n > 1 else 0.0
    penalty = 3 * math.log(n) * noise if n else 0.0
    slack = 1e-12 * float((x**2).sum())
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)]  # cost, stretches, start of the last one
    for end in range(1, n + 1):
        chosen = None
        for start in range(end):
            part = x[start:end]
            cost, count = best[start][0] + float(((part - part.mean()) ** 2).sum()) + penalty, best[start][1] + 1
            if chosen is None or cost < chosen[0] - slack or (cost <= chosen[0] + slack and count < chosen[1]):
                chosen = (cost, count, start)
        best.append(chosen)
    starts, end = [], n
    while end:
        end = best[end][2]
        starts.append(end)
    return starts[::-1]


def level_shifts(daily: DataFrame, categories: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Shifts of each category's daily ``watch`` (Date, category, watch); days without a row count as 0.

    A series has one value a day, so it fits one task however large the log is.
    """
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("Date")
    series = categories.select("category").distinct().select("category", days).join(daily, ["category", "Date"], "left")

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Date")
        watch = rows["watch"].fillna(0).to_numpy(float)
        starts = stretches(watch)
        means = [part.mean() for part in np.split(watch, starts[1:])]
        return pd.DataFrame({
            "category": rows["category"].iat[0], "shift_date": rows["Date"].to_numpy()[starts[1:]], "mean_before": means[:-1], "mean_after": means[1:]
        })

    return series.groupBy("category").applyInPandas(find, "category string, shift_date date, mean_before double, mean_after double")
