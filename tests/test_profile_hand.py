"""Gold, RFM and validation on a small hand-checkable log with odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewlytics.functions.json_total import json_map_total, two_decimals
from viewlytics.operators import rfm, validation
from viewlytics.schemas import BRONZE_SCHEMA

D = dt.date
ROWS = [
    (D(2022, 4, 1), "AA1", "CHANNEL", 100),
    (D(2022, 4, 2), "AA1", "KPLUS", 50),  # two apps in one category
    (D(2022, 4, 3), "AA1", "VOD", 150),  # TV and Movie tie
    (D(2022, 4, 1), "BB2", "SPORT", 40),
    (D(2022, 4, 2), "BB2", "CHILD", 0),  # counts for RFM only
    (D(2022, 4, 1), "CC3", "RELAX", 500),
    (D(2022, 4, 1), "CC3", "APP", 100),  # unknown app, repeated day
    (D(2022, 4, 3), "DD4", "APP", 70),  # in RFM, absent from gold
    (D(2022, 4, 2), "EE5", "FIMS", 30),
    (D(2022, 4, 3), "EE5", "BHD", -10),  # negative: counts for RFM only
    (D(2022, 4, 3), "0", "CHANNEL", 999),  # one-character contract
    (D(2022, 4, 3), None, "VOD", 5),  # null contract
]


@pytest.fixture()
def bronze(spark):
    rows = [(d, "logs", "view", str(i), 0, c, "M", dur, app) for i, (d, c, app, dur) in enumerate(ROWS)]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_rfm_scores_and_segments(spark, bronze):
    metrics = rfm.rfm_metrics(bronze, D(2022, 5, 1))
    breaks = rfm.rfm_breaks(metrics)
    assert [round(x, 2) for x in breaks["Recency"]] == [28.0, 28.67]
    assert [round(x, 2) for x in breaks["ActiveDays"]] == [1.33, 2.0]
    assert [round(x, 2) for x in breaks["Monetary"]] == [50.0, 223.33]
    got = {r["Contract"]: (r["RFM"], r["TypeOfCustomers"]) for r in rfm.rfm_table(metrics, breaks).collect()}
    assert got == {
        "AA1": (133, "potential loyalist"),
        "BB2": (321, "champions"),
        "CC3": (313, "champions"),
        "DD4": (112, "lost customers"),
        "EE5": (121, "lost customers"),
    }
    freq = {r["Contract"]: r["Frequency"] for r in metrics.collect()}
    assert freq == {"AA1": 10.0, "BB2": 6.67, "CC3": 3.33, "DD4": 3.33, "EE5": 6.67}


def test_json_map_total(spark):
    cases = [
        ('{"a": 1, "b": 2.5}', 3.5, "3.50"),
        ("{}", 0.0, "0.00"),
        (None, None, None),
        ("[1, 2]", None, None),
        ('{"a": "x"}', None, None),
        ('{"a": {"b": 1}}', None, None),
        ("not json", None, None),
        ('{"a": 1.005}', 1.005, "1.01"),
        ('{"x": 1234567.891}', 1234567.891, "1234567.89"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "props string")
    total = json_map_total(F.col("props"))
    got = [(r["t"], r["s"]) for r in df.select(total.alias("t"), two_decimals(total).alias("s")).collect()]
    assert got == [(c[1], c[2]) for c in cases]
