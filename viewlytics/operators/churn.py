"""Risk that a contract stops watching, learned from its own past with Spark MLlib."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import valid_contract

FEATURES = ["silence", "density", "missed", "recent"]


def active_days(bronze: DataFrame) -> DataFrame:
    """The days on which each valid contract has a row."""
    return bronze.filter(valid_contract()).select("Contract", "Date").distinct()


def habits(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """How each contract watched up to ``cutoff``.

    ``silence`` is the logarithm of the days since the last active one,
    ``density`` the share of active days until then, ``missed`` the active
    days that the silence would have held at that rate, and ``recent`` the
    active share of the last week.
    """
    at, date = F.lit(cutoff), F.col("Date")
    known = days.filter(date <= at).groupBy("Contract").agg(
        F.datediff(at, F.max(date)).alias("gap"), F.datediff(F.max(date), F.min(date)).alias("span"), F.count(F.lit(1)).alias("active"),
        (F.count_if(date > F.date_sub(at, 7)) / 7).alias("recent"),
    )
    density = (F.col("active") + 1) / (F.col("span") + 3)
    return known.select("Contract", F.log1p("gap").alias("silence"), density.alias("density"), (F.col("gap") * density).alias("missed"), "recent")


def stopped(days: DataFrame, contracts: DataFrame, after: dt.date, until: dt.date) -> DataFrame:
    """``contracts`` with ``stopped``: no active day after ``after`` up to ``until``."""
    later = days.filter((F.col("Date") > F.lit(after)) & (F.col("Date") <= F.lit(until))).select("Contract", F.lit(False).alias("stopped")).distinct()
    return contracts.join(later, "Contract", "left").withColumn("stopped", F.coalesce("stopped", F.lit(True)))


def train_churn_model(days: DataFrame, cutoff: dt.date, horizon: int) -> PipelineModel:
    """Logistic regression on what contracts did in the last ``horizon`` days before ``cutoff``, given their habits before."""
    then = cutoff - dt.timedelta(days=horizon)
    examples = stopped(days, habits(days, then), then, cutoff).withColumn("label", F.col("stopped").cast("double"))
    learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(examples)


def churn_risk(model: PipelineModel, known: DataFrame) -> DataFrame:
    """Rows (Contract, risk) for contracts with their habits."""
    return model.transform(known).select("Contract", vector_to_array("probability")[1].alias("risk"))
