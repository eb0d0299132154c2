"""Orders in which contracts move from one main app to another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.session import stored


def app_paths(counted: DataFrame) -> DataFrame:
    """Each contract's main apps by day, equal neighbours merged; of equal watch times the greatest name is the main app."""
    sums = counted.groupBy("Contract", "Date", "AppName").agg(F.sum("TotalDuration").alias("watch"))
    main = sums.groupBy("Contract", "Date").agg(F.max(F.struct("watch", "AppName")).alias("top"))
    days = main.groupBy("Contract").agg(F.transform(F.array_sort(F.collect_list(F.struct("Date", "top.AppName"))), lambda d: d["AppName"]).alias("apps"))
    return days.select("Contract", F.filter("apps", lambda app, k: (k == 0) | (app != F.get("apps", k - 1))).alias("apps"))


def move_patterns(paths: DataFrame, least_percent: int = 5, longest: int = 4) -> DataFrame:
    """Patterns of two to ``longest`` apps that occur in this order in at least ``least_percent`` per cent of all paths."""
    paths = stored(paths, "app-paths")
    total = paths.count()
    if not total:
        return paths.sparkSession.createDataFrame([], "apps string, contracts bigint, share double")
    # a support slightly too low, then exact numbers: shares in floating point may round up
    miner = PrefixSpan(minSupport=max(0.0, least_percent / 100 - 1e-9), maxPatternLength=longest, sequenceCol="steps")
    found = miner.findFrequentSequentialPatterns(paths.select(F.transform("apps", lambda a: F.array(a)).alias("steps")))
    common = found.where((F.size("sequence") >= 2) & (F.col("freq") * 100 >= least_percent * total))
    return common.select(F.array_join(F.flatten("sequence"), " > ").alias("apps"), F.col("freq").alias("contracts"), (F.col("freq") / total).alias("share"))
