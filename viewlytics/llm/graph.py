"""Connected components of a graph given as pairs, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.session import cut_lineage


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around: a node's larger neighbours, or itself and its smaller ones."""
    ends = pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    if larger:
        ends = ends.union(pairs.select(F.col("a").alias("u"), F.col("b").alias("v")))
    least = ends.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = ends.join(least, "u")
    if larger:
        moved = linked.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        moved = linked.select(F.col("m").alias("a"), F.col("v").alias("b")).union(least.select("m", "u"))
    return moved.where("a <> b").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Rows (node, root) for every node in ``pairs`` (a, b); root is the smallest node of its component.

    Nodes are any ordered type.  Each step is written to the checkpoint
    folder; the number of steps grows with the logarithm of the graph's size.
    """
    pairs = cut_lineage(
        pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        pairs = cut_lineage(_star(_star(pairs, True), False))
    return pairs.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        pairs.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )
