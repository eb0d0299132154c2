"""Connected components of graphs of any size, also with nodes that a third of all edges share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.session import cut_lineage, stored

#: From so many edges on, a node's edges are looked up in place instead of being brought together.
HOT_EDGES = 50_000


def with_lookup(rows: DataFrame, lookup: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join with a stored ``lookup`` of one row per key, of which ``size`` counts the key's ``rows``.

    Keys with many rows are few (at most all rows divided by HOT_EDGES), so they
    are sent to every task, and only the other rows are shuffled.
    """
    hot = F.broadcast(lookup.where(F.col(size) >= HOT_EDGES).select(key, F.struct(*lookup.columns).alias("__hot")))
    marked = rows.join(hot, key, "left")
    found = marked.where("__hot is not null").select(*rows.columns, *(F.col(f"__hot.{c}").alias(c) for c in lookup.columns if c != key))
    rest = marked.where("__hot is null").drop("__hot").join(lookup.where(F.col(size) < HOT_EDGES), key)
    return found.unionByName(rest)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around: a node's larger neighbours, or itself and its smaller ones."""
    ends = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    if larger:
        ends = ends.union(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    least = stored(ends.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("n")), "least-neighbours")
    linked = with_lookup(ends, least, "u", "n")
    if larger:
        moved = linked.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        moved = linked.select(F.col("m").alias("a"), F.col("v").alias("b")).union(least.select("m", "u"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node in ``edges`` (a, b); root is the smallest node of its component.

    Nodes are of any ordered type.  Larger neighbours move to the smallest
    node around and then smaller ones do, until nothing changes; the number of
    steps grows with the logarithm of the graph's size.
    """
    ordered = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges, state = cut_lineage(ordered.distinct()), None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state, edges = found, cut_lineage(_star(_star(edges, True), False))
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(roots)
