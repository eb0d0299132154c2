"""Sharding by a k-d tree over document metadata: shards hold similar documents and nearly equal bytes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.session import cut_lineage

#: Values a metadata dimension is laid out over.
STEPS = 4096
#: Equal texts stay together unless they take more than this part of a shard.
GRAIN = 32
#: Rows that are numbered in one task, about.
NUMBERED = 50_000


def metadata_dimensions(size: Column, lang: Column, source: Column) -> list[Column]:
    """Places from 0 to STEPS - 1 for the length of a text (by its logarithm), its language and its source."""
    named = lambda c: F.coalesce(F.pmod(F.xxhash64(F.lower(c)), F.lit(STEPS)), F.lit(0)).cast("int")
    length = F.least(F.floor(F.log2(size.cast("double")) * (STEPS / 32)), F.lit(STEPS - 1)).cast("int")
    return [length, named(lang), named(source)]


def split_nodes(points: DataFrame, dimensions: int) -> DataFrame:
    """Cut every node of ``points`` (node, key, bytes, d0, d1, ...) in two halves of equal bytes; children are 2 n and 2 n + 1.

    All nodes are cut in the same jobs.  Bytes are summed by dimension and
    place, which gives each node's extent along each dimension and the
    weighted median of the widest.  Points on the median itself are cut by a
    hash of their key, in the same way.
    """
    spread = F.explode(F.array(*(F.struct(F.lit(k).alias("d"), F.col(f"d{k}").alias("place")) for k in range(dimensions))))
    sums = points.select("node", "bytes", spread.alias("x")).select("node", "bytes", "x.*")
    sums = sums.groupBy("node", "d", "place").agg(F.sum("bytes").alias("bytes"))
    all_of, ordered = Window.partitionBy("node", "d"), Window.partitionBy("node", "d").orderBy("place")
    placed = sums.select(
        "node", "d", "place", F.sum("bytes").over(ordered).alias("until"), "bytes",
        F.sum("bytes").over(all_of).alias("total"),
        (F.max("place").over(all_of) - F.min("place").over(all_of)).alias("extent"),
    )
    median = placed.where("2 * until >= total").groupBy("node", "d").agg(
        F.min_by(F.struct("extent", F.col("d").alias("axis"), "place", (F.col("until") - F.col("bytes")).alias("before"), "total"), "place").alias("cut")
    )
    cuts = median.groupBy("node").agg(F.max("cut").alias("cut")).select("node", F.col("cut.axis").alias("axis"), F.col("cut.place").alias("cut_place"), "cut.before", "cut.total")
    here = F.array(*(f"d{k}" for k in range(dimensions)))[F.col("axis")]
    compared = points.join(F.broadcast(cuts), "node").withColumn("here", here).withColumn("fine", F.pmod(F.xxhash64("key", "node"), F.lit(STEPS)))
    fine = compared.where("here = cut_place").groupBy("node", "fine").agg(
        F.sum("bytes").alias("bytes"), F.first("before").alias("before"), F.first("total").alias("total")
    )
    until = F.sum("bytes").over(Window.partitionBy("node").orderBy("fine")) + F.col("before")
    off = fine.select("node", F.col("fine").alias("last"), F.abs(2 * until - F.col("total")).alias("off")).union(
        fine.select("node", F.lit(-1).cast("long"), F.abs(2 * F.col("before") - F.col("total")))
    )
    ties = off.groupBy("node").agg(F.min_by("last", F.struct("off", "last")).alias("last"))
    right = (F.col("here") > F.col("cut_place")) | ((F.col("here") == F.col("cut_place")) & (F.col("fine") > F.col("last")))
    return compared.join(F.broadcast(ties), "node").withColumn("node", 2 * F.col("node") + right.cast("int")).select(points.columns)


def shard_documents(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Rows (doc_id, size, text_crc32, shard, slot) that put each document in a shard of about equal bytes.

    The tree is cut until its leaves hold at most ``target_bytes`` on average,
    or into ``shards`` leaves (a power of two).  ``size`` is the text's UTF-8
    length plus one; ``slot`` numbers a shard's rows from 0.  A null text
    counts as empty.  Equal texts stay together while they are small next to a
    shard; larger groups are spread.  Repeated rows get a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    dimensions = metadata_dimensions(size, F.col("lang"), F.col("source"))
    rows = cut_lineage(docs.select(
        "doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same"),
        *(d.alias(f"d{k}") for k, d in enumerate(dimensions)),
    ))
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    levels = int(math.log2(shards)) if shards else max(0, math.ceil(math.log2(max(1, total) / target_bytes)))
    # At most GRAIN * 2 ** levels groups of equal texts can be this large.
    grain = max(1, total // (GRAIN << levels))
    large = rows.groupBy("same").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies")).where((F.col("bytes") > grain) & (F.col("copies") > 1))
    parts = large.select("same", F.ceil(F.col("bytes") / grain).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0))
    rows = cut_lineage(rows.join(F.broadcast(parts), "same", "left").withColumn("key", F.xxhash64("same", part)).drop("parts", "same"))

    axes = [f"d{k}" for k in range(len(dimensions))]
    points = rows.groupBy("key").agg(F.sum("size").alias("bytes"), *(F.min(x).alias(x) for x in axes)).withColumn("node", F.lit(0))
    points = cut_lineage(points)
    for _ in range(levels):
        points = cut_lineage(split_nodes(points, len(axes)))

    placed = cut_lineage(
        rows.join(points.select("key", F.col("node").alias("shard")), "key")
        .select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id"), F.lit(1 + n // (NUMBERED << levels))).alias("part"))
    )
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = counts.select("shard", "part", (F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("within", within).join(before, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).cast("long").alias("slot")
    )
