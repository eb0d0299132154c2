"""SimHash near-duplicate groups by deletion-variant signatures.

A 64-bit fingerprint is cut into two halves.  Two fingerprints with at most
two differing bits agree in one half up to a single bit, so they share a
variant of that half in which one bit is wiped.  Variants are the index:
fingerprints meet by an equality join on them and are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.graph import connected_components
from viewlytics.session import cut_lineage

#: Fingerprints under one variant that are compared pair by pair; larger sets are linked by shared neighbours.
PAIRED = 32
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bit k is set when it is set in over half of the shingle hashes; a text without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    n, ones = len(words) - shingle + 1, np.zeros(64, np.int64)
    parts = zip(*(words[k:] for k in range(shingle)), strict=False)
    hashed = (xxhash.xxh64_intdigest(b" ".join(part), 42) for part in parts)
    for start in range(0, n, BLOCK):
        block = np.fromiter(hashed, np.uint64, min(BLOCK, n - start))
        bits = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """SimHash of lower-cased word shingles as a signed 64-bit number."""

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(x, shingle) for x in batch], dtype="int64")

    return prints(text)


def _variants(prints: DataFrame) -> DataFrame:
    """64 rows (variant, fp) a fingerprint: half and wiped bit in the upper bits, the half without that bit below."""
    return prints.select("fp", F.explode(F.expr("sequence(0, 63)")).alias("w")).selectExpr(
        """shiftleft(cast(w as bigint), 32)
           | ((if(w < 32, fp, shiftrightunsigned(fp, 32)) & 4294967295L) & ~shiftleft(1L, w % 32)) as variant""",
        "fp",
    )


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints (column fp) whose links connect all that differ in at most two bits.

    Variants with few fingerprints yield all their close pairs.  Where many
    meet, as among thousands of near copies, each fingerprint instead names
    itself and its 64 one-bit neighbours: two fingerprints are within two bits
    exactly if they name a common point, and each point links its (at most 65)
    namers in a star.  This loses no connection and never lists all pairs.
    """
    variants = _variants(prints)
    met = cut_lineage(variants.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1"))
    sides = variants.join(met, "variant")
    few = sides.where(F.col("n") <= PAIRED).select("variant", "fp")
    pairs = (
        few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), "variant")
        .where("a < b and bit_count(a ^ b) <= 2").select("a", "b")
    )
    crowded = sides.where(F.col("n") > PAIRED).select("fp").distinct()
    stars = (
        crowded.selectExpr("fp", "explode(concat(array(fp), transform(sequence(0, 63), k -> fp ^ shiftleft(1L, k)))) as point")
        .groupBy("point").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("near"))
        .select("a", F.explode("near").alias("b")).where("a < b")
    )
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Rows (doc_id, fp, component_id): documents linked at two or fewer differing bits, directly or in steps.

    ``component_id`` is the smallest doc_id of the group.  Null, empty and
    blank texts have fingerprint 0 and link like any other.  Repeated rows
    stay; other columns of ``docs`` are not read.
    """
    marked = cut_lineage(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")))
    prints = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_pairs(prints.select("fp"))).withColumnRenamed("node", "fp")
    rooted = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
