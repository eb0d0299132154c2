"""Finds documents that contain benchmark items, also with their parts in another order.

Documents and items meet in a join on five-word seeds, hashed so that a longer
run's hash follows from those it is made of (Karp-Rabin).  Greedy string tiling
then marks the longest common run that overlaps no earlier one, again and again,
and the share of an item's words under marked runs decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.session import stored

SEED_WORDS = 5
#: Items of fewer words are phrases that any text may hold; they are not searched.
LEAST_ITEM_WORDS = 8
COVERAGE = 0.8
KEPT_WORDS = 200_000

WORD = re.compile(r"\w+")
#: Odd factors of the hashes of seeds and of runs; with one for both, a run read backwards would get the same hash.
BASE = np.uint64(0x9E3779B97F4A7C15)
RUN_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """Hashes of words, worked out on first use."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word.encode())
        return found


def text_seeds(text: str | None, hashes: WordHashes) -> np.ndarray:
    """A 64-bit hash of each run of SEED_WORDS words, in order; case and punctuation don't matter."""
    found = WORD.findall((text or "").lower())
    words = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    runs = max(0, len(words) - SEED_WORDS + 1)
    seeds = np.zeros(runs, np.uint64)
    for k in range(SEED_WORDS if runs else 0):
        seeds = seeds * BASE + words[k : runs + k]
    return seeds


def seed_list(text: Column) -> Column:
    """The seeds of a text as an array."""

    @F.arrow_udf("array<bigint>")
    def listed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in texts:
            found = [text_seeds(x.as_py(), hashes) for x in batch]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))

    return listed(text)


class Sequence:
    """Seeds at positions of a text, with running sums that give the hash of any run of them."""

    def __init__(self, positions: np.ndarray, seeds: np.ndarray):
        self.positions, self.free = positions, np.ones(len(seeds), bool)
        self.powers = np.cumprod(np.full(len(seeds) + 1, RUN_BASE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seeds.view(np.uint64) * self.powers[:-1])])

    def runs(self, length: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """First places and hashes of the runs of ``length`` neighbouring free seeds; ``top`` aligns two texts."""
        n = len(self.positions) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        together = self.positions[length - 1 :] - self.positions[:n] == length - 1
        at = np.flatnonzero(together & (taken[length:] == taken[:n]))
        align = np.cumprod(np.full(top + 1, RUN_BASE, np.uint64))
        return at, (self.sums[at + length] - self.sums[at]) * align[top - at]

    def mark(self, start: int, length: int) -> None:
        """Take the words of a run; seeds that hold one of them are no longer free."""
        first = self.positions[start]
        self.free &= (self.positions <= first - SEED_WORDS) | (self.positions >= first + length + SEED_WORDS - 1)


def tile(positions: np.ndarray, seeds: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """Longest common runs (text position, item position, words) that overlap no earlier one; the first of equal length.

    ``positions`` and ``seeds`` are those that a text shares with the ``item``,
    whose seeds are given in order.
    """
    text, other = Sequence(positions, seeds), Sequence(np.arange(len(item)), item)
    top, longest, tiles = max(len(seeds), len(item)), min(len(seeds), len(item)), []

    def common(length: int) -> tuple[int, int] | None:
        (here, a), (there, b) = text.runs(length, top), other.runs(length, top)
        hits = np.flatnonzero(np.isin(a, b))
        return (int(here[hits[0]]), int(there[np.flatnonzero(b == a[hits[0]])[0]])) if len(hits) else None

    while longest and common(1):
        low = 1  # a run of this length exists, as its parts do for every shorter one
        while low < longest:
            middle = (low + longest + 1) // 2
            low, longest = (middle, longest) if common(middle) else (low, middle - 1)
        start, match = common(longest)
        tiles.append((int(positions[start]), match, longest + SEED_WORDS - 1))
        text.mark(start, longest)
        other.mark(match, longest)
    return tiles


def _tiled(shared: Column, item: Column) -> Column:
    """Covered share of an item and number of tiles, from its seeds and the (position, seed) pairs that a text shares."""

    @F.pandas_udf("coverage double, n_tiles int")
    def cover(shared: pd.Series, items: pd.Series) -> pd.DataFrame:
        out = []
        for pairs, item in zip(shared, items, strict=True):
            pairs = sorted((p["position"], p["seed"]) for p in pairs)
            positions, seeds = (np.array(x, np.int64) for x in zip(*pairs))
            tiles = tile(positions, seeds, np.array(item, np.int64))
            out.append((sum(n for *_, n in tiles) / (len(item) + SEED_WORDS - 1), len(tiles)))
        return pd.DataFrame(out, columns=["coverage", "n_tiles"])

    return cover(shared, item)


def text_key(text: Column) -> Column:
    """Identifies a text; equal texts contain the same items."""
    return F.xxhash64(text, F.length(text))


def leaked_texts(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (text_key, item_id, coverage, n_tiles) for the items that a text covers to COVERAGE or more.

    ``texts`` and ``benchmark`` (with item_id) have a text column; other
    columns play no part.  Every item text is searched, also where ids repeat
    or are null; equal rows count once.  Null and empty texts contain nothing.
    Spark sends the items' seeds to every task while they are small, and else
    brings equal seeds together.
    """
    items = benchmark.select("item_id", seed_list(F.col("text")).alias("item")).where(F.size("item") > LEAST_ITEM_WORDS - SEED_WORDS).distinct()
    items = stored(items.withColumn("item_key", F.xxhash64("item_id", "item")), "benchmark-items")
    seeds = stored(items.select("item_key", F.explode(F.array_distinct("item")).alias("seed")), "benchmark-seeds")
    found = texts.select(text_key(F.col("text")).alias("text_key"), F.posexplode(seed_list(F.col("text"))).alias("position", "seed")).join(seeds, "seed")
    pairs = found.groupBy("text_key", "item_key").agg(F.collect_set(F.struct("position", "seed")).alias("shared")).join(items, "item_key")
    # a seed covers five words at most
    likely = pairs.where(F.size("shared") * SEED_WORDS >= COVERAGE * (F.size("item") + SEED_WORDS - 1))
    return likely.select("text_key", "item_id", _tiled(F.col("shared"), F.col("item")).alias("t")).select("text_key", "item_id", "t.*").where(F.col("coverage") >= COVERAGE)
