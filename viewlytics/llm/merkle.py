"""A Merkle manifest of a data set: proves of any row that it is unchanged, with a few digests.

Rows are the leaves of trees, one for each group, in which up to eight
neighbours share a parent.  The groups' roots are the leaves of one more tree.
Builders take aligned stretches of 4096 leaves and append every node to a log
when its last child is complete, which is postorder.  A node's place in the log
follows from the sizes of the subtrees before it, so the siblings that make up
a proof are read by address.  The tops of all stretches are the leaves of the
next round of builders, until one top is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlytics.llm.order import numbered
from viewlytics.session import stored

FAN = 8
LEVELS = 4
SPAN = FAN**LEVELS
HEX = 64

SEGMENT = "tree string, segment long, total long, log string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each with its number of bytes in front, so that no two rows run together; nulls are marked."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def height_of(total: int) -> int:
    """Levels above the leaves that one builder completes in a tree of ``total`` leaves."""
    height = 0
    while total > 1 and height < LEVELS:
        total, height = -(-total // FAN), height + 1
    return height


def write_log(leaves: list[str], height: int) -> str:
    """Digests of all nodes above and with ``leaves``, each written as soon as its last child is."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height)]
    for k, node in enumerate(leaves, 1):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < FAN and k < len(leaves):
                break
            node = digest("".join(run))
            log.append(node)
            run.clear()
    return "".join(log)


@lru_cache(maxsize=64)
def positions(level: int, leaves: int, height: int) -> tuple[int, ...]:
    """Places in the log of the nodes of a level: the nodes complete by then, less one."""
    wide = FAN**level

    def position(k: int) -> int:
        end = min((k + 1) * wide, leaves)
        return sum(-(-end // FAN**i) for i in range(level + 1)) + sum(k * wide // FAN**i for i in range(level + 1, height + 1)) - 1

    return tuple(map(position, range(-(-leaves // wide))))


def sibling_paths(log: str, leaves: int, height: int, above: str) -> list[str]:
    """For each leaf the digests of its siblings, then of its parent's and so on; ``above`` continues the path of the top."""
    paths = [above]
    for level in reversed(range(height)):
        nodes = [log[HEX * p : HEX * (p + 1)] for p in positions(level, leaves, height)]
        runs = [nodes[k : k + FAN] for k in range(0, len(nodes), FAN)]
        paths = ["".join(run[:k] + run[k + 1 :]) + paths[r] for r, run in enumerate(runs) for k in range(len(run))]
    return paths


def fold(node: str, at: int, total: int, path: str) -> tuple[str, str]:
    """The root that a leaf and its siblings lead to, and the rest of the path."""
    while total > 1:
        before = at % FAN
        others = min(FAN, total - at + before) - 1
        node = digest(path[: HEX * before] + node + path[HEX * before : HEX * others])
        at, total, path = at // FAN, -(-total // FAN), path[HEX * others :]
    return node, path


def append_logs(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all builders by round, as stored tables; ``leaves`` has tree, at, total and digest."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        log = write_log(rows.sort_values("at")["digest"].tolist(), height_of(first.total))
        return pd.DataFrame({"tree": [first.tree], "segment": [first["at"] // SPAN], "total": [first.total], "log": [log]})

    rounds = []
    while True:
        stretches = leaves.select("tree", "at", "total", "digest").groupBy("tree", F.expr(f"at div {SPAN}"))
        logs = stored(stretches.applyInPandas(build, SEGMENT), "merkle-log")
        rounds.append(logs)
        if (logs.agg(F.max("total")).first()[0] or 0) <= SPAN:
            return rounds
        leaves = tops(logs)


def tops(logs: DataFrame) -> DataFrame:
    """The last node of each log, as a leaf of the next round."""
    return logs.select("tree", F.col("segment").alias("at"), F.expr(f"(total + {SPAN - 1}) div {SPAN}").alias("total"), F.right("log", F.lit(HEX)).alias("digest"))


def with_paths(leaves: DataFrame, logs: DataFrame, above: DataFrame) -> DataFrame:
    """``leaves`` with the ``path`` of siblings of each, read from their round's logs; ``above`` (tree, at, path) continues those of the logs' tops."""

    def extract(rows: pd.DataFrame, log: pd.DataFrame) -> pd.DataFrame:
        top, rows = log.iloc[0], rows.sort_values("at")
        return rows.assign(path=sibling_paths(top.log, len(rows), height_of(top.total), top.path))

    tops_with_paths = logs.join(above.select("tree", F.col("at").alias("segment"), "path"), ["tree", "segment"])
    schema = T.StructType([*leaves.schema.fields, T.StructField("path", T.StringType())])
    stretches = leaves.groupBy("tree", F.expr(f"at div {SPAN}"))
    return stretches.cogroup(tops_with_paths.groupBy("tree", "segment")).applyInPandas(extract, schema)


def leaf_paths(leaves: DataFrame, rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with their paths through all rounds of logs; ``above`` has the paths of the trees' roots."""
    for level in reversed(range(1, len(rounds))):
        above = with_paths(tops(rounds[level - 1]), rounds[level], above)
    return with_paths(leaves, rounds[0], above)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the rows with tree, at, total and digest; ``subroots``: the trees, numbered alike; the logs of both; the root."""

    leaves: DataFrame
    subroots: DataFrame
    logs: list[DataFrame]
    root_logs: list[DataFrame]
    root: str | None


def build_manifest(rows: DataFrame, *order: Column | str) -> Manifest:
    """Manifest of ``rows``, which have a ``tree`` without nulls and a ``digest``; trees are taken in the order of their names.

    Rows of a tree follow ``order``; rows that tie there follow their digest.
    An empty table has no root.
    """
    leaves = numbered(rows, "tree", *order, "digest")
    logs = append_logs(leaves)
    last = tops(logs[-1]).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = numbered(last, "tree", "name")
    root_logs = append_logs(subroots)
    root = tops(root_logs[-1]).first()
    return Manifest(leaves, subroots, logs, root_logs, root and root.digest)


def proofs(manifest: Manifest) -> DataFrame:
    """The manifest's rows, each with its tree's ``subroot``, ``tree_at`` and ``trees``, and the ``path`` of siblings up to the root."""
    start = manifest.leaves.sparkSession.range(1).select(F.lit("").alias("tree"), F.col("id").alias("at"), F.lit("").alias("path"))
    subroots = stored(leaf_paths(manifest.subroots, manifest.root_logs, start), "subroots")
    above = subroots.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    names = subroots.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("at").alias("tree_at"), F.col("total").alias("trees"))
    return leaf_paths(manifest.leaves, manifest.logs, above).join(names, "tree")


def folded_root(leaf: Column, proof: DataFrame) -> Column:
    """Root that a leaf's digest leads to by the numbers and the path of its row in ``proof``."""

    @F.pandas_udf("string")
    def fold_all(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in parts:
            roots = []
            for node, at, total, path, tree_at, trees in zip(*batch, strict=True):
                subroot, rest = fold(node, at, total, path)
                roots.append(fold(subroot, tree_at, trees, rest)[0])
            yield pd.Series(roots, dtype=object)

    return fold_all(leaf, *(proof[c] for c in ("at", "total", "path", "tree_at", "trees")))
