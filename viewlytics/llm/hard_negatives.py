"""Exact search for each query's best rows by inner product, within given limits; used to mine hard negatives.

Rows are sorted by length and cut into buckets.  A bucket keeps the directions
of its rows as one sorted list for each coordinate.  A score that a query still
needs, divided by both lengths, is the least cosine, and that bounds the angle
between a coordinate's axis and a row by the angle between axis and query.  So
each of the query's largest (focus) coordinates leaves a stretch of its list;
only rows in all stretches are scored.  Scores found in one bucket raise the
least score needed in the next, and buckets of short rows drop out whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.llm.order import numbered
from viewlytics.session import stored

#: Rows, and queries, that one task compares with each other; rows that share one set of sorted lists.
GROUP_ROWS = 8192
GROUP_QUERIES = 8192
BUCKET_ROWS = 1024
FOCUS = 3

FOUND = "query_id long, wish int, id long, score long"
COLUMNS = [part.split()[0] for part in FOUND.split(", ")]


class Bucket:
    """Rows of about equal length with a sorted list of each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        self.longest = lengths.max()
        directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows that may score ``least`` or more: every row that does, and maybe others."""
        length = np.linalg.norm(query.astype(float))
        if least <= 0:
            return slice(None)
        cosine = least / max(length * self.longest, 1e-300) - 1e-9
        if cosine > 1:
            return slice(0, 0)
        spread, hits = np.arccos(max(cosine, 0.0)), np.zeros(len(self.ids), np.int8)
        focus = np.argsort(-np.abs(query))[:FOCUS]
        for f in focus:
            angle = np.arccos(np.clip(query[f] / length, -1, 1))
            low, high = np.cos(min(np.pi, angle + spread)) - 1e-9, np.cos(max(0.0, angle - spread)) + 1e-9
            values = self.sorted[:, f]
            hits[self.order[np.searchsorted(values, low) : np.searchsorted(values, high, "right"), f]] += 1
        return np.flatnonzero(hits == len(focus))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; coordinates beyond a vector's end are 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores with their ids; of equal scores the smaller ids."""
    first = np.lexsort((ids, -scores))[:most]
    return ids[first], scores[first]


def search(queries: pd.DataFrame, rows: pd.DataFrame, same: bool, most: int) -> pd.DataFrame:
    """The ``most`` best ``rows`` (id, label, vector) for each of ``queries``, which also have wish, low and high.

    Rows with the query's own id don't count, nor those with another label
    (``same``) or with the same one, nor scores below low or above high.
    """
    width = max(map(len, [*queries["vector"], *rows["vector"]]))
    asked = matrix(queries["vector"], width)
    rows = rows.assign(size=[float(np.dot(x, x)) for x in matrix(rows["vector"], width).astype(float)]).sort_values("size", ascending=False)
    items, ids, labels = matrix(rows["vector"], width), rows["id"].to_numpy(), rows["label"].to_numpy()
    if np.abs(asked).max(initial=0) * float(np.abs(items).max(initial=0)) * width < 2**53:
        items, asked = items.astype(float), asked.astype(float)  # whole numbers stay exact, and products are faster
    parts = (slice(k, k + BUCKET_ROWS) for k in range(0, len(rows), BUCKET_ROWS))
    buckets = [Bucket(items[p], ids[p], labels[p]) for p in parts]
    out = []
    for query_id, wishes in queries.groupby("id", sort=False).indices.items():
        query, label = asked[wishes[0]], queries["label"].iat[wishes[0]]
        low, high = (queries[c].to_numpy()[wishes].copy() for c in ("low", "high"))
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wishes]
        for bucket in buckets:
            near = bucket.candidates(query, low.min())
            near_ids = bucket.ids[near]
            scores = (bucket.vectors[near] @ query).astype(np.int64)
            fits = ((bucket.labels[near] == label) == same) & (near_ids != query_id) & (scores >= low.min())
            near_ids, scores = near_ids[fits], scores[fits]
            for k in range(len(wishes) if len(scores) else 0):
                wanted = (scores >= low[k]) & (scores <= high[k])
                if wanted.any():
                    kept[k] = best(np.append(kept[k][0], near_ids[wanted]), np.append(kept[k][1], scores[wanted]), most)
                    if len(kept[k][1]) == most:
                        low[k] = max(low[k], kept[k][1][-1])
        out += [(query_id, queries["wish"].iat[w], *found) for w, pair in zip(wishes, kept) for found in zip(*pair)]
    return pd.DataFrame(out, columns=COLUMNS)


def best_matches(queries: DataFrame, rows: DataFrame, same: bool, most: int) -> DataFrame:
    """:func:`search` over tables of any size, with ``rank`` from 1 on; ``rows`` are numbered by length.

    Queries are cut into blocks, and each block meets each group of rows in one
    task.  The best of all groups are then ranked per query and wish.
    """
    groups, blocks = (max(1, -(-t.count() // size)) for t, size in ((rows, GROUP_ROWS), (queries, GROUP_QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", every(groups))
    held = rows.withColumn("block", every(blocks)).withColumn("part", F.expr(f"int(at div {GROUP_ROWS})"))

    def meet(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return search(some, others, same, most) if len(some) and len(others) else pd.DataFrame(columns=COLUMNS)

    found = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInPandas(meet, FOUND)
    order = Window.partitionBy("query_id", "wish").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score clearly less than the positive.

    ``vectors`` has id, label and a vector of whole numbers; ``anchors`` tells
    which rows are anchors.  An anchor's positives are its best rows of the same
    label.  Negatives score from ``least`` to ``most`` per cent of the
    positive's score.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id, label, vector or component take no part.  Coordinates
    beyond a vector's end are 0; scores must fit 64 bits.  Equal scores are
    ranked by id.  Rows that repeat an id each count, but it is an anchor once.
    """
    whole = vectors.where("id is not null and label is not null and vector is not null").where(~F.exists("vector", lambda x: x.isNull()))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = numbered(whole.select("id", "label", "vector", length.alias("length"), F.lit(0).alias("all")), "all", F.desc("length"), "id")
    rows = rows.select("id", "label", "vector", "at")
    asked = stored(rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    limits = asked.withColumns({"wish": F.lit(0), "low": F.lit(-(2**62)), "high": F.lit(2**62)})
    near = best_matches(limits, rows, True, positives).select(
        "query_id", F.col("rank").alias("wish"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    near = stored(near, "positives")
    percent = lambda share: f"{share} * positive_score"
    wanted = near.withColumns({
        "low": F.expr(f"-((-{percent(least)} - pmod(-{percent(least)}, 100)) div 100)"), "high": F.expr(f"({percent(most)} - pmod({percent(most)}, 100)) div 100"),
    }).where("low <= high")
    found = best_matches(asked.join(wanted.withColumnRenamed("query_id", "id"), "id").drop("positive_id", "positive_score"), rows, False, negatives)
    return found.join(near, ["query_id", "wish"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
