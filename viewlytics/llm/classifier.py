"""Text quality learnt from good examples and unlabelled text (positive-unlabelled learning).

Nobody needs to label bad text: the loss of taking unlabelled text for bad is
measured on all of it, and the part that the good texts in it cause is
subtracted, by their estimated share.  Where that difference turns negative the
model has begun to learn single texts by heart, and the step is taken back.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that the model is fitted on, at most: good ones, and unlabelled ones.
GOOD_TEXTS = 2000
UNLABELLED_TEXTS = 4000

#: Kinds of bytes: each punctuation mark and white space by itself; letters, digits and control characters by class.
KINDS = "aA0é\0" + string.punctuation + " \t\n"
PAIRS = len(KINDS) ** 2
FEATURES = PAIRS + 4
#: Bytes looked at together, which bounds the memory that a long text takes.
SLICE = 1 << 20


def byte_kind(b: int) -> int:
    letter = chr(b)
    kind = "é" if b >= 128 else "a" if letter.islower() else "A" if letter.isupper() else "0" if letter.isdigit() else letter
    return KINDS.index(kind if kind in KINDS else "\0")


BYTE_KINDS = bytes(map(byte_kind, range(256)))


def features(text: str | None) -> np.ndarray:
    """Root of the share of each pair of neighbouring kinds of bytes; then variety, number and length of words."""
    raw = (text or "").encode()
    pairs = np.zeros(PAIRS)
    for start in range(0, len(raw) - 1, SLICE):
        kinds = np.frombuffer(raw[start : start + SLICE + 1].translate(BYTE_KINDS), np.uint8).astype(np.int32)
        pairs += np.bincount(kinds[:-1] * len(KINDS) + kinds[1:], minlength=PAIRS)
    words = raw.split()
    n, distinct = max(1, len(words)), len(set(words))
    shape = (distinct / n, min(1.0, n / 200), min(1.0, distinct / n**0.5 / 10), min(1.0, len(raw) / n / 20))
    return np.append(np.sqrt(pairs / max(1, len(raw) - 1)), shape).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A weight for each feature, and a constant."""

    weights: np.ndarray
    constant: float


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05, decay: float = 3e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk of logistic regression; ``prior`` is the share of good texts.

    Without good or unlabelled texts, every text scores ``prior``.
    """
    prior = min(max(prior, 0.01), 0.99)
    start = float(np.log(prior / (1 - prior)))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(FEATURES), start)
    good, unlabelled = (np.c_[x, np.ones(len(x))].astype(float) for x in (good, unlabelled))
    likely = lambda z: 0.5 * (1 + np.tanh(z / 2))
    w = np.zeros(good.shape[1])
    moment, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        g, u = good @ w, unlabelled @ w
        as_bad = likely(u) @ unlabelled / len(u) - prior * (likely(g) @ good) / len(g)
        if np.logaddexp(0, u).mean() >= prior * np.logaddexp(0, g).mean():
            gradient = as_bad - prior * (likely(-g) @ good) / len(g)
        else:
            gradient = -as_bad
        gradient = gradient + decay * w
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w = w - rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(w[:-1], float(w[-1]))


def packed_features(text: Column) -> Column:
    """The features of a text as bytes, which take little room on the driver."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([features(x).tobytes() for x in texts], dtype=object)

    return pack(text)


def train_quality_model(docs: DataFrame, labels: DataFrame, good_texts: int = GOOD_TEXTS, unlabelled_texts: int = UNLABELLED_TEXTS) -> QualityModel:
    """Fit on texts of ``docs`` (doc_id, text): those that ``labels`` (doc_id, quality) calls good, and any others.

    Both samples are taken by a hash of the id and bounded by the two numbers;
    only features reach the driver.  The share of good texts is estimated from
    all of ``labels``.  Of an id labelled twice the lower label counts; null
    ids, labels and texts are passed over.  Rows that share an id are taken
    together, up to twice the two numbers in all.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = known.agg(F.avg("quality")).first()[0]
    mixed = F.xxhash64("doc_id")
    good = known.where("quality = 1").select("doc_id", F.lit(True).alias("good")).orderBy(mixed, "doc_id").limit(good_texts)
    ids = docs.where("text is not null and doc_id is not null").select("doc_id").distinct()
    others = ids.select("doc_id", F.lit(False).alias("good")).orderBy(mixed, "doc_id").limit(unlabelled_texts)
    chosen = F.broadcast(good.union(others))
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    rows = texts.select("good", packed_features(F.col("text")).alias("x")).limit(2 * (good_texts + unlabelled_texts)).collect()
    table = lambda kind: np.frombuffer(b"".join(r.x for r in rows if r.good == kind), np.float32).reshape(-1, FEATURES)
    return fit(table(True), table(False), 0.5 if share is None else share)


def quality_score(text: Column, model: QualityModel) -> Column:
    """How likely a whole text is good, from 0 to 1; null counts as empty, and empty texts get a score like any other."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            z = np.array([features(x) @ model.weights for x in batch], float) + model.constant
            yield pd.Series(0.5 * (1 + np.tanh(z / 2)))

    return score(text)
