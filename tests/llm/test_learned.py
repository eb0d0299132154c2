"""Learned quality scores by held-out accuracy, and hard negatives against brute force."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from viewlytics.llm import classifier, hard_negatives, jobs


def made_up_text(rng, good):
    """Sentences, or the same words broken up by marks."""
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 80))]
    return " ".join(words).capitalize() + "." if good else " | ".join(w + rng.choice(["", "$$$"]) for w in words)


def test_scores_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = [rng.random() < 0.8 for _ in range(900)]
    docs = spark.createDataFrame([(k, made_up_text(rng, good), 1) for k, good in enumerate(kinds)], "doc_id long, text string, good int")
    labels = spark.createDataFrame([(k, int(good)) for k, good in enumerate(kinds[:400])] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = classifier.train_quality_model(docs.where("doc_id < 600"), labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", classifier.quality_score(F.col("text"), model).alias("s")).collect()}
    right = [(scores[k] >= 0.7) == kinds[k] for k in range(600, 900)]
    assert sum(right) >= 0.97 * len(right)


def test_risk_ignores_bad_labels_and_needs_no_label_at_all(spark):
    docs = spark.createDataFrame([(1, "Some words."), (2, None), (3, ""), (None, "x" * 3_000_000), (1, "Some words.")], "doc_id long, text string")
    empty = spark.createDataFrame([], "doc_id long, quality int")
    for known in (docs, docs.limit(0)):
        model = classifier.train_quality_model(known, empty)
        scores = [r.s for r in docs.select(classifier.quality_score(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == 5 and all(s == pytest.approx(0.5) for s in scores)


def test_pairs_are_counted_across_slices(monkeypatch):
    text = "Ab, cd! 12\n" * 40
    whole = classifier.features(text)
    monkeypatch.setattr(classifier, "SLICE", 7)
    assert np.allclose(classifier.features(text), whole)


def brute_negatives(rows, anchors):
    """(anchor, positive, rank, negative, positive score, negative score) by scoring all pairs."""
    rows = [r for r in rows if None not in r[:3] and None not in r[2]]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a, label, vector in {r[0]: r for r in sorted(rows, reverse=True) if r[0] in anchors}.values():
        ranked = sorted((-score(vector, v), k, other) for k, other, v in rows if k != a)
        for negated, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(k, -s) for s, k, other in ranked if other != label and 30 * -negated <= 100 * -s <= 90 * -negated]
            yield from ((a, positive, n, k, -negated, s) for n, (k, s) in enumerate(fits[:10], 1))


@pytest.mark.parametrize("spread", [3, 60])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    for name, size in (("GROUP_ROWS", 90), ("GROUP_QUERIES", 9)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = random.Random(spread)
    centers = [[rng.randint(-200, 200) for _ in range(8)] for _ in range(6)]
    vector = lambda: [x * rng.choice([1, 1, 2]) + rng.randint(-spread, spread) for x in rng.choice(centers)]
    rows = [(k, rng.choice([0, 0, 0, 1, 2]), vector()) for k in range(300)]
    rows += [(k, 1, rows[4][2]) for k in range(300, 340)]
    rows += [(400, None, vector()), (401, 1, None), (402, 1, [None] * 8), (None, 1, vector()), (403, 2, [5]), (404, 2, []), (410, 1, [0] * 8)]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], "id long, label int, vector array<long>, at int, score int")
    got = hard_negatives.hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(brute_negatives(rows, range(0, 500, 10)))
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_pruning_keeps_every_row_that_reaches_the_score():
    rng = np.random.default_rng(3)
    items = rng.integers(-99, 99, (400, 6)) + 300 * np.eye(6, dtype=int)[rng.integers(0, 6, 400)]
    bucket = hard_negatives.Bucket(items.astype(float), np.arange(400), np.zeros(400))
    seen = []
    for query in items[:40].astype(float):
        scores = items @ query
        for least in np.quantile(scores, [0.2, 0.6, 0.9, 0.99, 1]):
            near = np.arange(400)[bucket.candidates(query, least)]
            assert set(np.flatnonzero(scores >= least)) <= set(near)
            seen.append(len(near))
    assert min(seen) < 100


def test_scores_found_in_one_bucket_do_not_hide_better_ones(monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 15)
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"id": range(200), "label": rng.integers(0, 3, 200), "vector": [*rng.integers(-30, 30, (200, 5))]})
    limits = pd.DataFrame({"wish": [1, 2, 3], "low": [-(2**62), 100, 500], "high": [2**62, 900, 700]})
    queries = rows[:30].merge(limits, how="cross")
    for same in (True, False):
        got = hard_negatives.search(queries, rows, same, 4)
        want = []
        for q in queries.itertuples():
            found = sorted((-int(r.vector @ q.vector), r.id) for r in rows.itertuples() if (r.label == q.label) == same and r.id != q.id)
            want += [(q.id, q.wish, k, -s) for s, k in [x for x in found if q.low <= -x[0] <= q.high][:4]]
        assert sorted(got.itertuples(index=False, name=None)) == sorted(want)


def test_components_that_are_not_finite_take_no_part(spark):
    rows = [(0, 1, [0.5, 0.5]), (1, 1, [0.5, 0.4]), (2, 2, [0.3, 0.3]), (3, 2, [float("nan"), 0.3]), (4, 2, [float("inf"), 0.1]), (5, 2, [None, 0.3])]
    got = jobs.mined_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"))
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 128 * 128 + 128 * 102, 2 * 128 * 76)]
