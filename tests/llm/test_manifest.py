"""The Merkle manifest against plain hashing, on rows that the test makes up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from viewlytics.llm import jobs, merkle
from viewlytics.llm.order import numbered

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received string, at int, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [None if v is None else str(v) for v in (*row[:4], text)]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][k : k + 8]) for k in range(0, len(out[-1]), 8)])
    return out


def expected(rows):
    """Every output column by walking whole trees in memory."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    ordered = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for x in langs}
    trees = {x: levels([leaf(r, r[4]) for r in ordered[x]]) for x in langs}
    top = levels([trees[x][-1][0] for x in langs])
    for n, x in enumerate(langs):
        for k, row in enumerate(ordered[x]):
            node, siblings = leaf(row, row[5]), []
            for tree, i in ((trees[x], k), (top, n)):
                for level in tree[:-1]:
                    run = level[i - i % 8 : i - i % 8 + 8]
                    siblings += run[: i % 8] + run[i % 8 + 1 :]
                    node = sha(*run[: i % 8], node, *run[i % 8 + 1 :])
                    i //= 8
            yield row[0], trees[x][0][k], trees[x][-1][0], top[-1][0], sha(*siblings), node, node == top[-1][0]


@pytest.mark.parametrize("count", [1, 9, 9000])
def test_manifest_equals_plain_hashing(spark, count):
    rng = random.Random(count)
    langs = [*["en"] * 40, None, "", "de", "é", *(f"x{k}" for k in range(12))]
    rows = []
    for k in range(count):
        text = rng.choice([None, "", "Ünï\n", "Some Text " * rng.randint(1, 50), "z" * 100_000 if k == 5 else "a"])
        rows.append((k * 3, rng.choice(["s", None]), rng.choice(langs), rng.choice([None, k]), text, text if k % 3 else None, 1, "clash"))
    rows += rows[:3] + [(None, None, None, None, None, None, None, None)]
    got = jobs.received_documents(spark.createDataFrame(rows, DOCS))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(rows)))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def test_an_empty_table_has_no_rows_and_no_root(spark):
    empty = spark.createDataFrame([], DOCS)
    assert jobs.received_documents(empty).count() == 0
    assert merkle.build_manifest(empty.select("tree", F.lit("").alias("digest"))).root is None


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 511, 4096])
def test_log_positions_are_those_of_the_postorder_log(leaves):
    height, nodes = merkle.height_of(leaves), levels([sha(str(k)) for k in range(leaves)])
    log = merkle.write_log(nodes[0], height)
    assert len(log) == 64 * sum(map(len, nodes))
    for level, wanted in enumerate(nodes):
        assert [log[64 * p : 64 * p + 64] for p in merkle.positions(level, leaves, height)] == wanted


def test_numbers_are_gapless_in_each_group(spark):
    rng = random.Random(7)
    rows = [(rng.choice("aab"), rng.randint(0, 50)) for _ in range(500)] + [("c", 1)] * 300
    got = numbered(spark.createDataFrame(rows, "kind string, n int").repartition(7), "kind", "n").collect()
    for kind in "abc":
        mine = sorted((r["at"], r.n) for r in got if r.kind == kind)
        assert [at for at, _ in mine] == list(range(len(mine))) and [n for _, n in mine] == sorted(n for k, n in rows if k == kind)
        assert {r.total for r in got if r.kind == kind} == {len(mine)}
