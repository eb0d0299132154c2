"""Text operators on small tables with nulls, ties, repeats and extra columns, and empty ones."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from viewlytics.llm import chat, decontaminate, graph, licenses, shards, simhash, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp long, size string"


@pytest.fixture
def documents(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 300))) for _ in range(60)]
    texts += [texts[0]] * 40 + [None, "", " \n", "x" * 50_000]
    rows = [(k, t, rng.choice(["en", None]), f"s{k % 3}", None, 1, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    pairs = [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(60)] + [(100 + k, 101 + k) for k in range(30)]
    root = {x: x for p in pairs for x in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(map(tuple, graph.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {x: r for x, r in root.items() if any(x in p and p[0] != p[1] for p in pairs)}


@pytest.mark.parametrize("paired", [1, 32])
def test_close_fingerprints_are_linked_on_both_paths(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(3)
    prints = {0, -1, -(1 << 63)}
    for center in (rng.getrandbits(63) for _ in range(4)):
        prints |= {center ^ sum(1 << b for b in rng.sample(range(62), rng.randint(0, 4))) for _ in range(60)}
    root = {x: x for x in prints}
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    for _ in range(60):
        for a, b in close:
            root[a] = root[b] = min(root[a], root[b])
    found = graph.connected_components(simhash.close_pairs(spark.createDataFrame([(x,) for x in prints], "fp long")))
    got = dict(map(tuple, found.collect()))
    assert {x: got.get(x, x) for x in prints} == root


def test_near_duplicates_keep_every_row(spark, documents):
    rows = simhash.near_duplicate_groups(documents).collect()
    assert len(rows) == documents.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert all(group[k] == 0 for k in (0, *range(60, 100)))
    assert group[100] == group[101] == group[102] == 100


def test_shards_have_equal_bytes_and_gapless_slots(spark, documents):
    rows = shards.shard_documents(documents.where("doc_id <> 103"), shards=4).collect()
    assert len(rows) == documents.count() - 1
    sizes = [sum(r["size"] for r in rows if r.shard == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= max(r["size"] for r in rows)
    for k in range(4):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))


def bigram_counts(text):
    found = "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()
    return Counter(zip(found, found[1:]))


def closest_license(text):
    own = bigram_counts(text)
    score = lambda known: 2 * (own & known).total() / (own.total() + known.total()) if own else 0
    return min((-score(bigram_counts(notice)), name) for name, notice in licenses.NOTICES)


def test_license_notices_by_brute_force(spark):
    words = "licensed under the apache license version 2 0 mit released cc by nc 4 gpl or later".split()
    rng, lines = random.Random(4), ["Licensed under CC BY 4.0!", "released UNDER the MIT license"]
    lines += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 9))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(lines), (999, None), (998, "")], "doc_id long, text string")
    best = {k: closest_license(line) for k, line in enumerate(lines)}
    want = {(k, name): -distance for k, (distance, name) in best.items() if distance <= -0.8}
    got = {(r.doc_id, r.license): r.similarity for r in licenses.scan_licenses(docs).collect()}
    assert got == pytest.approx(want)


def test_every_wording_is_closest_to_its_own_licence(spark):
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(licenses.NOTICES)], "doc_id long, text string")
    found = {(r.doc_id, r.license): r.similarity for r in licenses.scan_licenses(docs).collect()}
    assert [found.get((k, name)) for k, (name, _) in enumerate(licenses.NOTICES)] == [1.0] * len(licenses.NOTICES)


def test_every_usual_short_notice_is_found(spark):
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0-only"},
        "Licensed under the GNU General Public License v2.0": {"GPL-2.0-only"},
        "Released under the GNU Lesser General Public License, version 2.1.": {"LGPL-2.1-only"},
        "This program is licensed under the GNU Affero General Public License, version 3.": {"AGPL-3.0-only"},
        "Licensed under the GPLv3 license": {"GPL-3.0-only"},
        "Licensed under the Mozilla Public License, version 2.0.": {"MPL-2.0"},
        "Licensed under the BSD 3-Clause License.": {"BSD-3-Clause"},
        "Copyright 2024 Jane Doe. Released under the MIT License.": {"MIT"},
        "Licensed under the Apache License, Version 2.0.": {"Apache-2.0"},
        "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"},
        free.format("General Public License", 2): {"GPL-2.0-or-later"},
        free.format("General Public License", 3).replace(" and/or", "\nand/or"): {"GPL-3.0-or-later"},
        free.format("Lesser General Public License", "2.1").replace("program", "library"): {"LGPL-2.1-or-later"},
        free.format("Affero General Public License", 3): {"AGPL-3.0-or-later"},
        "# SPDX-License-Identifier: BSD-2-Clause": {"BSD-2-Clause"},
        licenses.BSD_GRANT + licenses.BSD_TWO + "\n\n" + licenses.BSD_REST: {"BSD", "BSD-2-Clause"},
        "It is licensed under the": set(),
    }
    docs = spark.createDataFrame([(k, f"Some text.\n\n{line}\n\nMore.") for k, line in enumerate(lines)], "doc_id long, text string")
    found = {k: set() for k in range(len(lines))}
    for r in licenses.scan_licenses(docs).collect():
        found[r.doc_id].add(r.license)
    assert [found[k] - {"BSD"} for k in found] == [x - {"BSD"} for x in lines.values()]


def test_conversations_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        rows = [(c, t, "user" if t % 2 else "assistant", f"é{c}.{t}") for c in range(9) for t in range(c + 1)]
        rows += [(20, None, None, None), (20, None, None, None), (None, 1, "user", "lost")]
        turns = spark.createDataFrame(random.Random(5).sample(rows, len(rows)), "conv_id long, turn int, role string, text string")
        done = chat.format_conversations(turns).withColumn("said", chat.masked_text(F.col("formatted"), F.col("loss"))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {r.conv_id: (r.n_turns, chat.read_back(r.formatted), r.said) for r in done}
    want = {c: (c + 1, [r[2:] for r in rows if r[0] == c], "".join(r[3] for r in rows if r[0] == c and r[2] == "assistant")) for c in range(9)}
    assert got == want | {20: (2, [("", "")] * 2, "")}


def test_distrust_reaches_sites_that_link_to_blocked_ones(spark):
    page = lambda k, url, *links: (k, url, "".join(f'<a href="{x}">x</a>' for x in links))
    pages = spark.createDataFrame(
        [
            page(1, "http://farm.test/a?b", "http://spam.bad/x", "//SPAM.bad/y"),
            page(2, "http://good.test/en/", "http://fine.test/"),
            page(3, "http://fine.test", "/inside"),
            page(4, "https://x.spam.bad/", ""),
            (5, None, None), (6, "no host", ""),
        ],
        "page_id long, url string, html string",
    )
    rules = [("bad", "/", "block"), ("good.test", "/en/", "allow")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == {
        1: ("farm.test", "/a", None, "block"), 2: ("good.test", "/en/", "good.test/en/", "allow"), 3: ("fine.test", "", None, "allow"),
        4: ("x.spam.bad", "/", "bad/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
    }


def test_one_bad_link_among_many_blocks_no_host(spark):
    links = [("clean.test", f"fine{k}.test", 1) for k in range(50)] + [("clean.test", "spam.bad", 1), ("reader.test", "clean.test", 1)]
    links += [("farm.test", "spam.bad", 9), ("farm.test", "fine1.test", 1), ("other.test", "spam.bad", 1)]
    pages = spark.createDataFrame(
        [*((k, f"http://{a}/", f'<a href="http://{b}/">x</a>' * n) for k, (a, b, n) in enumerate(links)), (900, "http://lonely.bad", ""), (901, "http://x.half/de/", None),
         *((k, "http://x.half/en/", None) for k in (902, 903))], "page_id long, url string, html string",
    )
    judged = urls.judge_urls(pages, [("bad", "/", "block"), ("half", "/de/", "block")]).where("verdict = 'block'")
    assert {(r.host, r.path) for r in judged.collect()} == {("farm.test", "/"), ("other.test", "/"), ("lonely.bad", ""), ("x.half", "/de/")}


def test_ranks_equal_a_dense_computation(spark):
    rng = np.random.default_rng(8)
    weight = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    weight[3] = 0  # a host without links
    start = rng.random(12).round(2)
    total = weight.sum(axis=1, keepdims=True)
    step = np.divide(weight, total, out=np.zeros((12, 12)), where=total > 0)
    solve = lambda begin: np.linalg.solve(np.eye(12) - urls.DAMPING * step.T, begin)
    links = [(f"h{a}", f"h{b}", int(weight[a, b])) for a in range(12) for b in range(12) if weight[a, b]]
    got = urls.ranks(spark.createDataFrame(links, "src string, dst string, weight long"), spark.createDataFrame([(f"h{k}", float(x)) for k, x in enumerate(start)], "host string, start double"))
    rows = {r.host: (r.rank, r.whole) for r in got.collect()}
    for k, (rank, whole) in enumerate(zip(solve(start), solve(np.ones(12)))):
        assert rows[f"h{k}"] == pytest.approx((rank, whole), abs=0.01)


def test_leaks_of_repeated_ids_and_short_items(spark):
    words = [f"w{k}" for k in range(40)]
    whole, moved = " ".join(words), " ".join(["x"] * 9 + words[20:] + ["y"] + words[:20])
    items = [(1, whole), (1, "Another text under the same number, of ten words."), (None, "one two three four five six seven eight"), (3, "yes"), (4, None), (1, whole)]
    texts = [whole.upper(), moved, " ".join(words[:20]), "Say: another text, under the same number of ten words!", "yes", None, "", "one two three four five six seven eight", moved]
    docs = spark.createDataFrame([*enumerate(texts), (0, "other")], "doc_id long, text string")
    found = decontaminate.leaked_texts(docs, spark.createDataFrame(items, "item_id long, text string"))
    keys = docs.select("doc_id", decontaminate.text_key(F.col("text")).alias("text_key"))
    got = {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in keys.join(found, "text_key").collect()}
    assert got == {(0, 1, 1.0, 1), (1, 1, 1.0, 2), (8, 1, 1.0, 2), (3, 1, 1.0, 1), (7, None, 1.0, 1)}


def test_url_filter_of_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.judge_urls(empty, [("bad", "/", "block")]).count() == 0


def test_pipeline_stages_on_odd_and_empty_tables(spark, documents, tmp_path):
    benchmark = documents.where("doc_id in (7, 100)").selectExpr("doc_id as item_id", "text")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(3, 1, None), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for docs in (documents, documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, str(tmp_path)).columns == documents.columns
    clean = corpus_pipeline.without_benchmark(spark, documents, str(tmp_path))
    assert {r.doc_id for r in documents.exceptAll(clean).collect()} == {7}
    single = corpus_pipeline.one_of_near_copies(spark, documents, str(tmp_path))
    assert single.where("doc_id = 5").count() == 1 and single.where("doc_id between 60 and 99").count() == 0
    own = "Quite another text that stands under a number already given"
    odd = [(1, "A text that occurs here twice, word for word the same"), (1, own), (None, "A text without any number at all, found nowhere else"), (None, own + " twice"), (1, own)]
    rows = spark.createDataFrame([(*r, None, None, None, None, None) for r in odd], DOCS)
    kept = corpus_pipeline.one_of_near_copies(spark, rows, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted({(text, k) for k, text in odd})
    tokens = corpus_pipeline.as_tokens(spark, documents, "")
    assert tokens.where("size(ids) = 0").count() == 2
    assert {(r.doc_id, r.decoded) for r in tokens.collect()} == {(r.doc_id, r.text or "") for r in documents.collect()}
