"""The per-text helpers against brute force, on texts that the tests make up."""

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from viewlytics.llm import bpe, chat, decontaminate, html, pii, quality, simhash


def test_repeated_words_match_window_count():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_viterbi_finds_the_best_labels():
    rng = random.Random(2)
    for _ in range(200):
        scores, stay = [rng.gauss(0, 1) for _ in range(rng.randint(1, 7))], rng.gauss(0, 1)

        def value(labels):
            signs = [1 if x else -1 for x in labels]
            return sum(a * s for a, s in zip(signs, scores)) + stay * sum(a * b for a, b in zip(signs, signs[1:]))

        n = len(scores)
        best = max(value([k >> i & 1 for i in range(n)]) for k in range(1 << n))
        assert value(quality.viterbi(scores, stay)) == pytest.approx(best)


def test_line_model_tells_held_out_lines_apart():
    rng = random.Random(3)

    def text(good):
        word = lambda: "".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8)))
        line = lambda: " ".join(word() + ("" if good else "###") for _ in range(12)) + ("." if good else "")
        return "\n".join(line() for _ in range(8))

    labels = [k % 3 > 0 for k in range(200)]
    texts = [text(x) for x in labels]
    model = quality.fit_lines(texts[:100], labels[:100])
    assert [quality.judge_text(t, model)[-1] for t in texts[100:]] == labels[100:]
    assert quality.fit_lines([], []) == quality.ALL_CONTENT


@pytest.mark.parametrize("text", [None, "", " \n\t ", "one two", "a" * 100_000])
def test_short_and_odd_texts_are_not_kept(text):
    assert quality.judge_text(text, quality.ALL_CONTENT)[-1] is False


def test_fingerprint_of_long_text_does_not_depend_on_blocks(monkeypatch):
    text = " ".join(str(k % 977) for k in range(3000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.fingerprint(text) == whole
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("letters", ["ab", "aeinrst", "0123456789", "-=*", "é漢😀", " \n", "ab <|endoftext|>"])
def test_bpe_equals_the_tokenizers_library(letters):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, library, rng = bpe.pieces(path), Tokenizer.from_file(path), random.Random(4)
    for size in (0, 1, 50, 3000, 20_000):
        text = "".join(rng.choice(letters) for _ in range(size)) + "x<|endoftext|>"
        ids = np.frombuffer(known.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert known.decode(ids) == text


def plain_spans(text):
    """The patterns as stated, run by the standard library."""
    digits = lambda m: re.sub(r"\D", "", m[0])
    found = [(m, 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m, 1) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
    found += [(m, 2) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    found += [(m, 3) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted((m.start(), kind, m.end()) for m, kind in found)


def test_plain_personal_data_matches_the_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@+-( )_2559") for _ in range(rng.randint(0, 45)))
        assert pii.find_plain(text) == plain_spans(text)


# Invented addresses and numbers.
@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("mail jane [at] host [dot] com now", "email", "jane [at] host [dot] com"),
        ("write to jane at host dot com now", "email", "jane at host dot com"),
        ("write to jane at example dot it now", "email", "jane at example dot it"),
        ("write to 𝐣𝐚𝐧𝐞@𝗵𝗼𝘀𝘁.com now", "email", "𝐣𝐚𝐧𝐞@𝗵𝗼𝘀𝘁.com"),
        ("call +٤٩ ٣٠ ١٢٣٤٥٦٧ now", "phone", "+٤٩ ٣٠ ١٢٣٤٥٦٧"),
        ("jаne@hоst.com", "email", "jаne@hоst.com"),
        ("call plus four one five five five five one two three four five ok", "phone", "plus four one five five five five one two three four five"),
        ("ip one nine two dot one six eight dot one dot one.", "ip", "one nine two dot one six eight dot one dot one"),
        ("write to john at mail dot example dot com now", "email", "john at mail dot example dot com"),
        ("write to john at a.mail dot example dot co dot uk now", "email", "john at a.mail dot example dot co dot uk"),
        ("or jane at example dot nl", "email", "jane at example dot nl"),
        ("or jane@mail dot example dot dev", "email", "jane@mail dot example dot dev"),
        ("call plus 49 30 1234567", "phone", "plus 49 30 1234567"),
        ("card 4111 1111 1111 111 one", "card", "4111 1111 1111 111 one"),
        ("ip one nine two.one six eight.one.one", "ip", "one nine two.one six eight.one.one"),
    ],
)
def test_disguised_personal_data_maps_back_to_its_source(text, kind, span):
    _, found = pii.find_personal_data(text)
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in found] == [(kind, span)]
    assert span not in pii.mask_text(text)


def test_whatever_is_rewritten_has_a_hint():
    parts = ["one", "Two", "plus", " ", "  ", ".", "-", "4", "(", "]", "at", "DOT", "@", "com", "x", "\u200b", "ſix", "fıve", "\n"]  # made up
    rng = random.Random(7)
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        pii.find_disguised(text)
        plain = text.translate(pii.ALIKE)
        assert pii.HINT.search(plain.lower()) or not pii.REWRITE.search(plain)


def test_ordinary_words_are_no_personal_data():
    for text in (None, "", "Look at that dot there.", "Look at the dot in it.", "one two three", "He is at home at ten."):
        assert pii.mask_text(text) == text


def test_disguised_finds_inside_plain_ones_are_left_out():
    text = "a@b.com c [at] d.com  (at) 10.0.0.1 " * 3  # invented addresses
    plain, more = pii.find_personal_data(text)
    assert [text[a:b] for a, _, b in plain] == ["a@b.com", "10.0.0.1"] * 3
    assert more and all(not (x <= a and b <= y) for a, _, b in more for x, _, y in plain)


# Each of these is made up to cost the square of its length where a search starts anew at every character.
@pytest.mark.parametrize("part", [" ", "x [at] ", "a@", "1-", "( ", "a at b.c ", "a dot ", "a at b dot ", "\u200b"])
def test_long_monotonous_texts_are_searched_whole(part):
    text = "x [at] " + part * (400_000 // len(part)) + " jane [at] host [dot] com"
    assert "jane" not in pii.mask_text(text)


def greedy_tiles(text, item):
    """Mark the longest common run of free words, first in text, then in item, until none has five words."""
    free, tiles = (set(range(len(text))), set(range(len(item)))), []
    while True:
        best = (4, 0, 0)
        for p in range(len(text)):
            for j in range(len(item)):
                n = 0
                while p + n in free[0] and j + n in free[1] and text[p + n] == item[j + n]:
                    n += 1
                best = max(best, (n, -p, -j))
        n, p, j = best[0], -best[1], -best[2]
        if n < 5:
            return tiles
        tiles.append((p, j, n))
        free[0].difference_update(range(p, p + n))
        free[1].difference_update(range(j, j + n))


def test_tiling_equals_brute_force():
    rng, hashes = random.Random(6), decontaminate.WordHashes()
    for _ in range(150):
        text, item = [[rng.choice("ab" if rng.random() < 0.9 else "cd") for _ in range(rng.randint(5, n))] for n in (50, 25)]
        known = decontaminate.text_seeds(" ".join(item), hashes)
        seeds = decontaminate.text_seeds(" ".join(text), hashes)
        at = np.flatnonzero(np.isin(seeds, known))
        assert decontaminate.tile(at, seeds[at].view(np.int64), known.view(np.int64)) == greedy_tiles(text, item)


def test_tiling_of_repetitive_texts_is_quick():
    hashes, rng = decontaminate.WordHashes(), random.Random(7)
    item, text = (decontaminate.text_seeds(" ".join(rng.choice("ab") for _ in range(n)), hashes) for n in (600, 4000))
    start = time.time()
    decontaminate.tile(np.arange(len(text)), text.view(np.int64), item.view(np.int64))
    assert time.time() - start < 4


WEIGHTS = html.learn_weights(["<body><ul><li>menu</li></ul><article><h1>Head</h1><p>Some words here.</p></article><div>end</div></body>"])


def test_page_text_leaves_out_what_is_no_article():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><a href=/>Site</a></header>
      <div class="cookie-notice">We use cookies</div><main><h1>T &amp; x</h1><p>One <b>tw</b>o
      three.</p><aside>side</aside><form>Sign up</form><script>"</p>"</script><div class="ad">Buy</div><p>Four&nbsp;five</p></main>
      <section id="comments"><p>I liked this article very much indeed, thank you</p></section><footer>c</footer></body></html>"""
    assert html.extract_text(page, WEIGHTS) == "T & x\nOne two three.\nFour five"
    assert html.extract_text(None, WEIGHTS) == html.extract_text("<p></p>", WEIGHTS) == ""
    assert html.extract_text("only <3 text", WEIGHTS) == "only <3 text"


def test_text_around_boxes_in_the_article_is_kept():
    box = f'<div class="ad">{"buy " * 40}</div>'
    page = f"<p>before</p><article><h1>Two words</h1>{box}<p>{'text ' * 9}</p>{box}<p>The end</p></article><p>after</p>"
    assert html.extract_text(page, {"word": 2.0, "apart": -0.2}) == f"Two words\n{'text ' * 8}text\nThe end"


def test_unclosed_and_unopened_elements_keep_the_text():
    page = "<article>" + "<div><p>word<a>" * 50_000 + "</b></li>" * 50_000 + "</article><p>after"
    assert html.extract_text(page, WEIGHTS).split() == ["word"] * 50_000


def test_chat_turn_reads_back():
    text = "<|user|>\n\\<|end|>\n\\\\ <\\|"  # made up to look like marks
    turns = pa.table({"conv_id": [1, 1], "role": ["user", None], "text": [text, None]})
    assert chat.read_back(next(chat.assemble(turns)).column("formatted")[0].as_py()) == [("user", text), ("", "")]


LONG = "Many words of an article. " * 5


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<div class="layout with-sidebar"><main><p>{LONG}</p></main><div class="sidebar">Ten more links</div></div>', LONG.strip()),
        (f'<div class="content-sidebar-wrap"><article>{LONG}</article></div>', LONG.strip()),
        (f'<article><header class="entry-header"><h1>Title</h1></header>{LONG}</article>', f"Title\n{LONG.strip()}"),
        (f"<article>{LONG}</article><p>{'between ' * 20}</p><article>Second part</article>", f"{LONG.strip()}\nSecond part"),
        (f'<form id="page"><nav>menu</nav><article>{LONG}</article></form>', LONG.strip()),
        (f'<article>{LONG}</article><div class="related"><article>Another page</article></div>', LONG.strip()),
        (f'<body><div class="with-sidebar"><p>{LONG}</p><div class="sidebar">links</div></div></body>', LONG.strip()),
        (f'<article>{LONG}<form>Your name</form><div class="ad">Buy this</div><p>The end</p></article>', f"{LONG.strip()}\nThe end"),
    ],
)
def test_layouts_keep_the_whole_article_and_nothing_else(page, text):
    assert html.extract_text(page, WEIGHTS) == text


def test_the_stretch_scores_most_of_all():
    rng = random.Random(6)
    weights = {"word": 1.0, "apart": -0.1, "p": -1.5, "div": -3.0}
    for _ in range(30):
        words = [" ".join(f"w{k}.{j}" for j in range(rng.randint(1, 6))) for k in range(7)]
        tags = [rng.choice(["p", "div"]) for _ in words]
        page = "".join(f"<{tag}>{text}" for tag, text in zip(tags, words))
        score = lambda a, b: sum(len(words[k].split()) for k in range(a, b)) + sum(weights[tags[k]] for k in range(a + 1, b))
        most = max(score(a, b) for a in range(7) for b in range(a + 1, 8))
        kept = html.extract_text(page, weights).split("\n")
        first = words.index(kept[0])
        assert kept == words[first : first + len(kept)] and score(first, first + len(kept)) == pytest.approx(most)


@pytest.mark.parametrize("most", [2**31 - 1, 90])
def test_roles_and_texts_read_back_from_small_slices(monkeypatch, most):
    monkeypatch.setattr(chat, "SLICE", 7)
    monkeypatch.setattr(chat, "MOST_BYTES", most)
    # made up to look like marks and escapes
    parts = ["a<", "|>\n", "<|end|>\n", "\\", "<", "|", "é", "\n", "", "x"]
    rng = random.Random(9)
    said = [(k // 2, "".join(rng.choices(parts, k=2)), "".join(rng.choices(parts, k=4))) for k in range(40)]
    table = pa.table({"conv_id": [x[0] for x in said], "role": [x[1] for x in said], "text": [x[2] for x in said]})
    done = [row for batch in chat.assemble(table) for row in batch.to_pylist()]
    assert [row["conv_id"] for row in done] == list(range(20))
    assert [(row["conv_id"], *turn) for row in done for turn in chat.read_back(row["formatted"])] == said
    if most == 90:
        with pytest.raises(ValueError):
            list(chat.assemble(pa.table({"conv_id": [1], "role": ["user"], "text": ["x" * 100]})))
