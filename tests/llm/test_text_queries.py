"""Ready-made text jobs, column by column, against plain code; the texts are made up for the tests."""

import hashlib
import os
import random
import re
import struct
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

from viewlytics.llm import jobs

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("aeinrstÄß#$") for _ in range(rng.randint(1, 7)))
    made = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(25)]
    made += ["the same words " * 30, "line one\nline one\n \nline two\r\nline one", "a\x0bb\x0cc d\x1ce", made[3], made[3].upper(), made[4] + " x"]
    made += ["mail jane.doe@mail.example.com or +49 (30) 1234-567, host 10.0.0.256 and 192.168.1.20", "4111 1111 1111 1111 then 4111-1111-1111-1112 and 1.2.3.4.5"]
    return [*made, None, "", " \n\t", "z" * 200_000, "<|endoftext|> é́ 漢字 🎉"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(k * 3, text, "en", "s", 1) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (3, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/none/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/none/benchmark.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/none/pages.parquet")
    return path


def by_id(df):
    return {r.doc_id // 3: r for r in df.collect()}


def test_counts_of_words_symbols_and_repeats(spark, folder, texts):
    got = by_id(jobs.document_quality(spark, folder))
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set()
        repeated = len({i + d for i, w in enumerate(windows) if w in often for d in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        assert not (failed and r.kept)


def test_fingerprints_and_groups_of_near_copies(spark, folder, texts):
    prints = []
    for text in texts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) >= 3 else [" ".join(words)] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        for a in range(len(prints)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(jobs.near_duplicates(spark, folder))
    assert {k: (r.fingerprint, r.component_id // 3) for k, r in got.items()} == {k: (f"{prints[k]:016x}", group[k]) for k in range(len(prints))}


def test_sizes_and_places_of_shards(spark, folder, texts):
    got = by_id(jobs.document_shards(spark, folder))
    for k, text in enumerate(texts):
        raw = text.encode() if text is not None else None
        assert got[k]["size"] == len(raw or b"") + 1 and (raw is None or got[k].text_crc32 == zlib.crc32(raw))
    for shard in range(16):
        slots = sorted(r.slot for r in got.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.shard for r in got.values()} <= set(range(16)) and {r.law for r in got.values()} == {"bytes"}


def test_token_digests_equal_the_library(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    for k, r in by_id(jobs.token_digest(spark, folder)).items():
        ids = library.encode(texts[k] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(decoded.encode()))


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(d := re.sub("[^0-9]", "", x)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15),
}


def test_spans_of_personal_data(spark, folder, texts):
    found = 0
    for k, r in by_id(jobs.personal_data_spans(spark, folder)).items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, fits)) in enumerate(PLAIN.items()) for m in re.finditer(pattern, texts[k] or "") if fits(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == kind for s in spans) for kind in PLAIN]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        every = [(int(s.split(":")[1]), list(PLAIN).index(s.split(":")[0])) for s in r.spans.split(",") if s]
        assert every == sorted(every) and set(filter(None, listed.split(","))) <= set(r.spans.split(","))
        found += len(spans)
    assert found >= 4


def test_digests_of_conversations(spark):
    turns = [(1, 0, "user", "Hi </turn>"), (1, 1, "assistant", "<|loss|> é"), (1, 2, "assistant", None), (2, 5, "assistant", r"\### x"), (2, 1, None, "first")]
    got = {r.conv_id: r for r in jobs.formatted_digest(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2):
        mine = sorted((t, role or "", text or "") for c, t, role, text in turns if c == conv)
        said = "".join(text for _, role, text in mine if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(mine), sha("".join(f"{role}\n{text}\n" for _, role, text in mine)))
        assert (r.loss_chars, r.loss_sha256) == (len(said), sha(said)) and r.formatted_chars >= len(said)


@pytest.mark.parametrize(
    "job", [jobs.document_quality, jobs.near_duplicates, jobs.license_notices, jobs.document_shards, jobs.page_text, jobs.token_digest, jobs.url_verdicts, jobs.benchmark_leaks, jobs.personal_data_spans, jobs.document_scores]
)
def test_empty_tables_give_no_rows(spark, folder, job):
    assert job(spark, f"{folder}/none").count() == 0
