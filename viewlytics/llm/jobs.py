"""Ready-made jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.llm import bpe, chat, classifier, html, licenses, merkle, pii, quality, shards, simhash, urls
from viewlytics.llm.decontaminate import leaked_texts, text_key
from viewlytics.llm.hard_negatives import hard_negatives
from viewlytics.session import stored

#: Example rules of the URL filter: country and language sections may be treated unlike their domain.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether it is worth keeping."""
    docs = table(spark, folder, "documents")
    model = quality.train_line_model(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", quality.quality(F.col("text"), model).alias("q")).select("doc_id", "q.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group of near copies."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in documents, with the closest match."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards of nearly equal bytes."""
    placed = shards.shard_documents(table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article's text of every web page."""
    pages = table(spark, folder, "pages")
    text = html.main_text(F.col("html"), html.train_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def formatted_digest(turns: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: digests of their turns and of the masked text."""
    done = chat.format_conversations(turns)
    text = chat.masked_text(F.col("formatted"), F.col("loss"))
    return done.select(
        "conv_id", chat.turns_digest(F.col("formatted")).alias("turns"), text.alias("loss_text"), F.length("formatted").alias("size")
    ).select(
        "conv_id", "turns.n_turns", "turns.turns_sha256", F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), F.col("size").cast("long").alias("formatted_chars"),
    )


def token_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    docs = table(spark, folder, "documents")
    coded = docs.select("doc_id", bpe.bpe_encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
                        F.sha2(bpe.bpe_decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row for each pair."""
    docs = table(spark, folder, "documents")
    leaks = stored(leaked_texts(docs, table(spark, folder, "benchmark")), "leaked-texts")
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(leaks, "text_key").drop("text_key")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, plain or disguised."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", pii.personal_data(F.col("text")).alias("p")).select("doc_id", "p.*")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = F.array(*map(F.lit, pii.KINDS))
    key = lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"])
    both = F.transform(
        F.array_sort(F.transform(F.concat("plain", "disguised"), lambda s: F.struct(key(s).alias("key"), s.alias("span")))), lambda x: x["span"]
    )
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(_span_list(F.col("plain")).cast("binary"), 256).alias("base_sha256"), _span_list(both).alias("spans"))


def received_documents(docs: DataFrame) -> DataFrame:
    """Checks documents as ``received`` (a second text column) against the manifest of those sent.

    There is a tree for each language.  Every row gets its digest, its
    language's root, the manifest's root, a digest of its proof, the root that
    the received row leads to, and whether that is the manifest's.  Repeated
    ids are leaves of their own; an empty table gives no rows.
    """
    digest = lambda text: merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    rows = docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), digest("text").alias("digest"), digest("received").alias("got")
    )
    manifest = merkle.build_manifest(rows, "doc_id")
    proof = merkle.proofs(manifest)
    return proof.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), F.sha2(F.col("path").cast("binary"), 256).alias("proof_sha256"),
        merkle.folded_root(F.col("got"), proof).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good; a quarter of the documents, by their id, is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = table(spark, folder, "documents")
    model = classifier.train_quality_model(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row (by vec_id) of ``embeddings``, scored in steps of 1/256.

    Rows with a component that isn't finite take no part.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = embeddings.where(finite).select(F.col("vec_id").alias("id"), "label", steps.alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
