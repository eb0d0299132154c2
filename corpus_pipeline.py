"""From raw documents to token ids: quality, near-duplicates, benchmark leaks, personal data, BPE.

Each stage takes (spark, documents, folder of tables) and works on all that
the one before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.llm import bpe, pii, quality, simhash
from viewlytics.llm.decontaminate import leaked_texts, text_key
from viewlytics.session import stored, work_location


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with enough words that are not mostly repeats or boilerplate."""
    model = quality.train_line_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality(F.col("text"), model)["kept"])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the row with the smallest id; of equal rows, one.

    Rows are told apart by id and text, so different texts under one id, or
    without an id (which counts as largest), are judged each by itself.
    """
    row = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), text_key(F.col("text"))).alias("doc_id")
    groups = simhash.near_duplicate_groups(docs.select(row, "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row")).distinct()
    return docs.withColumn("__row", row).join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = leaked_texts(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("text_key").alias("__text")).distinct()
    return docs.withColumn("__text", text_key(F.col("text"))).join(stored(leaks, "leaked-texts"), "__text", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and n_chars counted anew."""
    masked = docs.withColumn("text", pii.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    coded = docs.select("doc_id", bpe.bpe_encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", "ids", bpe.bpe_decode(F.col("ids")).alias("decoded"))


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read from there."""

    def step(docs: DataFrame, stage) -> DataFrame:
        name, function = stage
        path = work_location(spark, name.replace(" ", "-"))
        function(spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(step, STAGES, spark.read.parquet(f"{sf_dir}/documents.parquet"))
