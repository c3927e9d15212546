"""Turns a raw text corpus into packed training sequences.

Documents go through the stages in order: low-quality texts are dropped, one
text of each group of near copies stays, texts that give away benchmark items
are dropped, secrets are blanked out, and what is left is packed into
sequences.  Each stage is written as Parquet before the next one reads it, so
a stage that fails can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.decontaminate import benchmark_overlap, contaminated
from reelkit.llm.near_dedup import near_duplicates
from reelkit.llm.packing import pack_documents
from reelkit.llm.quality import judge_quality
from reelkit.llm.scratch import join_small, stored
from reelkit.llm.secrets import find_secrets, redact
from reelkit.llm.token_counts import tokenizer_file


def _document_id():
    """``doc_id``, or a number made from the text where it is missing.

    Made-up ids lie above 2**62, so that among copies a document with an id of
    its own comes first.
    """
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def _with_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _document_id())


def _chosen(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose id is (left_semi) or is not (left_anti) in the stored ``ids``."""
    rows = docs.select(_document_id().alias("doc_id"), F.struct("*").alias("document"))
    return join_small(rows, ids, "doc_id", how).select("document.*")


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``rejected``; rows that share an id share their fate."""
    return _chosen(docs, stored(rejected.select("doc_id").distinct(), name), "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a proven cutoff of their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, judge_quality(_with_ids(docs), labels).where("NOT kept"), "low_quality")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group (similarity 0.8).

    Of rows that repeat both id and text one stays.
    """
    groups = stored(near_duplicates(_with_ids(docs), percent=80), "near_duplicates")
    left = _without(docs, groups.where("NOT kept"), "near_copies")
    again = stored(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    if again.isEmpty():
        return left
    repeated = _chosen(left, again, "left_semi").dropDuplicates(["doc_id", "text"])
    return _chosen(left, again, "left_anti").unionByName(repeated)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up at least 5%."""
    overlap = benchmark_overlap(_with_ids(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, overlap.where(contaminated()), "contaminated")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out secrets inside the texts; every document stays."""
    known = _with_ids(docs.withColumn("own_id", F.col("doc_id")))
    return redact(known, find_secrets(known)).withColumn("doc_id", F.col("own_id")).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of every document's tokens in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
