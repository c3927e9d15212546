"""Splits a corpus into shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  All
documents start in one shard; a shard over its byte limit splits on the next
bit, and only that shard.  Adding documents later therefore moves only those
of shards that overflow.

Sizes are summed once per hash cell, and the directory is derived from those
sums, so splitting costs one pass over the documents and not one per bit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.scratch import join_small, stored

SHARD_BYTES = 64 << 20
HASH_BITS = 63
# Bits from the document itself; the rest tell repeated rows apart.
_CONTENT_BITS = 40
# Cells are this many bits finer than evenly filled shards would need.
_SPARE_BITS = 6


def _directory(rows: DataFrame, known: int, depth: int, limit: int) -> DataFrame:
    """The fewest bits, from ``known`` to ``depth``, at which each cell's shard fits.

    A shard of one document always fits.  Cells that stay too large have no row.
    """
    cells = rows.groupBy(F.shiftrightunsigned("code", HASH_BITS - depth).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n")
    )
    bits = F.explode(F.sequence(F.lit(known), F.lit(depth)))
    above = cells.withColumn("bits", bits).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {depth} - bits)"))
    fits = (
        above.groupBy("bits", "prefix")
        .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n"))
        .where((F.col("shard_bytes") <= limit) | (F.col("n") == 1))
        .drop("n")
    )
    return above.join(fits, ["bits", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("bits", "prefix", "shard_bytes")).alias("shard")
    )


def assign_shards(documents: DataFrame, byte_limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard`` and ``shard_bytes`` for every row.

    ``shard`` is the hash prefix as a string of 0 and 1 (empty if one shard is
    enough).  No shard's texts exceed ``byte_limit`` UTF-8 bytes unless a
    single document does, which then has a shard to itself.  Null texts have
    no bytes.  Repeated rows are separate documents.
    """
    content = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _CONTENT_BITS)
    copy = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - (HASH_BITS - _CONTENT_BITS))
    rows = stored(
        documents.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.shiftleft(content, HASH_BITS - _CONTENT_BITS).bitwiseOR(copy).alias("code"),
        ),
        "document_sizes",
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    known, depth = 0, min(HASH_BITS, _SPARE_BITS + max(0, math.ceil(math.log2(max(1, total / byte_limit)))))
    done, waiting = None, rows
    while True:
        directory = stored(_directory(waiting, known, depth, byte_limit), "shard_directory")
        cell = F.shiftrightunsigned("code", HASH_BITS - depth)
        placed = join_small(waiting.withColumn("cell", cell), directory, "cell", "left").drop("cell")
        fit = placed.where("shard IS NOT NULL")
        done = fit if done is None else done.unionByName(fit)
        if depth == HASH_BITS:
            break
        waiting = stored(placed.where("shard IS NULL").drop("shard"), "oversized_cells")
        if waiting.isEmpty():
            break
        known, depth = depth + 1, min(HASH_BITS, 2 * depth)
    prefix = F.when(F.col("shard.bits") > 0, F.lpad(F.conv("shard.prefix", 10, 2), F.col("shard.bits"), "0"))
    return done.select(
        "doc_id", "n_bytes", F.coalesce(prefix, F.lit("")).alias("shard"), F.col("shard.shard_bytes").alias("shard_bytes")
    )


def write_shards(documents: DataFrame, path: str, byte_limit: int = SHARD_BYTES) -> None:
    """Write ``documents`` (unique ``doc_id``) under ``path``, one folder and file per shard."""
    shards = assign_shards(documents, byte_limit).select("doc_id", "shard")
    documents.join(shards, "doc_id").repartition("shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark, data_dir: str) -> DataFrame:
    """Shards of at most 64 MiB of text for the whole ``documents`` table."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
