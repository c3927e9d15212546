"""Token counts of whole texts without shuffling a single pre-token.

Counts are looked up in two tiers on the map side.  The first is a compact
table of the corpus's most frequent pieces of text and their numbers of
tokens, broadcast once.  What it misses is encoded by the tokenizer and kept
in the worker's own cache.  The table only saves time: any text gives the same
count with or without it.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.pretokens import PieceEncoder, worker_encoder
from reelkit.llm.words import slices

# Pieces in the table.  Tasks count up to four times as many at once.
FREQUENT_PIECES = 50_000
# Longer pieces are rare and would only weigh the table down.
LONGEST_PIECE = 32


def frequent_lengths(documents: DataFrame, tokenizer_path: str) -> dict[str, int]:
    """Token counts of the pieces that occur most often in the texts.

    Every task counts the pieces of its own texts and hands on its most
    frequent ones; Spark adds up these short lists, and only the table itself
    reaches the driver.
    """

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = worker_encoder(tokenizer_path), Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                seen.update([p for p in encoder.pieces(text or "") or [] if len(p) <= LONGEST_PIECE])
                if len(seen) > 4 * FREQUENT_PIECES:
                    seen = Counter(dict(seen.most_common(2 * FREQUENT_PIECES)))
        # A piece seen once in a task saves nothing there.
        top = [(p, n) for p, n in seen.most_common(FREQUENT_PIECES) if n > 1]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    lists = documents.select("text").mapInArrow(tally, "piece string, n long")
    total = lists.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT_PIECES)
    encoder = PieceEncoder(tokenizer_path)
    return {row.piece: encoder.count(row.piece) for row in total.select("piece").collect()}


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row.

    Counts equal those of the tokenizer library without added begin and end
    tokens, truncation or padding; a special token's string inside a text
    counts as that token.  Null and empty texts have no bytes and no tokens.
    """
    known = documents.sparkSession.sparkContext.broadcast(frequent_lengths(documents, tokenizer_path))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        encoder.known = known.value
        for batch in slices(batches, "text"):
            counts = [encoder.count(text) if text else 0 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    docs = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark, data_dir: str) -> DataFrame:
    """Byte-level BPE token counts of the whole ``documents`` table."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_counts(documents, tokenizer_file("byte_bpe_50k.json"))
