"""Finds benchmark passages in training documents by winnowing.

Both sides are cut into windows of ``WINDOW`` words.  Winnowing keeps the
smallest hash among the word k-grams of each window as its fingerprint.  Equal
windows have equal fingerprints, so every shared span of at least ``WINDOW``
words is found, while only about one word position in four has a fingerprint
to look up.  A document window whose fingerprint also occurs in the benchmark
is then compared as a whole.

Benchmark items shorter than a window are windows of their own length, and
their fingerprint is the whole item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.scratch import BROADCAST_BYTES, stored
from reelkit.llm.words import WordRule, signed, sliding_min, slices, spans, split_words

WINDOW = 13
GRAM = 8

# Words are runs of letters and digits; all bytes of non-ASCII characters count as letters.
_RULE = WordRule(
    separators=[b for b in range(128) if not chr(b).isalnum()],
    fold_case=True,
)


def _fingerprints(words, at: np.ndarray, size: int, whole: np.ndarray) -> np.ndarray:
    """Fingerprint of each window of ``size`` words that starts at ``at``."""
    if size < WINDOW:
        return whole
    last = max(0, len(words.hashes) - GRAM + 1)
    grams = words.window_hashes(np.arange(last), GRAM)
    return sliding_min(grams, WINDOW - GRAM + 1)[at]


def _item_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), _RULE)
        size = np.minimum(words.counts, WINDOW)
        for n in np.unique(size[size > 0]):
            of = np.flatnonzero(size == n)
            counts = words.counts[of] - n + 1
            at = spans(words.first[of], counts)
            whole = words.window_hashes(at, int(n))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id").take(pa.array(np.repeat(of, counts))),
                    pa.array(np.full(len(at), n, np.int32)),
                    pa.array(signed(_fingerprints(words, at, int(n), whole))),
                    pa.array(signed(whole)),
                ],
                ["item_id", "size", "fingerprint", "window"],
            )


def _matching_windows(sizes: list[int], known):
    """One row per document with the windows whose fingerprints the benchmark has.

    ``known`` broadcasts the sorted benchmark fingerprints, or is None when
    they are too many to copy; then every window is returned.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = known.value if known else None
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), _RULE)
            hits = []
            for size in sizes:
                at = spans(words.first[:-1], np.maximum(words.counts - size + 1, 0))
                whole = words.window_hashes(at, size) if size < WINDOW else None
                prints = _fingerprints(words, at, size, whole)
                if listed is not None and len(prints):
                    # Neighbouring windows mostly share a fingerprint: look each up once.
                    change = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
                    place = np.searchsorted(listed, prints[change])
                    found = listed[np.minimum(place, len(listed) - 1)] == prints[change]
                    keep = np.repeat(found, np.diff([*change, len(prints)]))
                    at = at[keep]
                hits.append((at, np.full(len(at), size), words.window_hashes(at, size)))
            at, size, window = (np.concatenate(x) for x in zip(*hits)) if hits else (np.zeros(0, np.int64),) * 3
            order = np.argsort(at, kind="stable")
            at, size, window = at[order], size[order], window[order]
            bounds = np.searchsorted(at, words.first).astype(np.int32)
            owner = np.searchsorted(words.first, at, side="right") - 1
            hit = pa.StructArray.from_arrays(
                [
                    pa.array((at - words.first[owner]).astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                    pa.array(window.astype(np.uint64).view(np.int64)),
                ],
                ["start", "size", "window"],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(bounds, hit)],
                ["doc_id", "n_words", "hits"],
            )

    return run


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items occur in each document, and which words they cover.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``.  Returns one row per document row: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a shared window) and ``items`` (sorted ids, as
    strings).  Null and empty texts have no words and share nothing.  Items
    with a null id count as hits but are not listed.
    """
    items = benchmark.select("item_id", "text")
    item_key = items.schema["item_id"].dataType.simpleString()
    windows = stored(
        items.mapInArrow(_item_windows, f"item_id {item_key}, size int, fingerprint long, window long").distinct(),
        "benchmark_windows",
    )
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    prints, known = windows.select("fingerprint").distinct(), None
    if prints.count() * 8 <= BROADCAST_BYTES:
        listed = np.array([r[0] for r in prints.collect()], np.int64).view(np.uint64)
        known = documents.sparkSession.sparkContext.broadcast(np.sort(listed)) if len(listed) else None

    docs = documents.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(
        docs.mapInArrow(
            _matching_windows(sizes, known),
            f"doc_id {key}, n_words long, hits array<struct<start int, size int, window long>>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "document_windows",
    )
    shared = (
        scanned.where(F.size("hits") > 0)
        .select("row", F.inline("hits"))
        .join(windows.select("item_id", "size", "window"), ["size", "window"])
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("start", "size")).alias("spans"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    words = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    return scanned.join(shared, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(F.array_distinct(words)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated(percent: int = 5):
    """Whether shared windows cover at least ``percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """Overlap of the whole ``documents`` table with the ``benchmark`` table."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
