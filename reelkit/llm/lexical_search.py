"""Ranked lexical search turned round: documents stream past an index of the queries.

The items to search for are few next to the documents.  Their terms form an
inverted index that every executor holds; each document's term counts run
through it and score all items at once, and every task keeps a bounded heap of
its best documents per item.  Nothing of the corpus is indexed or shuffled but
those heaps, which are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.llm.scratch import stored
from reelkit.llm.words import WordRule, signed, slices, spans, split_words

# Term entries of the items in one broadcast index; more items are searched in several passes.
INDEX_ENTRIES = 1_000_000
# Score cells and index entries that a task works on at once.
CELLS = 4 << 20
# Heaps of this many groups of tasks are merged before the last merge.
MERGE_GROUPS = 32

_TERMS = WordRule([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], fold_case=True)
_NO_ID = np.iinfo(np.int64).max


@dataclass
class ItemIndex:
    """Items by term: ``items[starts[t]:starts[t + 1]]`` hold term ``t``, ``times`` as often."""

    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray
    n_items: int

    @classmethod
    def of(cls, term: np.ndarray, item: np.ndarray, times: np.ndarray) -> ItemIndex:
        order = np.argsort(term, kind="stable")
        terms, counts = np.unique(term, return_counts=True)
        return cls(terms, np.concatenate([[0], np.cumsum(counts)]), item[order], times[order], int(item.max()) + 1)

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's number of terms, and (text, indexed term, times) of the terms it shares with any item."""
        words = split_words(texts, _TERMS)
        hashes = signed(words.hashes)
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        shared = self.terms[term] == hashes
        text = np.repeat(np.arange(len(texts)), words.counts)
        cells, times = np.unique(text[shared] * len(self.terms) + term[shared], return_counts=True)
        return words.counts, *np.divmod(cells, len(self.terms)), times


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), _TERMS)
        item = pa.array(np.repeat(np.arange(len(batch)), words.counts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(item), pa.array(signed(words.hashes))], ["item_id", "term"]
        )


def _statistics(documents: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms with repeats, and documents per indexed term."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, some, length = np.zeros(len(index.value.terms), np.int64), 0, 0
        for batch in slices(batches, "text"):
            n, _, term, _ = index.value.counts(batch.column("text"))
            holding += np.bincount(term, minlength=len(holding))
            some, length = some + int((n > 0).sum()), length + int(n.sum())
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *at.tolist()], pa.int64()), pa.array([some, length, *holding[at].tolist()], pa.int64())],
            ["term", "n"],
        )

    # At most one row for each indexed term reaches the driver.
    sums = documents.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term, n = (sums[c].to_numpy() for c in ("term", "n"))
    found = np.zeros(len(index.value.terms) + 2, np.int64)
    found[term + 2] = n
    return int(found[0]), int(found[1]), found[2:]


def _cell_sums(cells: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact 64-bit sums per cell; halves are added apart, as floats hold 53 bits."""
    high = np.bincount(cells, weights=values >> 24, minlength=size).astype(np.int64)
    return (high << 24) + np.bincount(cells, weights=values & 0xFFFFFF, minlength=size).astype(np.int64)


class _Heaps:
    """The ``k`` best documents of each item so far."""

    def __init__(self, n_items: int, k: int):
        self.k, self.floor = k, np.ones(n_items, np.int64)
        self.item = self.score = self.doc = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.floor)
        item, score, doc = (
            np.concatenate(x) for x in ((self.item, item), (self.score, scores[row, item]), (self.doc, docs[row]))
        )
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.k]
        self.item, self.score, self.doc = item[rank < self.k], score[kept], doc[kept]
        last = rank == self.k - 1
        self.floor[item[last]] = score[order][last]


def _best_documents(documents: DataFrame, index, weights: np.ndarray, some: int, length: int, k: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        heaps = _Heaps(items.n_items, k)
        postings = np.diff(items.starts)
        for batch in slices(batches, "text"):
            n, text, term, times = items.counts(batch.column("text"))
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            norm = 75 + (25 * n * some) // max(length, 1)
            value = weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * norm[text]))
            # Rows of scores for as many texts at once as fit into CELLS.
            work = np.cumsum(np.bincount(text, weights=postings[term], minlength=len(n)) + items.n_items)
            first = 0
            while first < len(n):
                done = work[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(work, done + CELLS, side="right")))
                at = slice(*np.searchsorted(text, [first, last]))
                entry = spans(items.starts[term[at]], postings[term[at]])
                cell = np.repeat(text[at] - first, postings[term[at]]) * items.n_items + items.items[entry]
                scores = _cell_sums(cell, np.repeat(value[at], postings[term[at]]) * items.times[entry], (last - first) * items.n_items)
                heaps.add(scores.reshape(-1, items.n_items), ids[first:last])
                first = last
        yield pa.RecordBatch.from_arrays(
            [pa.array(heaps.item), pa.array(heaps.doc, mask=heaps.doc == _NO_ID), pa.array(heaps.score)],
            ["item", "doc_id", "score"],
        )

    return documents.select("doc_id", "text").mapInArrow(run, "item long, doc_id long, score long")


def _merged(heaps: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for the terms of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` (a long) and ``text``, ``items`` has ``item_id``
    and ``text``.  Terms are runs of ASCII letters, digits and all characters
    beyond ASCII, in lower case (A-Z only); null and empty texts have none.
    Scores are BM25 in whole numbers: rare terms weigh more, repeats saturate
    and long documents count less.

    Only scores above 0 are listed, so an item without known terms has no
    rows.  Equal scores rank by ``doc_id``, null last.  Repeated rows of
    ``items`` count once; rows that share an ``item_id`` but not the text are
    one item with all their terms.  Repeated documents take a rank each.
    """
    spark = documents.sparkSession
    key = items.schema["item_id"].dataType.simpleString()
    terms = items.select("item_id", "text").distinct().mapInArrow(_item_terms, f"item_id {key}, term long")
    terms = stored(terms.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times")), "item_terms")
    parts = -(-terms.count() // INDEX_ENTRIES)
    found = None
    for part in range(parts):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        if not len(own):
            continue
        named = own["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        arrays = (own["term"].to_numpy(), named.indices.to_numpy().astype(np.int64), own["times"].to_numpy())
        index = spark.sparkContext.broadcast(ItemIndex.of(*arrays))
        some, length, holding = _statistics(documents, index)
        weights = np.array([math.floor(1000 * math.log((2 * some + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        names = spark.createDataFrame(
            pa.table({"item": pa.array(range(len(named.dictionary)), pa.int64()), "item_id": named.dictionary}), f"item long, item_id {key}"
        )
        heaps = _best_documents(documents, index, weights, some, length, k)
        groups = _merged(heaps.withColumn("group", F.spark_partition_id() % MERGE_GROUPS), k, "item", "group")
        best = _merged(groups, k, "item").join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], f"item_id {key}, rank int, doc_id long, score long")
    return found


def search_benchmark_items(spark, data_dir: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item."""
    read = spark.read.parquet
    return ranked_search(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/benchmark.parquet"))
