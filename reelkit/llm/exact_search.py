"""Exact nearest vectors by inner product, read from sorted lists without random access.

Each component of the vectors is a sorted list.  A query reads its lists
sequentially, from the end where they add most to its score.  A vector's read
entries give a lower bound of its score (each unread entry is at least its
list's smallest) and an upper bound (it is at most the last one read).  A query
stops when few vectors can still beat its k-th best lower bound; only their
scores are worked out.

Vectors and queries are dealt into blocks, and each pair of blocks is one small
task.  All queries of a block read in step, so one pair of matrix products
gives their bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.llm.scratch import stored

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 512
# Shares of the lists read before bounds are compared.
DEPTHS = (1 / 16, 1 / 4, 1 / 2, 1)
# A query stops reading once at most this many times k vectors are left.
FEW = 16
# Whole numbers up to here are exact as 64-bit floats.
_EXACT = 1 << 53


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


class SortedLists:
    """One sorted list per component of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """What is known of each vector after ``depth`` entries of every list: least and greatest values.

        The first half of the columns is for lists read from their largest
        value down, to be multiplied with positive query components; the second
        half for lists read upwards, for negative ones.
        """
        least, greatest = [], []
        n = len(self.vectors)
        for read, last, far in (
            (self.order[n - depth :], self.sorted[n - depth], self.sorted[0]),
            (self.order[:depth], self.sorted[depth - 1], self.sorted[-1]),
        ):
            for known, unread in ((greatest, last), (least, far)):
                values = np.broadcast_to(unread, self.vectors.shape).copy()
                np.put_along_axis(values, read, np.take_along_axis(self.vectors, read, axis=0), axis=0)
                known.append(values)
        return np.hstack(least), np.hstack(greatest)


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query row, vector rows, scores) of each query's ``k`` best vectors of the block, ties to smaller ids.

    ``own`` are the queries' ids; a vector with the same id is passed over.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    if int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * width < _EXACT:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    lists = SortedLists(vectors)
    signs = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    reading = np.arange(len(queries))
    nothing = np.iinfo(np.int64).min
    for share in DEPTHS:
        depth = max(1, int(len(vectors) * share))
        least, greatest = lists.read(depth)
        itself = own[reading][:, None] == ids[None, :]
        low = np.where(itself, nothing, signs[reading] @ least.T)
        high = np.where(itself, nothing, signs[reading] @ greatest.T)
        at = max(len(vectors) - k, 0)
        floor = np.partition(low, at, axis=1)[:, at]
        able = (high >= floor[:, None]) & ~itself
        stops = (able.sum(axis=1) <= FEW * k) | (depth == len(vectors))
        for row, left in zip(reading[stops], able[stops]):
            rows = np.flatnonzero(left)
            score = (vectors[rows] @ queries[row]).astype(np.int64)
            best = np.lexsort((ids[rows], -score))[:k]
            yield row, rows[best], score[best]
        reading = reading[~stops]
        if not len(reading):
            return


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers
    without nulls; scores must fit into 64 bits.  Ties go to the smaller id.
    Vectors with the query's own id are passed over; a query with fewer than
    ``k`` others gets them all.  Missing components of shorter vectors count as
    0.  Repeated rows of ``vectors`` take a rank each; of queries that share an
    id the one with the largest vector is asked.
    """
    # No query can list more than k copies of one vector, its own row aside.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    vectors = vectors.select("vec_id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    vectors = stored(vectors.where("vec_id IS NOT NULL").drop("copy"), "vectors")
    queries = stored(queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("vector").alias("vector")), "queries")
    blocks, groups = -(-vectors.count() // BLOCK_VECTORS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        )

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        own, ids = asked["vec_id"].to_numpy(), there["vec_id"].to_numpy()
        found = [(own[:0], ids[:0], ids[:0])]
        if len(own) and len(ids):
            for row, rows, score in search_block(_matrix(asked["vector"]), own, _matrix(there["vector"]), ids, k):
                found.append((np.full(len(rows), own[row]), ids[rows], score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    found = (
        dealt(queries, "group", groups, "block", blocks)
        .groupBy("block", "group")
        .cogroup(dealt(vectors, "block", blocks, "group", groups).groupBy("block", "group"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark, data_dir: str) -> DataFrame:
    """The five vectors nearest to every 50th row of ``embeddings``, in steps of 1/256.

    Null vectors and those with null or non-finite components take no part.
    """
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite).select("vec_id", steps.alias("vector"))
    return nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"))
