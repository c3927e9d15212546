"""Distributed matrix operators over the film-by-tag genome and factor tables.

- ``gram_matrix``: AᵀA of a tall matrix whose rows are array columns.  Each
  partition forms its partial product with NumPy; Spark sums the partials.
  Only the d x d result reaches the driver, d being the (fixed) row width.
- ``blocked_top_k``: for every left row, the k right rows of best score
  (dot product or cosine).  Rows are dealt into blocks; each pair of blocks
  meets in one task that multiplies them and keeps only k candidates per
  left row, so no pair of rows is ever written out.  A final rank filter
  merges the candidates of all blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gram_matrix(df: DataFrame, vec_col: str, dim: int) -> np.ndarray:
    """AᵀA for the rows of ``vec_col`` (arrays of length ``dim``), as a NumPy array."""

    def partial(batches):
        g = np.zeros((dim, dim))
        for pdf in batches:
            if len(pdf):
                x = np.vstack(pdf[vec_col].to_numpy()).astype(float)
                g += x.T @ x
        yield pd.DataFrame({"i": np.arange(dim, dtype=np.int32), "row": list(g)})

    parts = df.select(vec_col).mapInPandas(partial, "i int, row array<double>")
    summed = parts.groupBy("i").agg(Summarizer.sum(array_to_vector("row")).alias("s")).select(
        "i", vector_to_array("s").alias("s")
    )
    out = np.zeros((dim, dim))
    for r in summed.collect():
        out[r["i"]] = np.asarray(r["s"])
    return out


# Rows of a block: few enough for its vectors to take about 16 MB, and no more than these.
BLOCK_BYTES = 16 << 20
LEFT_ROWS, RIGHT_ROWS = 16_384, 131_072
# Scores that a task holds at a time.
SCORES = 1 << 22


def best_columns(scores: np.ndarray, k: int, run: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of all scores that may be among the ``k`` best of their row.

    The k-th largest of the maxima of short runs of columns is reached by at
    least k scores, so only runs with such a maximum are looked into.  Few
    scores are left to sort, and ties with the last place stay in.
    """
    rows, columns = scores.shape
    runs = columns // run
    if runs <= k:
        return np.nonzero(scores > -np.inf)
    maxima = scores[:, : runs * run].reshape(rows, runs, run).max(axis=2)
    least = np.partition(maxima, runs - k, axis=1)[:, runs - k]
    row, at = np.nonzero(maxima >= least[:, None])
    row, column = np.repeat(row, run), (at[:, None] * run + np.arange(run)).ravel()
    tail = np.arange(runs * run, columns)
    row = np.concatenate([row, np.repeat(np.arange(rows), len(tail))])
    column = np.concatenate([column, np.tile(tail, rows)])
    score = scores[row, column]
    some = (score >= least[row]) & (score > -np.inf)
    return row[some], column[some]


def blocked_top_k(
    left: DataFrame,
    right: DataFrame,
    k: int,
    metric: str = "dot",
    block_rows: int | None = None,
    exclude_self: bool = False,
    exclude_col: str | None = None,
) -> DataFrame:
    """(id, rank, other, score): the k best ``right`` rows for each ``left`` row.

    ``left`` has (id, vec[, exclude]) and ``right`` (id, vec); ``exclude`` is
    an optional array of right ids a left row must not get.  Ties on score go
    to the smaller right id.  With ``metric="cosine"`` rows are normalised
    first and zero rows take no part.  ``block_rows`` sets the size of blocks,
    which otherwise follows from the width of the vectors.
    """
    n_left = left.count()
    n_right, width = right.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vec")), F.lit(1))).first()
    fitting = max(1, BLOCK_BYTES // (8 * max(1, width)))
    lb = max(1, -(-n_left // (block_rows or min(LEFT_ROWS, fitting))))
    rb = max(1, -(-n_right // (block_rows or min(RIGHT_ROWS, fitting))))
    lcols = ["id", "vec"] + ([exclude_col] if exclude_col else [])
    lx = left.select(*lcols).withColumn("_lb", F.pmod(F.xxhash64("id"), F.lit(lb)))
    # Distinct names on the right keep a self-comparison unambiguous.
    rx = right.select(F.col("id").alias("rid"), F.col("vec").alias("rvec")).withColumn(
        "_rb", F.pmod(F.xxhash64("rid"), F.lit(rb))
    )
    lrep = lx.withColumn("_rb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(rb - 1).cast("long"))))
    rrep = rx.withColumn("_lb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lb - 1).cast("long"))))
    cosine = metric == "cosine"

    def score_block(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(lpdf) and len(rpdf):
            rpdf = rpdf.sort_values("rid")
            a = np.vstack(lpdf["vec"].to_numpy()).astype(float, copy=False)
            b = np.vstack(rpdf["rvec"].to_numpy()).astype(float, copy=False)
            lid, rid = lpdf["id"].to_numpy(), rpdf["rid"].to_numpy()
            banned = lpdf[exclude_col].to_numpy() if exclude_col else None
            if cosine:
                an, bn = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
                keep_l, keep_r = an > 0, bn > 0
                a, lid, an = a[keep_l], lid[keep_l], an[keep_l]
                b, rid, bn = b[keep_r], rid[keep_r], bn[keep_r]
                banned = banned[keep_l] if exclude_col else None
            finite = np.isfinite(a).all() and np.isfinite(b).all()
            step = max(1, SCORES // max(1, len(b)))
            for at in range(0, len(a) if len(b) else 0, step):
                part = slice(at, at + step)
                s = a[part] @ b.T
                if cosine:
                    s /= np.outer(an[part], bn)
                out = [] if banned is None else [x if x is not None else [] for x in banned[part]]
                if exclude_self:
                    out = [[*x, i] for x, i in zip(out or [[]] * len(s), lid[part])]
                if out:
                    row = np.repeat(np.arange(len(s)), [len(x) for x in out])
                    ids = np.concatenate([np.asarray(x, np.int64) for x in out])
                    place = np.searchsorted(rid, ids)
                    # Equal ids lie side by side, as a right id may occur more than once.
                    while len(ids):
                        there = np.flatnonzero(place < len(rid))
                        there = there[rid[place[there]] == ids[there]]
                        row, ids, place = row[there], ids[there], place[there]
                        s[row, place] = -np.inf
                        place = place + 1
                if not finite:
                    s[np.isnan(s)] = -np.inf
                row, column = best_columns(s, k)
                score = s[row, column]
                # By row; within each, the best score and then the smallest id comes first.
                order = np.lexsort((rid[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                top = (place < k) & np.isfinite(score)
                found.append((lid[part][row[top]], rid[column[top]], score[top]))
        ids, others, scores = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"id": ids.astype("int64"), "other": others.astype("int64"), "score": scores})

    cand = (
        lrep.groupBy("_lb", "_rb")
        .cogroup(rrep.groupBy("_lb", "_rb"))
        .applyInPandas(score_block, "id long, other long, score double")
    )
    w = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("other").asc())
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "id", F.col("rank").cast("int").alias("rank"), "other", "score"
    )


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The R factor with a positive diagonal, padded to a square."""
    r = np.linalg.qr(rows, mode="r")
    r = np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])
    return r * np.where(np.diag(r) < 0, -1.0, 1.0)[:, None]


def tall_qr(df: DataFrame, vec_col: str, dim: int, fan_in: int = 32) -> np.ndarray:
    """The ``dim`` x ``dim`` R factor of the rows of ``vec_col``; RᵀR is their Gram matrix.

    Each task reduces its rows to one small factor; ``fan_in`` factors at a
    time are stacked and reduced again until one is left.  Unlike the Gram
    matrix itself this keeps the rows' full precision.
    """

    def reduce(batches):
        r = np.zeros((0, dim))
        for pdf in batches:
            if len(pdf):
                r = _triangle(np.vstack([r, np.vstack(pdf["v"].to_numpy()).astype(float)]))
        if len(r):
            yield pd.DataFrame({"v": list(r)})

    factors = df.select(F.col(vec_col).cast("array<double>").alias("v"))
    parts = factors.rdd.getNumPartitions()
    factors = factors.mapInPandas(reduce, "v array<double>")
    while parts > 1:
        parts = -(-parts // fan_in)
        # A factor's rows may part ways: any grouping of rows gives the same product.
        factors = factors.repartition(parts).mapInPandas(reduce, "v array<double>")
    rows = [r["v"] for r in factors.collect()]
    return _triangle(np.array(rows)) if rows else np.zeros((dim, dim))
