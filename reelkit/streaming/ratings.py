"""Streaming jobs over ratings and reviews, and online models updated per micro-batch.

Online models (streaming k-means, incremental regression) keep their state
as a small table per batch id: a micro-batch reads the state of the batch
before it and writes its own.  A replayed batch therefore recomputes the
same state instead of training twice.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions.stats import student_t_two_sided
from reelkit.functions.text import words
from reelkit.operators.current import is_valid_rating
from reelkit.plans.ratings import merge_ratings, read_merged
from reelkit.streaming.common import BatchLog, dedupe_events, run_available


# ---------------------------------------------------------------- ratings

def ingest_rating_files(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Merge each micro-batch of new rating files into the current-ratings table.

    Invalid rows go to ``quarantine`` (one folder per batch).  The merge is
    idempotent, so a replayed batch and any file order give the same table.
    It rewrites only the parts of the table that hold the batch's members.
    """
    spark = stream.sparkSession
    bad = BatchLog(spark, quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        bad.writer()(batch.where(~F.coalesce(is_valid_rating(), F.lit(False))), batch_id)
        merge_ratings(spark, table, batch)
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    return read_merged(spark, table)


def welch_from_sums(a, b) -> tuple:
    """Welch's t-test from per-group (n, sum, sum of squares); NULLs where undefined."""

    def parts(g):
        if g is None or not g["n"]:
            return 0, None, None
        n, mean = g["n"], g["s"] / g["n"]
        var = (g["ss"] - g["s"] * g["s"] / n) / (n - 1) if n > 1 else None
        return n, mean, var

    na, ma, va = parts(a)
    nb, mb, vb = parts(b)
    t = df = p = None
    if va is not None and vb is not None and (va / na + vb / nb) > 0:
        se2 = va / na + vb / nb
        t = (ma - mb) / math.sqrt(se2)
        df = se2 * se2 / ((va / na) ** 2 / (na - 1) + (vb / nb) ** 2 / (nb - 1))
        p = student_t_two_sided(t, df)
    return na, nb, ma, mb, t, df, p


def welch_ab_test(stream: DataFrame, work: str) -> DataFrame:
    """Running Welch t-test of ratings, even member ids against odd ones.

    Each micro-batch updates per-group count, sum and sum of squares (a
    complete-mode streaming aggregate of two rows) and appends the test on
    all ratings so far; the final row is the last batch's.
    """
    r = stream.where(F.col("rating").isNotNull() & ~F.isnan("rating") & F.col("rating").between(0.5, 5.0))
    g = r.groupBy((F.pmod(F.col("user_id"), F.lit(2)) == 0).alias("is_a")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("ss")
    )
    log = BatchLog(stream.sparkSession, f"{work}/tests")

    def test(batch: DataFrame, batch_id: int) -> DataFrame:
        # The complete-mode aggregate holds at most two rows, one per group.
        groups = {r["is_a"]: r for r in batch.collect()}
        out = welch_from_sums(groups.get(True), groups.get(False))
        return batch.sparkSession.createDataFrame(
            [out], "n_a BIGINT, n_b BIGINT, mean_a DOUBLE, mean_b DOUBLE, t DOUBLE, df DOUBLE, p_value DOUBLE"
        )

    run_available(g.writeStream.outputMode("complete").foreachBatch(log.writer(test)), f"{work}/checkpoint")
    rows = log.read("n_a BIGINT, n_b BIGINT, mean_a DOUBLE, mean_b DOUBLE, t DOUBLE, df DOUBLE, p_value DOUBLE")
    last = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, "batch_id").drop("batch_id")


def online_rating_regression(stream: DataFrame, genome: DataFrame, dim: int, work: str,
                             step: float = 0.05, reg: float = 1e-4) -> DataFrame:
    """Linear model of rating on a film's genome vector, one gradient step per micro-batch.

    ``genome`` is a static (movie_id, vec) table.  A batch's ratings are first
    summed per film, so a film's vector is read once however often it was
    rated.  The gradient of the batch's mean squared error is a distributed
    vector sum; the weights (d + 1 numbers) are the state kept per batch id.
    """
    spark = stream.sparkSession
    state = BatchLog(spark, f"{work}/weights")
    rated = stream.where(is_valid_rating()).select("movie_id", "rating")

    def update(batch: DataFrame, batch_id: int) -> DataFrame:
        prev = [b for b in state.batches() if b < batch_id]
        if prev:
            w = np.asarray(spark.read.parquet(f"{state.root}/batch_id={prev[-1]}").collect()[0]["w"])
        else:
            w = np.zeros(dim + 1)
        current = w.copy()

        def partial_gradient(batches):
            g, n = np.zeros(dim + 1), 0
            for pdf in batches:
                if len(pdf):
                    x = np.hstack([np.vstack(pdf["vec"].to_numpy()), np.ones((len(pdf), 1))])
                    g += x.T @ (pdf["n"].to_numpy() * (x @ current) - pdf["total"].to_numpy())
                    n += int(pdf["n"].sum())
            yield pd.DataFrame({"g": [g.tolist()], "n": [n]})

        films = batch.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        parts = films.join(genome, "movie_id").select("vec", "n", "total").mapInPandas(partial_gradient, "g array<double>, n long")
        tot = parts.agg(Summarizer.sum(array_to_vector("g")).alias("g"), F.sum("n").alias("n")).select(
            vector_to_array("g").alias("g"), "n").collect()[0]
        if tot["n"]:
            g = np.asarray(tot["g"]) / tot["n"]
            w = w - step * (g + reg * np.r_[w[:-1], 0.0])
        return spark.createDataFrame([([float(v) for v in w],)], "w array<double>")

    run_available(rated.writeStream.foreachBatch(state.writer(update)), f"{work}/checkpoint")
    last = state.batches()[-1]
    return spark.read.parquet(f"{state.root}/batch_id={last}")


# ---------------------------------------------------------------- member clusters

def streaming_kmeans(stream: DataFrame, work: str, k: int = 5, decay: float = 0.9, seed: int = 1) -> DataFrame:
    """Centres of member activity profiles, updated per micro-batch with decay.

    A member's profile in a batch is log(1 + count) of each event type.  Per
    batch: assign profiles to the nearest centre, then move each centre to
    the weighted mean of its decayed past weight and the batch's members
    (the decay also shrinks the divisor, so a centre stays a weighted mean).
    """
    spark = stream.sparkSession
    types = ["login", "browse", "search", "play", "pause", "seek", "rate", "stop", "logout"]
    state = BatchLog(spark, f"{work}/centres")
    ev = dedupe_events(stream).where(F.col("user_id").isNotNull())

    def update(batch: DataFrame, batch_id: int) -> DataFrame:
        prof = batch.groupBy("user_id").pivot("event_type", types).count().na.fill(0)
        prof = prof.select("user_id", F.array(*[F.log1p(F.col(t).cast("double")) for t in types]).alias("x")).cache()
        prev = [b for b in state.batches() if b < batch_id]
        if prev:
            rows = spark.read.parquet(f"{state.root}/batch_id={prev[-1]}").orderBy("cluster").collect()
            c = np.vstack([np.asarray(r["centre"]) for r in rows])
            wgt = np.array([r["weight"] for r in rows])
        else:
            init = prof.orderBy(F.xxhash64("user_id", F.lit(seed))).limit(k).collect()
            c = np.vstack([np.asarray(r["x"]) for r in init]) if init else np.zeros((0, len(types)))
            wgt = np.zeros(len(c))
        if len(c) == 0:
            return spark.createDataFrame([], "cluster int, centre array<double>, weight double")
        cl = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in c])
        d2 = F.transform(cl, lambda ci: F.aggregate(F.zip_with(ci, "x", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
        assigned = prof.withColumn("_d", d2).withColumn("cluster", F.array_position("_d", F.array_min("_d")).cast("int") - 1)
        sums = assigned.groupBy("cluster").agg(
            Summarizer.sum(array_to_vector("x")).alias("s"), F.count(F.lit(1)).alias("m")
        ).select("cluster", vector_to_array("s").alias("s"), "m").collect()
        prof.unpersist()
        c, wgt = c.copy(), wgt * decay
        for r in sums:
            i, m, s = r["cluster"], r["m"], np.asarray(r["s"])
            c[i] = (c[i] * wgt[i] + s) / (wgt[i] + m)
            wgt[i] = wgt[i] + m
        return spark.createDataFrame(
            [(i, [float(v) for v in c[i]], float(wgt[i])) for i in range(len(c))], "cluster int, centre array<double>, weight double"
        )

    run_available(ev.writeStream.foreachBatch(state.writer(update)), f"{work}/checkpoint")
    last = state.batches()[-1]
    return spark.read.parquet(f"{state.root}/batch_id={last}")


# ---------------------------------------------------------------- reviews

def review_word_counts(stream: DataFrame, work: str, excluded: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Running lower-cased word counts; excluded words are dropped and tallied.

    Returns (word counts, dropped tally).  Word counts are a streaming
    aggregate in update mode; the latest update of each word is its total.
    """
    excluded = excluded or []
    w = stream.select(F.explode(words("text")).alias("word"))
    is_ex = F.col("word").isin(excluded) if excluded else F.lit(False)
    counts = w.groupBy(is_ex.alias("_ex"), "word").agg(F.count(F.lit(1)).alias("count"))
    log = BatchLog(stream.sparkSession, f"{work}/updates")
    run_available(counts.writeStream.outputMode("update").foreachBatch(log.writer()), f"{work}/checkpoint")
    latest = log.latest_per_key("_ex BOOLEAN, word STRING, count BIGINT", ["_ex", "word"])
    kept = latest.where(~F.col("_ex")).select("word", "count")
    dropped = latest.where(F.col("_ex")).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("dropped"))
    return kept, dropped


def review_sentiment(stream: DataFrame, lexicon: DataFrame, work: str, k: int = 10) -> DataFrame:
    """Per month, the k lexicon words with the largest occurrences times score.

    Occurrences per (month, word) are a streaming aggregate joined to the
    static lexicon; the ranking runs on the final counts.
    """
    occ = stream.select(F.date_format("ts", "yyyy-MM").alias("month"), F.explode(words("text")).alias("word"))
    matched = occ.join(F.broadcast(lexicon.select("word", "score")), "word")
    counts = matched.groupBy("month", "word", "score").agg(F.count(F.lit(1)).alias("occurrences"))
    log = BatchLog(stream.sparkSession, f"{work}/updates")
    run_available(counts.writeStream.outputMode("update").foreachBatch(log.writer()), f"{work}/checkpoint")
    latest = log.latest_per_key("month STRING, word STRING, score INT, occurrences BIGINT", ["month", "word"])
    scored = latest.withColumn("happiness", (F.col("occurrences") * F.col("score")).cast("bigint"))
    w = Window.partitionBy("month").orderBy(F.col("happiness").desc(), F.col("word").asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", "word", "occurrences", "happiness", F.col("rank").cast("int").alias("rank")
    )

