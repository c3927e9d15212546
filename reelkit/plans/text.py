"""Review and tag text jobs: counts, weights, lexicon scores, duplicates, spellings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from reelkit.functions.text import canonical_tag, space_tokens, words
from reelkit.sources.tables import read_table, small_dimension


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


# ---------------------------------------------------------------- counts

def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reviews(spark, data_dir)
    return r.select(F.explode(space_tokens("text")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


REVIEW_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM reviews) GROUP BY word
"""


def review_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs; first counted per review, then per bigram (two partial aggregates)."""
    r = _reviews(spark, data_dir).select("review_id", words("text").alias("w"))
    pairs = r.where(F.size("w") >= 2).select(
        "review_id",
        F.explode(
            F.zip_with(
                F.slice("w", 1, F.size("w") - 1), F.slice("w", 2, F.size("w") - 1), lambda a, b: F.concat(a, F.lit(" "), b)
            )
        ).alias("bigram"),
    )
    per_review = pairs.groupBy("review_id", "bigram").agg(F.count(F.lit(1)).alias("c"))
    return per_review.groupBy("bigram").agg(F.sum("c").alias("count"), F.count(F.lit(1)).alias("reviews"))


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reviews(spark, data_dir)
    n_docs = r.select(F.count(F.lit(1))).scalar()
    tf = r.select("review_id", F.explode(words("text")).alias("word")).groupBy("review_id", "word").agg(
        F.count(F.lit(1)).alias("tf")
    )
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("word", "df", F.log((n_docs + 1) / (F.col("df") + 1)).alias("idf"))
    return tf.join(idf, "word").select(
        "review_id", "word", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf")
    )


REVIEW_TF_IDF_SQL = """
WITH w AS (SELECT review_id, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM reviews),
tf AS (SELECT review_id, word, count(*) AS tf FROM w GROUP BY review_id, word),
d AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(*) AS N FROM reviews)
SELECT tf.review_id, tf.word, tf.tf, d.df, ln((n.N + 1.0) / (d.df + 1.0)) AS idf, tf.tf * ln((n.N + 1.0) / (d.df + 1.0)) AS tf_idf
FROM tf JOIN d USING (word), n
"""


def lexicon_scores(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per review: words, lexicon matches, summed score and mean score of the matches."""
    occ = reviews.select("review_id", "stars", F.explode_outer(words("text")).alias("word"))
    lex = small_dimension(lexicon.select("word", "score"), "lexicon")
    scored = occ.join(lex, "word", "left")
    return scored.groupBy("review_id", "stars").agg(
        F.count("word").alias("words"),
        F.count("score").alias("matched"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("score"),
    ).withColumn("mean_score", F.try_divide(F.col("score").cast("double"), F.col("matched")))


def review_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon_scores(_reviews(spark, data_dir), read_table(spark, data_dir, "lexicon")).select(
        "review_id", "stars", "words", "matched", "score", "mean_score"
    )


REVIEW_LEXICON_SCORES_SQL = """
WITH w AS (SELECT review_id, stars, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM reviews),
s AS (SELECT w.review_id, count(*) AS words, count(l.score) AS matched, coalesce(sum(l.score), 0) AS score
      FROM w LEFT JOIN lexicon l USING (word) GROUP BY w.review_id)
SELECT r.review_id, r.stars, coalesce(s.words, 0) AS words, coalesce(s.matched, 0) AS matched,
  CAST(coalesce(s.score, 0) AS BIGINT) AS score,
  CASE WHEN coalesce(s.matched, 0) = 0 THEN NULL ELSE s.score / s.matched END AS mean_score
FROM reviews r LEFT JOIN s USING (review_id)
"""


# ---------------------------------------------------------------- reposts and near copies

def review_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reviews(spark, data_dir).select("review_id", "user_id", "movie_id", "text", "ts")
    key = ["user_id", "movie_id", "text"]
    originals = r.groupBy(*key).agg(F.min(F.struct("ts", "review_id")).alias("_o"))
    return r.join(originals, key).select(
        "review_id",
        F.col("_o.review_id").alias("original_review_id"),
        (F.col("review_id") != F.col("_o.review_id")).alias("is_repost"),
    )


REVIEW_REPOSTS_SQL = """
SELECT r.review_id, o.orig AS original_review_id, r.review_id <> o.orig AS is_repost
FROM reviews r JOIN (
  SELECT user_id, movie_id, text, arg_min(review_id, (ts, review_id)) AS orig FROM reviews GROUP BY user_id, movie_id, text
) o USING (user_id, movie_id, text)
"""


# Universal hashing h(x) = (a * x + b) mod P over 31-bit word hashes; all
# products stay inside a signed 64-bit long.
_MERSENNE_31 = (1 << 31) - 1


def _hash_params(k: int, seed: int) -> list[tuple[int, int]]:
    import random

    rng = random.Random(seed)
    return [(rng.randrange(1, _MERSENNE_31), rng.randrange(0, _MERSENNE_31)) for _ in range(k)]


def _signature(params: list[tuple[int, int]]):
    """Min-hash signature of each row's word hashes, vectorised with NumPy per Arrow batch."""
    a = np.array([p[0] for p in params], dtype=np.int64)
    b = np.array([p[1] for p in params], dtype=np.int64)

    @pandas_udf(ArrayType(LongType()))
    def signature(h: pd.Series) -> pd.Series:
        return pd.Series([((np.asarray(x, dtype=np.int64)[:, None] * a + b) % _MERSENNE_31).min(axis=0) for x in h])

    return signature


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, bands: int = 30, rows: int = 8,
                         seed: int = 17) -> DataFrame:
    """Pairs (a < b) of documents whose word sets have Jaccard >= ``threshold``.

    Banded MinHash: each document gets ``bands * rows`` min-hashes of its word
    set, ``min((a_i * h(w) + b_i) mod P)`` over its distinct words, computed as
    one NumPy product per document on Arrow batches.  Two documents become candidates when all
    ``rows`` values of some band agree, which happens with probability
    1 - (1 - J^rows)^bands: about 0.996 at J = 0.8 and 0.002 at J = 0.3.
    Every candidate is then checked with the exact Jaccard, so no false pair
    is returned.

    Documents with one word set are compared once, as a group, and only the
    result names their pairs.  ``docs`` has columns (id, words array).
    """
    sets = docs.select("id", F.array_sort(F.array_distinct("words")).alias("s")).where(F.size("s") > 0)
    groups = sets.groupBy("s").agg(F.min("id").alias("group"))
    hashes = F.transform("s", lambda w: F.xxhash64(w).bitwiseAND(F.lit(_MERSENNE_31).cast("bigint")))
    sig = groups.select("group", _signature(_hash_params(bands * rows, seed))(hashes).alias("sig"))
    band_keys = sig.select(
        "group",
        F.posexplode(
            F.array(*[F.xxhash64(F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
        ).alias("band", "h"),
    )
    a = band_keys.select(F.col("group").alias("a"), "band", "h")
    b = band_keys.select(F.col("group").alias("b"), "band", "h")
    cand = a.join(b, ["band", "h"]).where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.lit(1).alias("_c"))
    sa = groups.select(F.col("group").alias("a"), F.col("s").alias("sa"))
    sb = groups.select(F.col("group").alias("b"), F.col("s").alias("sb"))
    alike = cand.join(sa, "a").join(sb, "b").select(
        "a", "b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"),
    ).where(F.col("jaccard") >= threshold)

    members = sets.join(groups, "s").select("group", "id").distinct()
    copied = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    alike = alike.unionByName(copied.select(F.col("group").alias("a"), F.col("group").alias("b"), F.lit(1.0).alias("jaccard")))
    return (
        alike.join(members.select(F.col("group").alias("a"), F.col("id").alias("x")), "a")
        .join(members.select(F.col("group").alias("b"), F.col("id").alias("y")), "b")
        .where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "jaccard")
    )


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _reviews(spark, data_dir).select(F.col("review_id").alias("id"), words("text").alias("words"))
    return near_duplicate_pairs(docs).select(
        F.col("a").alias("review_a"), F.col("b").alias("review_b"), "jaccard"
    )


# ---------------------------------------------------------------- tags

def canonical_tags(tags: DataFrame) -> DataFrame:
    return tags.where(F.col("tag").isNotNull()).withColumn("canon", canonical_tag("tag")).where(
        F.col("canon") != ""
    )


def tag_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    t = canonical_tags(read_table(spark, data_dir, "tags"))
    return t.groupBy(F.col("canon").alias("tag")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("tag").alias("forms"),
        F.countDistinct("user_id").alias("members"),
        F.countDistinct("movie_id").alias("movies"),
    )


def one_edit_pairs(terms: DataFrame) -> DataFrame:
    """Pairs (a < b) of distinct strings at edit distance exactly one.

    Deletion neighbourhoods turn the search into equi-joins: b is a with one
    code point removed (or the reverse), or a and b lose one code point at
    the same position and become equal (a substitution).  Work grows with
    the total length of the terms, never with the square of their number.

    The neighbourhoods are many times larger than the terms but shrink well in
    a shuffle, so Spark would take them for small; merge joins keep them from
    being gathered for a broadcast.
    """
    t = terms.select(F.col("term")).distinct()
    dels = t.select(
        "term",
        F.posexplode(
            F.expr("transform(sequence(1, length(term)), i -> concat(substring(term, 1, i - 1), substring(term, i + 1)))")
        ).alias("pos", "variant"),
    )
    # b == a minus one code point
    by_delete = dels.join(t.select(F.col("term").alias("other")).hint("merge"), F.col("variant") == F.col("other")).select(
        F.col("term").alias("x"), F.col("other").alias("y")
    )
    # same position removed from both gives the same string
    d2 = dels.select(F.col("term").alias("other"), "pos", "variant")
    by_subst = dels.join(d2.hint("merge"), ["pos", "variant"]).where(F.col("term") != F.col("other")).select(
        F.col("term").alias("x"), F.col("other").alias("y")
    )
    both = by_delete.unionByName(by_subst)
    return both.select(F.least("x", "y").alias("tag_a"), F.greatest("x", "y").alias("tag_b")).distinct()


def similar_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = canonical_tags(read_table(spark, data_dir, "tags"))
    counts = t.groupBy(F.col("canon").alias("term")).agg(F.count(F.lit(1)).alias("rows"))
    pairs = one_edit_pairs(counts)
    ca = counts.select(F.col("term").alias("tag_a"), F.col("rows").alias("rows_a"))
    cb = counts.select(F.col("term").alias("tag_b"), F.col("rows").alias("rows_b"))
    return pairs.join(ca.hint("merge"), "tag_a").join(cb.hint("merge"), "tag_b").select("tag_a", "tag_b", "rows_a", "rows_b")


def frequent_tags_approx(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Tags above ``support`` of the non-NULL tag rows.

    Candidates come from one pass of Spark's frequent-items sketch (at most
    about 1 / support of them reach the driver); their exact shares are then
    counted, and only candidates above the support are kept.
    """
    t = read_table(spark, data_dir, "tags").where(F.col("tag").isNotNull()).select("tag")
    cands = t.stat.freqItems(["tag"], support).collect()[0][0]
    total = t.select(F.count(F.lit(1))).scalar()
    if not cands:
        return t.limit(0).select("tag", F.lit(0.0).alias("share"))
    hits = t.where(F.col("tag").isin(list(cands))).groupBy("tag").agg(F.count(F.lit(1)).alias("c"))
    return hits.select("tag", (F.col("c") / total).alias("share")).where(F.col("share") > support)
