"""Tag analyses: best genome tag per title and how member tags relate to ratings.

These are the site's original analyses.  The best-tag job groups by *title*
(remakes sharing a title merge), and the member-tag jobs pair every tag a
member wrote on a film with every rating the member gave that film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.operators.ranking import top_per_group, value_ranks
from reelkit.plans.report import counted
from reelkit.sources.tables import read_table, small_dimension


# ---------------------------------------------------------------- best tag per title

def best_tag_per_title(movies: DataFrame, scores: DataFrame, tags: DataFrame) -> DataFrame:
    """For each title, every joined score row whose relevance is the title's maximum.

    A rank filter (not an aggregate-and-rejoin): Spark limits each title to
    its tied best rows inside every map task before the shuffle.
    """
    joined = (
        scores.where(F.col("relevance").isNotNull())
        .join(movies.where(F.col("title").isNotNull()).select("movie_id", "title"), "movie_id")
        .join(small_dimension(tags.select("tag_id", "tag"), "genome_tags"), "tag_id")
    )
    best = top_per_group(joined, ["title"], [F.col("relevance").desc()], 1, ties=True)
    return best.select("title", "tag", F.col("relevance").alias("max_relevance"))


def top_tag_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    best = best_tag_per_title(
        read_table(spark, data_dir, "movies"),
        read_table(spark, data_dir, "genome_scores"),
        read_table(spark, data_dir, "genome_tags"),
    )
    return counted(best, "top_tag_per_title")


TOP_TAG_PER_TITLE_SQL = """
WITH j AS (
  SELECT m.title, t.tag, s.relevance
  FROM genome_scores s JOIN movies m USING (movie_id) JOIN genome_tags t USING (tag_id)
  WHERE m.title IS NOT NULL AND s.relevance IS NOT NULL
)
SELECT title, tag, relevance AS max_relevance
FROM j WHERE relevance = (SELECT max(relevance) FROM j j2 WHERE j2.title = j.title)
"""


# ---------------------------------------------------------------- tagged ratings

def pair_tags_with_ratings(movies: DataFrame, tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every tag row of a catalogued film joined to every rating of the same member and film."""
    t = tags.select("movie_id", "user_id", "tag", F.col("ts").alias("tag_ts"))
    r = ratings.select("movie_id", "user_id", "rating", F.col("ts").alias("rating_ts"))
    return (
        movies.select("movie_id", "title", "genres")
        .join(t, "movie_id")
        .join(r, ["movie_id", "user_id"])
        .select("movie_id", "user_id", "title", "genres", "tag", "tag_ts", "rating", "rating_ts")
    )


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_tags_with_ratings(
        read_table(spark, data_dir, "movies"),
        read_table(spark, data_dir, "tags"),
        read_table(spark, data_dir, "ratings"),
    )


def tagged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted(_tagged(spark, data_dir), "tagged_ratings")


TAGGED_RATINGS_SQL = """
SELECT m.movie_id, t.user_id, m.title, m.genres, t.tag, t.ts AS tag_ts, r.rating, r.ts AS rating_ts
FROM movies m JOIN tags t ON t.movie_id = m.movie_id
JOIN ratings r ON r.movie_id = t.movie_id AND r.user_id = t.user_id
"""


# ---------------------------------------------------------------- member tag ranking

def rank_member_tags(tagged: DataFrame) -> DataFrame:
    """Mean rating per (member, tag), densely ranked best-first within the member.

    Descending order puts a NaN mean first and a NULL mean last, as required.
    """
    means = tagged.groupBy("user_id", "tag").agg(F.avg("rating").alias("mean_rating"))
    w = Window.partitionBy("user_id").orderBy(F.col("mean_rating").desc_nulls_last())
    return means.withColumn("rank", F.dense_rank().over(w))


def user_tag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_member_tags(_tagged(spark, data_dir))


def user_favourite_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_member_tags(_tagged(spark, data_dir))
    return ranked.where(F.col("rank") == 1).select("user_id", "tag", "mean_rating")


def rows_at_deepest_rank(ranked: DataFrame) -> DataFrame:
    """Rows whose rank equals the largest rank of the whole table.

    The maximum is a one-row aggregate joined back by equality, so nothing is
    collected to the driver and no cross product is planned.
    """
    deepest = ranked.agg(F.max("rank").alias("_deepest"))
    return ranked.join(F.broadcast(deepest), F.col("rank") == F.col("_deepest")).drop("_deepest")


def deepest_ranked_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_member_tags(_tagged(spark, data_dir))
    return rows_at_deepest_rank(ranked).select("user_id", "tag", "mean_rating", "rank")


_USER_TAG_RANKING_CTE = """
WITH tr AS ({tagged}),
m AS (SELECT user_id, tag, avg(rating) AS mean_rating FROM tr GROUP BY user_id, tag),
ranked AS (
  SELECT user_id, tag, mean_rating,
    CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY
      CASE WHEN isnan(mean_rating) THEN 0 WHEN mean_rating IS NULL THEN 2 ELSE 1 END,
      mean_rating DESC) AS INTEGER) AS rank
  FROM m
)
""".replace("{tagged}", TAGGED_RATINGS_SQL)

USER_TAG_RANKING_SQL = _USER_TAG_RANKING_CTE + "SELECT user_id, tag, mean_rating, rank FROM ranked"
USER_FAVOURITE_TAGS_SQL = _USER_TAG_RANKING_CTE + "SELECT user_id, tag, mean_rating FROM ranked WHERE rank = 1"
DEEPEST_RANKED_USER_TAGS_SQL = (
    _USER_TAG_RANKING_CTE
    + "SELECT user_id, tag, mean_rating, rank FROM ranked WHERE rank = (SELECT max(rank) FROM ranked)"
)


# ---------------------------------------------------------------- tag ranking

def rank_tags(tagged: DataFrame) -> DataFrame:
    """Mean rating per tag with one dense rank over all tags, best first.

    The rank is computed by ``value_ranks`` over value ranges, never in a
    single partition, however many distinct tags there are.
    """
    means = tagged.groupBy("tag").agg(F.avg("rating").alias("mean_rating"))
    ranked = value_ranks(means, "mean_rating", descending=True)
    return ranked.select("tag", "mean_rating", F.col("dense_rank").alias("rank"))


def tag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_tags(_tagged(spark, data_dir))


def worst_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_at_deepest_rank(rank_tags(_tagged(spark, data_dir))).select("tag", "mean_rating", "rank")


_TAG_RANKING_CTE = """
WITH tr AS ({tagged}),
m AS (SELECT tag, avg(rating) AS mean_rating FROM tr GROUP BY tag),
ranked AS (
  SELECT tag, mean_rating,
    CAST(dense_rank() OVER (ORDER BY
      CASE WHEN isnan(mean_rating) THEN 0 WHEN mean_rating IS NULL THEN 2 ELSE 1 END,
      mean_rating DESC) AS INTEGER) AS rank
  FROM m
)
""".replace("{tagged}", TAGGED_RATINGS_SQL)

TAG_RANKING_SQL = _TAG_RANKING_CTE + "SELECT tag, mean_rating, rank FROM ranked"
WORST_TAGS_SQL = _TAG_RANKING_CTE + "SELECT tag, mean_rating, rank FROM ranked WHERE rank = (SELECT max(rank) FROM ranked)"


# ---------------------------------------------------------------- top tag correlation

def top_tag_correlation(tagged: DataFrame) -> DataFrame:
    """Sample Pearson correlation of rating with "has the most frequent tag".

    The most frequent tag is a top-1 over tag counts (ties: smallest tag),
    used as a scalar subquery rather than fetched to the driver.
    Zero spread gives NULL through ``try_divide`` instead of an error.
    """
    rows = tagged.where(F.col("tag").isNotNull() & F.col("rating").isNotNull()).select("tag", "rating")
    top_tag = (
        rows.groupBy("tag").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("tag").asc())
        .limit(1)
        .select("tag")
        .scalar()
    )
    flagged = rows.select(F.coalesce(F.col("tag") == top_tag, F.lit(False)).cast("double").alias("x"),
                          F.col("rating").alias("y"))
    stats = flagged.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("_cov"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    corr = F.when(F.col("n") >= 2, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    return stats.select(top_tag.alias("top_tag"), "n", corr.alias("correlation"))


def top_tag_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tag_correlation(_tagged(spark, data_dir))


TOP_TAG_RATING_CORRELATION_SQL = """
WITH tr AS (""" + TAGGED_RATINGS_SQL + """),
r AS (SELECT tag, rating FROM tr WHERE tag IS NOT NULL AND rating IS NOT NULL),
top AS (SELECT tag AS top_tag FROM r GROUP BY tag ORDER BY count(*) DESC, tag ASC LIMIT 1),
f AS (SELECT CASE WHEN r.tag = top.top_tag THEN 1.0 ELSE 0.0 END AS x, rating AS y FROM r, top),
s AS (SELECT count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy FROM f)
SELECT (SELECT top_tag FROM top) AS top_tag, n,
  CASE WHEN n < 2 OR sx = 0 OR sy = 0 THEN NULL ELSE c / (sx * sy) END AS correlation
FROM s
"""
