"""Ways to find films: tags that mean the same, words that mark a film, and search records."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.catalog import genre_list
from reelkit.functions.text import words
from reelkit.operators.current import current_ratings
from reelkit.operators.matrix import blocked_top_k
from reelkit.operators.ranking import top_per_group
from reelkit.plans.models import numbered
from reelkit.plans.ratings import RATINGS_UPSERT_SQL
from reelkit.plans.text import canonical_tags
from reelkit.session import run_folder
from reelkit.sources.tables import read_table

# ---------------------------------------------------------------- tags of like meaning


def tag_vectors(uses: DataFrame, size: int = 16, seed: int = 21) -> DataFrame:
    """(tag, vec): a learned vector per tag; tags put on like films get like vectors.

    ``uses`` has (movie_id, tag, members).  Films and tags are factorised
    together from how many members put which tag where, so two tags can be
    close without ever sharing a film.  Tags and vectors stay in Spark tables.
    """
    films, tags = numbered(uses, "movie_id", "film_no"), numbered(uses, "tag", "tag_no")
    rows = uses.join(films, "movie_id").join(tags, "tag").select("film_no", "tag_no", F.col("members").cast("float").alias("members"))
    model = ALS(
        rank=size, implicitPrefs=True, alpha=10.0, regParam=0.1, maxIter=15, seed=seed,
        userCol="film_no", itemCol="tag_no", ratingCol="members",
    ).fit(rows)
    return tags.join(model.itemFactors.withColumnRenamed("id", "tag_no"), "tag_no").select("tag", F.col("features").alias("vec"))


def similar_tags(uses: DataFrame, k: int = 10, least_films: int = 2) -> DataFrame:
    """(tag, rank, related_tag, similarity): the ``k`` tags closest to each tag by cosine.

    A tag on fewer than ``least_films`` films can't be told from the other tags
    of its film and takes no part.
    """
    common = uses.groupBy("tag").agg(F.countDistinct("movie_id").alias("films")).where(F.col("films") >= least_films)
    path = f"{run_folder(uses.sparkSession, 'similar_tags')}/vectors"
    kept = uses.join(common, "tag", "left_semi")
    if kept.isEmpty():
        return kept.select("tag", F.lit(1).alias("rank"), F.col("tag").alias("related_tag"), F.lit(0.0).alias("similarity"))
    # Distinct tags never share a 64-bit hash in practice; names come back by joining on it.
    tag_vectors(kept).select(F.xxhash64("tag").alias("id"), "tag", "vec").write.parquet(path)
    vectors = uses.sparkSession.read.parquet(path)
    near = blocked_top_k(vectors.drop("tag"), vectors.drop("tag"), k, metric="cosine", exclude_self=True)
    return (
        near.join(vectors.select("id", "tag"), "id")
        .join(vectors.select(F.col("id").alias("other"), F.col("tag").alias("related_tag")), "other")
        .select("tag", "rank", "related_tag", F.col("score").alias("similarity"))
    )


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten tags for each member tag that mean much the same, to widen searches."""
    tags = canonical_tags(read_table(spark, data_dir, "tags"))
    uses = tags.groupBy("movie_id", F.col("canon").alias("tag")).agg(F.countDistinct("user_id").alias("members"))
    return similar_tags(uses.where("movie_id IS NOT NULL AND members > 0"))


# ---------------------------------------------------------------- words of a film

def film_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that set a film's reviews apart; words in the reviews of over half the films are left out."""
    reviews = read_table(spark, data_dir, "reviews").where("movie_id IS NOT NULL")
    films = reviews.select(F.countDistinct("movie_id")).scalar()
    used = reviews.select("movie_id", F.explode(words("text")).alias("word"))
    used = used.groupBy("movie_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    spread = used.groupBy("word").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") * 2 <= films)
    weight = F.round(F.col("tf") * F.log((films + 1) / (F.col("df") + 1)), 6)
    found = used.join(spread, "word").withColumn("weight", weight)
    return top_per_group(found, ["movie_id"], [F.desc("weight"), F.asc("word")], k).select(
        "movie_id", "rank", "word", "tf", "df", "weight"
    )


FILM_KEYWORDS_SQL = """
WITH r AS (SELECT movie_id, text FROM reviews WHERE movie_id IS NOT NULL),
n AS (SELECT count(DISTINCT movie_id) AS films FROM r),
w AS (SELECT movie_id, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM r),
t AS (SELECT movie_id, word, count(*) AS tf FROM w GROUP BY movie_id, word),
d AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM t),
s AS (SELECT movie_id, word, tf, df, round(tf * ln((films + 1) / (df + 1)), 6) AS weight FROM d, n WHERE df * 2 <= films)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, word) AS rank, word, tf, df, weight
FROM s QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- search records

def film_search_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One nested record per film for a search index, written as JSON lines and read back."""
    out = out_dir or run_folder(spark, "film_search_documents")
    count = F.count(F.lit(1))
    rated = current_ratings(read_table(spark, data_dir, "ratings")).groupBy("movie_id").agg(
        count.alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    reviewed = read_table(spark, data_dir, "reviews").groupBy("movie_id").agg(count.alias("reviews"))
    named = canonical_tags(read_table(spark, data_dir, "tags")).groupBy("movie_id", "canon").agg(
        F.countDistinct("user_id").alias("members")
    )
    named = named.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct(-F.col("members"), "canon"))).alias("tags"))
    none, empty = F.lit(0).cast("bigint"), F.array().cast("array<string>")
    records = (
        read_table(spark, data_dir, "movies")
        .join(rated, "movie_id", "left").join(reviewed, "movie_id", "left").join(named, "movie_id", "left")
        .select(
            "movie_id", "title", F.coalesce(genre_list("genres"), empty).alias("genres"),
            F.coalesce("ratings", none).alias("ratings"), "mean_rating", F.coalesce("reviews", none).alias("reviews"),
            F.coalesce(F.col("tags.canon"), empty).alias("tags"),
        )
    )
    records.write.json(out)
    return spark.read.schema(records.schema).json(out)


FILM_SEARCH_DOCUMENTS_SQL = f"""
WITH r AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ({RATINGS_UPSERT_SQL}) GROUP BY movie_id),
v AS (SELECT movie_id, count(*) AS reviews FROM reviews GROUP BY movie_id),
c AS (SELECT movie_id, user_id, trim(regexp_replace(lower(nfc_normalize(tag)), '\\s+', ' ', 'g')) AS tag FROM tags),
m AS (SELECT movie_id, tag, count(DISTINCT user_id) AS members FROM c WHERE tag != '' GROUP BY movie_id, tag),
t AS (SELECT movie_id, list(tag ORDER BY members DESC, tag) AS tags FROM m GROUP BY movie_id)
SELECT movie_id, title, CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN [] ELSE string_split(genres, '|') END AS genres,
  coalesce(ratings, 0) AS ratings, mean_rating, coalesce(reviews, 0) AS reviews, coalesce(tags, []) AS tags
FROM movies LEFT JOIN r USING (movie_id) LEFT JOIN v USING (movie_id) LEFT JOIN t USING (movie_id)
"""
