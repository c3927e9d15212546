"""Audience jobs: how visits, memberships, languages and tags develop, and a split for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.text import canonical_tag
from reelkit.operators.current import current_ratings
from reelkit.plans.activity import member_visits
from reelkit.session import run_folder
from reelkit.sources.tables import read_table


def _month_number(ts):
    return F.year(ts) * 12 + F.month(ts)


# ---------------------------------------------------------------- visits

def member_activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, visits that go from looking around to a play, and on to a rating.

    The stages are found one after the other: a visit's first look, its first
    play after that, its first rating after that.  Each is a plain aggregate,
    so a visit of any length is never gathered in one place.
    """
    first = F.min(F.struct("received", "ts", "user_id", "event_type", "movie_id")).alias("e")
    events = (
        read_table(spark, data_dir, "activity").groupBy("event_id").agg(first)
        .select("event_id", "e.user_id", "e.event_type", "e.ts").where("user_id IS NOT NULL")
    )
    path = f"{run_folder(spark, 'member_activity_funnel')}/visits"
    member_visits(events).select("user_id", "visit", "event_type", "ts", "event_id").write.parquet(path)
    events = spark.read.parquet(path).withColumn("at", F.struct("ts", "event_id"))

    def reached(kinds: list[str], name: str, after: DataFrame | None = None) -> DataFrame:
        found = events.where(F.col("event_type").isin(kinds))
        if after is not None:
            found = found.join(after, ["user_id", "visit"]).where(F.col("at") > F.col(after.columns[-1]))
        return found.groupBy("user_id", "visit").agg(F.min("at").alias(name))

    looked = reached(["browse", "search"], "looked")
    played = reached(["play"], "played", looked)
    rated = reached(["rate"], "rated", played)
    visits = events.groupBy("user_id", "visit").agg(F.date_format(F.min("ts"), "yyyy-MM").alias("month"))
    for stage in (looked, played, rated):
        visits = visits.join(stage, ["user_id", "visit"], "left")
    return visits.groupBy("month").agg(
        F.count(F.lit(1)).alias("visits"), F.count("looked").alias("looked"), F.count("played").alias("played"),
        F.count("rated").alias("rated"), (F.count("played") / F.count(F.lit(1))).alias("play_share"),
        (F.count("rated") / F.count(F.lit(1))).alias("rate_share"),
    )


MEMBER_ACTIVITY_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM activity
  ORDER BY event_id, received, ts, user_id NULLS FIRST, event_type, movie_id NULLS FIRST),
g AS (SELECT *, ts - lag(ts) OVER w <= INTERVAL 30 MINUTE AS joined_on FROM e WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
v AS (SELECT *, row_number() OVER w AS n, count(*) FILTER (WHERE joined_on IS NOT TRUE) OVER w AS visit FROM g
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
a AS (SELECT user_id, visit, min(ts) AS began, min(n) FILTER (WHERE event_type IN ('browse', 'search')) AS looked
  FROM v GROUP BY ALL),
b AS (SELECT a.*, (SELECT min(n) FROM v WHERE v.user_id = a.user_id AND v.visit = a.visit AND event_type = 'play' AND n > looked) AS played FROM a),
c AS (SELECT b.*, (SELECT min(n) FROM v WHERE v.user_id = b.user_id AND v.visit = b.visit AND event_type = 'rate' AND n > played) AS rated FROM b)
SELECT strftime(began, '%Y-%m') AS month, count(*) AS visits, count(looked) AS looked, count(played) AS played,
  count(rated) AS rated, count(played) / count(*) AS play_share, count(rated) / count(*) AS rate_share
FROM c GROUP BY month
"""


# ---------------------------------------------------------------- memberships

def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new members who still rate films in later months."""
    members = read_table(spark, data_dir, "members").select("user_id", "joined")
    cohort = F.date_format("joined", "yyyy-MM")
    sizes = members.groupBy(cohort.alias("cohort")).agg(F.count(F.lit(1)).alias("members"))
    # A member's last rating of a month tells whether any came after joining.
    months = read_table(spark, data_dir, "ratings").groupBy("user_id", _month_number("ts").alias("m")).agg(
        F.max("ts").alias("last")
    )
    active = (
        months.join(members, "user_id").where("last >= joined")
        .groupBy(cohort.alias("cohort"), (F.col("m") - _month_number("joined")).cast("int").alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort").select(
        "cohort", "months_after", "members", "active", (F.col("active") / F.col("members")).alias("retention")
    )


MEMBER_RETENTION_COHORTS_SQL = """
WITH s AS (SELECT strftime(joined, '%Y-%m') AS cohort, count(*) AS members FROM members GROUP BY 1),
a AS (SELECT strftime(joined, '%Y-%m') AS cohort,
  CAST(date_diff('month', date_trunc('month', joined), date_trunc('month', ts)) AS INTEGER) AS months_after,
  count(DISTINCT user_id) AS active FROM ratings JOIN members USING (user_id) WHERE ts >= joined GROUP BY 1, 2)
SELECT cohort, months_after, members, active, active / members AS retention FROM a JOIN s USING (cohort)
"""


# ---------------------------------------------------------------- languages and tags

def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean stars per language; reviews without a language count as English."""
    reviews = read_table(spark, data_dir, "reviews").select("lang", "stars")
    named = F.lower(F.regexp_replace("lang", r"^\s+|\s+$", ""))
    missing = F.coalesce(named == "", F.lit(True))
    total = reviews.select(F.count(F.lit(1))).scalar()
    return (
        reviews.groupBy(F.when(missing, "en").otherwise(named).alias("lang"))
        .agg(
            F.count(F.lit(1)).alias("reviews"), F.count_if(missing).alias("unlabelled"),
            F.avg(F.when(~F.isnan("stars"), F.col("stars"))).alias("mean_stars"),
        )
        .select("lang", "reviews", "unlabelled", (F.col("reviews") / total).alias("share"), "mean_stars")
    )


REVIEW_LANGUAGE_MIX_SQL = """
WITH r AS (SELECT stars, coalesce(lower(trim(lang, ' \t\n\r')), '') AS l FROM reviews)
SELECT CASE WHEN l = '' THEN 'en' ELSE l END AS lang, count(*) AS reviews, count(*) FILTER (WHERE l = '') AS unlabelled,
  count(*) / (SELECT count(*) FROM r) AS share, avg(stars) FILTER (WHERE NOT isnan(stars)) AS mean_stars FROM r GROUP BY 1
"""


def tag_vocabulary_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical tags of the genome and of members: shared, unused, or missing from the genome."""
    # Each spelling is made canonical once, not once per row.
    written = read_table(spark, data_dir, "tags").select("tag", "user_id", "movie_id").distinct()
    forms = written.select("tag").distinct().select("tag", canonical_tag("tag").alias("form")).where("form != ''")
    used = written.join(forms, "tag").groupBy("form").agg(
        F.countDistinct("user_id").alias("members"), F.countDistinct("movie_id").alias("films")
    )
    listed = read_table(spark, data_dir, "genome_tags").select(canonical_tag("tag").alias("form")).where("form != ''").distinct()
    return used.join(listed.withColumn("listed", F.lit(True)), "form", "full").select(
        F.col("form").alias("tag"),
        F.when(F.col("members").isNull(), "genome").when(F.col("listed"), "both").otherwise("members").alias("found"),
        F.coalesce("members", F.lit(0)).alias("members"), F.coalesce("films", F.lit(0)).alias("films"),
    )


TAG_VOCABULARY_GAP_SQL = r"""
WITH t AS (SELECT user_id, movie_id, trim(regexp_replace(lower(nfc_normalize(tag)), '\s+', ' ', 'g')) AS f FROM tags),
u AS (SELECT f, count(DISTINCT user_id) AS members, count(DISTINCT movie_id) AS films FROM t WHERE f <> '' GROUP BY f),
g AS (SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(tag)), '\s+', ' ', 'g')) AS f FROM genome_tags)
SELECT coalesce(u.f, g.f) AS tag, CASE WHEN u.f IS NULL THEN 'genome' WHEN g.f IS NULL THEN 'members' ELSE 'both' END AS found,
  coalesce(members, 0) AS members, coalesce(films, 0) AS films FROM u FULL JOIN (SELECT f FROM g WHERE f <> '') g ON u.f = g.f
"""


# ---------------------------------------------------------------- training data

def rating_train_test_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, out_dir: str | None = None
) -> DataFrame:
    """Current ratings with ``part`` train or test, written as one table per part.

    The part follows from a hash of member and film, so every run and every
    order of the input gives the same split, and no shuffle is needed for it.
    """
    path = out_dir or run_folder(spark, "rating_train_test_split")
    current = current_ratings(read_table(spark, data_dir, "ratings")).select("user_id", "movie_id", "rating", "ts")
    chance = F.pmod(F.xxhash64(F.lit("split"), "user_id", "movie_id"), F.lit(1_000_000)) / 1_000_000
    part = F.when(chance < test_share, "test").otherwise("train")
    current.withColumn("part", part).write.partitionBy("part").parquet(path)
    return spark.read.schema("user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts TIMESTAMP, part STRING").parquet(path)
