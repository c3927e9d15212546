"""Who watches what and when: shared viewings, per-film histories and daily streaks."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.operators.current import current_ratings
from reelkit.operators.intervals import overlapping_pairs
from reelkit.operators.mergeable import merged_states
from reelkit.operators.tables import save_bucketed
from reelkit.plans.ratings import RATINGS_UPSERT_SQL
from reelkit.plans.timelines import distinct_events
from reelkit.session import run_folder
from reelkit.sources.tables import read_table

# A viewing that nobody stopped within this time has no known end.
LONGEST_VIEWING = 4 * 3600 * 1_000_000


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of each event; of deliveries at one instant the smallest row counts."""
    columns = ["event_id", "ts", "user_id", "event_type", "movie_id", "received"]
    return distinct_events(read_table(spark, data_dir, "activity").select(*columns))


_EVENTS_CTE = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM activity
  ORDER BY event_id, received, ts, user_id NULLS FIRST, event_type, movie_id NULLS FIRST)"""


# ---------------------------------------------------------------- watching together

def viewings(events: DataFrame) -> DataFrame:
    """Stretches in which a member watches a film: ``start`` and ``stop`` in microseconds.

    A viewing runs from a play to the member's next pause or stop of the film.
    Plays with the same end cover each other, so the earliest counts; viewings
    with different ends never overlap.  Events are split by member, film and
    time of day, so a member who never rests is not one task's work.
    """
    at, ends = F.unix_micros("ts"), F.col("event_type") != "play"
    slot = F.expr(f"at div {LONGEST_VIEWING}")
    moves = (
        events.where("user_id IS NOT NULL AND movie_id IS NOT NULL AND event_type IN ('play', 'pause', 'stop')")
        .select("user_id", "movie_id", at.alias("at"), ends.alias("ends"))
        # A play also looks for its end in the next slot.
        .withColumn("slot", F.explode(F.when(F.col("ends"), F.array(slot)).otherwise(F.array(slot, slot + 1))))
    )
    later = Window.partitionBy("user_id", "movie_id", "slot").orderBy("at").rangeBetween(1, LONGEST_VIEWING)
    return (
        moves.withColumn("stop", F.min(F.when(F.col("ends"), F.col("at"))).over(later))
        .where("NOT ends AND stop IS NOT NULL")
        .groupBy("user_id", "movie_id", F.col("at").alias("start"))
        .agg(F.min("stop").alias("stop"))
        .groupBy("user_id", "movie_id", "stop")
        .agg(F.min("start").alias("start"))
    )


def shared_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of members who watched a film at the same time, and for how long in total."""
    path = f"{run_folder(spark, 'shared_viewings')}/viewings"
    viewings(_events(spark, data_dir)).write.parquet(path)
    return (
        overlapping_pairs(spark.read.parquet(path), "movie_id", "user_id")
        .groupBy("movie_id", F.col("a").alias("user_a"), F.col("b").alias("user_b"))
        .agg(
            (F.sum(F.col("stop") - F.col("start")) / 1e6).alias("seconds"),
            F.timestamp_micros(F.min("start")).alias("first_ts"),
        )
    )


SHARED_VIEWINGS_SQL = _EVENTS_CTE + """,
p AS (SELECT DISTINCT user_id, movie_id, ts AS began, (SELECT min(x.ts) FROM e x WHERE x.user_id = e.user_id AND x.movie_id = e.movie_id
    AND x.event_type IN ('pause', 'stop') AND x.ts > e.ts AND x.ts <= e.ts + INTERVAL 4 HOUR) AS ended
  FROM e WHERE event_type = 'play'),
v AS (SELECT user_id, movie_id, min(began) AS began, ended FROM p WHERE ended IS NOT NULL GROUP BY user_id, movie_id, ended)
SELECT a.movie_id, a.user_id AS user_a, b.user_id AS user_b,
  sum(epoch_us(least(a.ended, b.ended)) - epoch_us(greatest(a.began, b.began))) / 1e6 AS seconds,
  min(greatest(a.began, b.began)) AS first_ts
FROM v a JOIN v b ON a.movie_id = b.movie_id AND a.user_id < b.user_id AND a.began < b.ended AND b.began < a.ended
GROUP BY ALL
"""


# ---------------------------------------------------------------- one history per member and film

def member_film_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """What each member did with each film, as a catalog table in buckets by member.

    Joins and aggregates by member then read the buckets as they are, without
    a shuffle.  ``table`` names the new table; by default it gets a unique name.
    """
    read = lambda name: read_table(spark, data_dir, name)
    sources = {
        "rating": current_ratings(read("ratings")).select("user_id", "movie_id", "ts", "rating"),
        "tags": read("tags").where("tag IS NOT NULL").distinct(),
        "reviews": read("reviews"),
        "plays": _events(spark, data_dir).where("event_type = 'play' AND user_id IS NOT NULL AND movie_id IS NOT NULL"),
    }
    rows = None
    for source, found in sources.items():
        rating = F.col("rating") if source == "rating" else F.lit(None).cast("double")
        counts = [F.lit(int(source == c)).alias(c) for c in ("tags", "reviews", "plays")]
        part = found.select("user_id", "movie_id", "ts", rating.alias("rating"), *counts)
        rows = part if rows is None else rows.unionByName(part)
    history = rows.groupBy("user_id", "movie_id").agg(
        F.max("rating").alias("rating"), *[F.sum(c).alias(c) for c in ("tags", "reviews", "plays")],
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    return save_bucketed(history, table or f"member_film_history_{uuid.uuid4().hex}", ["user_id"], ["user_id", "movie_id"])


MEMBER_FILM_HISTORY_SQL = _EVENTS_CTE + f""",
s AS (
  SELECT user_id, movie_id, ts, rating, 0 AS tags, 0 AS reviews, 0 AS plays FROM ({RATINGS_UPSERT_SQL})
  UNION ALL SELECT user_id, movie_id, ts, NULL, 1, 0, 0 FROM (SELECT DISTINCT * FROM tags WHERE tag IS NOT NULL)
  UNION ALL SELECT user_id, movie_id, ts, NULL, 0, 1, 0 FROM reviews
  UNION ALL SELECT user_id, movie_id, ts, NULL, 0, 0, 1 FROM e WHERE event_type = 'play' AND user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT user_id, movie_id, max(rating) AS rating, sum(tags)::BIGINT AS tags, sum(reviews)::BIGINT AS reviews, sum(plays)::BIGINT AS plays,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM s GROUP BY user_id, movie_id
"""


# ---------------------------------------------------------------- days in a row

def merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """Join runs of days (``first`` to ``last``) of each member that overlap or follow each other."""
    runs = runs.sort_values(["user_id", "first"], ignore_index=True)
    user = runs["user_id"].to_numpy()
    reach = runs.groupby("user_id")["last"].cummax().to_numpy()
    begins = np.ones(len(runs), bool)
    begins[1:] = (user[1:] != user[:-1]) | (runs["first"].to_numpy()[1:] > reach[:-1] + 1)
    at = np.flatnonzero(begins)
    return pd.DataFrame(
        {"user_id": user[at], "first": runs["first"].to_numpy()[at], "last": reach[np.append(at[1:], len(runs)) - 1] if len(at) else reach}
    )


def member_daily_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's active days, longest streak of days in a row, and current streak."""
    day = F.unix_date(F.to_date("ts"))
    events = _events(spark, data_dir).select("user_id", day.alias("first"), day.alias("last"))
    path = f"{run_folder(spark, 'member_daily_streaks')}/runs"
    merged_states(events.where("user_id IS NOT NULL"), "user_id", merge_runs).write.parquet(path)
    length = (F.col("last") - F.col("first") + 1).cast("bigint")
    longest = F.max(F.struct(length.alias("days"), (-F.col("first")).alias("start")))
    return (
        spark.read.parquet(path)
        .withColumn("today", events.select(F.max("last")).scalar())
        .groupBy("user_id")
        .agg(
            F.sum(length).alias("active_days"), longest.alias("longest"),
            F.max(F.when(F.col("last") == F.col("today"), length).otherwise(0)).alias("current_days"),
        )
        .select(
            "user_id", "active_days", F.col("longest.days").alias("longest_days"),
            F.date_from_unix_date(-F.col("longest.start")).alias("longest_start"), "current_days",
        )
    )


MEMBER_DAILY_STREAKS_SQL = _EVENTS_CTE + """,
d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM e WHERE user_id IS NOT NULL),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run FROM d),
s AS (SELECT user_id, count(*) AS days, min(day) AS start, max(day) AS stop FROM g GROUP BY user_id, run)
SELECT user_id, sum(days)::BIGINT AS active_days, max(days) AS longest_days, arg_min(start, (-days, start)) AS longest_start,
  coalesce(max(days) FILTER (WHERE stop = (SELECT max(CAST(ts AS DATE)) FROM e)), 0) AS current_days
FROM s GROUP BY user_id
"""
