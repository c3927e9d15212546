"""Per-member and per-film timelines over current ratings and site activity.

All of them are ordered windows per key.  They go through the chunked
operators of ``reelkit.operators.ordered`` so that a blockbuster film or a
crawler account is processed by many tasks rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.operators.current import current_ratings
from reelkit.operators.ordered import (
    CHUNK,
    CONTEXT,
    DEFAULT_MAX_HOT_KEYS,
    DEFAULT_ROWS_PER_CHUNK,
    asof_latest,
    chunk_offsets,
    running_aggregates,
    with_row_context,
    with_time_context,
)
from reelkit.operators.tables import dealt
from reelkit.plans.ratings import _CURRENT_CTE
from reelkit.sources.tables import read_table

DAY_MICROS = 86_400 * 1_000_000


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "ratings")).select("user_id", "movie_id", "rating", "ts")


def rating_gaps(current: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """Previous rating per member in (ts, movie_id) order, in one chunked window pass.

    ``seq`` is the row number inside the chunk, less the one copied context
    row, plus the rows of the member's earlier chunks.
    """
    order = ["ts", "movie_id"]
    x = with_row_context(current, ["user_id"], order, "ts", 1, rows_per_chunk, max_hot_keys)
    w = Window.partitionBy("user_id", CHUNK).orderBy(*order)
    x = x.select(
        "*",
        F.lag("movie_id").over(w).alias("prev_movie_id"),
        F.lag("rating").over(w).alias("prev_rating"),
        F.lag("ts").over(w).alias("_prev_ts"),
        F.row_number().over(w).alias("_rn"),
        F.sum(F.col(CONTEXT).cast("int")).over(Window.partitionBy("user_id", CHUNK)).alias("_nctx"),
    ).where(~F.col(CONTEXT))
    offsets = chunk_offsets(x, ["user_id"])
    x = x.join(F.broadcast(offsets), ["user_id", CHUNK], "left")
    return x.select(
        "user_id",
        "movie_id",
        "ts",
        (F.col("_rn") - F.col("_nctx") + F.coalesce("_offset", F.lit(0))).cast("bigint").alias("seq"),
        "prev_movie_id",
        "prev_rating",
        (F.unix_seconds("ts") - F.unix_seconds("_prev_ts")).cast("bigint").alias("gap_seconds"),
        (F.col("rating") - F.col("prev_rating")).alias("delta"),
    )


def member_rating_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_gaps(_current(spark, data_dir))


MEMBER_RATING_GAPS_SQL = _CURRENT_CTE + """
SELECT user_id, movie_id, ts,
  row_number() OVER w AS seq,
  lag(movie_id) OVER w AS prev_movie_id, lag(rating) OVER w AS prev_rating,
  CAST(epoch(ts) - epoch(lag(ts) OVER w) AS BIGINT) AS gap_seconds,
  rating - lag(rating) OVER w AS delta
FROM cur WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id)
"""


def rolling_mean(current: DataFrame, n: int = 20, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                 max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    order = ["ts", "user_id"]
    x = with_row_context(current, ["movie_id"], order, "ts", n - 1, rows_per_chunk, max_hot_keys)
    w = Window.partitionBy("movie_id", CHUNK).orderBy(*order).rowsBetween(-(n - 1), 0)
    return x.select(
        "movie_id",
        "user_id",
        "ts",
        F.count(F.lit(1)).over(w).cast("int").alias("window_n"),
        F.avg("rating").over(w).alias("rolling_mean"),
        F.min("rating").over(w).alias("rolling_min"),
        F.max("rating").over(w).alias("rolling_max"),
        CONTEXT,
    ).where(~F.col(CONTEXT)).drop(CONTEXT)


def movie_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_mean(_current(spark, data_dir))


MOVIE_ROLLING_MEAN_SQL = _CURRENT_CTE + """
SELECT movie_id, user_id, ts, CAST(count(*) OVER w AS INTEGER) AS window_n, avg(rating) OVER w AS rolling_mean,
  min(rating) OVER w AS rolling_min, max(rating) OVER w AS rolling_max
FROM cur WINDOW w AS (PARTITION BY movie_id ORDER BY ts, user_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def trailing_days(current: DataFrame, days: int = 30, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                  max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    frame = days * DAY_MICROS
    x = with_time_context(current, ["movie_id"], "ts", frame, rows_per_chunk, max_hot_keys)
    w = Window.partitionBy("movie_id", CHUNK).orderBy(F.unix_micros("ts")).rangeBetween(-frame, 0)
    return x.select(
        "movie_id",
        "user_id",
        "ts",
        F.count(F.lit(1)).over(w).alias("n_30d"),
        F.avg("rating").over(w).alias("mean_30d"),
        CONTEXT,
    ).where(~F.col(CONTEXT)).drop(CONTEXT)


def movie_trailing_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_days(_current(spark, data_dir))


MOVIE_TRAILING_30D_SQL = _CURRENT_CTE + """
SELECT movie_id, user_id, ts, count(*) OVER w AS n_30d, avg(rating) OVER w AS mean_30d
FROM cur WINDOW w AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW)
"""


def member_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    r = running_aggregates(_current(spark, data_dir), ["user_id"], ["ts", "movie_id"], "ts", "rating")
    return r.select(
        "user_id", "movie_id", "ts", F.col("running_n").cast("bigint").alias("running_n"),
        "running_sum", "running_max", "running_min",
    )


MEMBER_RUNNING_TOTALS_SQL = _CURRENT_CTE + """
SELECT user_id, movie_id, ts, count(*) OVER w AS running_n, sum(rating) OVER w AS running_sum,
  max(rating) OVER w AS running_max, min(rating) OVER w AS running_min
FROM cur WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# ---------------------------------------------------------------- activity as-of

def distinct_events(activity: DataFrame) -> DataFrame:
    """One row per event_id: redeliveries carry the same payload, keep the first arrival."""
    first = F.min(F.struct("received", *[c for c in activity.columns if c not in ("event_id", "received")]))
    # Few events repeat, so they are dealt out before they are sorted, not after.
    events = dealt(activity, activity.count(), "event_id")
    return events.groupBy("event_id").agg(first.alias("_e")).select("event_id", "_e.*").select(*activity.columns)


def rate_event_last_play(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = read_table(spark, data_dir, "activity").select(
        "event_id", "user_id", "event_type", "movie_id", "ts", "received"
    )
    # The first delivery decides what an event is, so it is picked before any filter.
    ev = distinct_events(activity).where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    rates = ev.where(F.col("event_type") == "rate").select(F.col("event_id").alias("rate_event_id"), "user_id", "movie_id", F.col("ts").alias("rate_ts"))
    plays = ev.where(F.col("event_type") == "play").select(
        "user_id", "movie_id", F.col("event_id").alias("play_event_id"), F.col("ts").alias("play_ts")
    )
    m = asof_latest(rates, plays, ["user_id", "movie_id"], "rate_ts", "play_ts", "play_event_id",
                    ["play_event_id", "play_ts"])
    return m.select(
        "rate_event_id", "user_id", "movie_id", "rate_ts", "play_event_id", "play_ts",
        ((F.unix_micros("rate_ts") - F.unix_micros("play_ts")) / 1e6).alias("seconds_since_play"),
    )


RATE_EVENT_LAST_PLAY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM activity ORDER BY event_id, received),
r AS (SELECT event_id, user_id, movie_id, ts FROM e WHERE event_type = 'rate' AND user_id IS NOT NULL AND movie_id IS NOT NULL),
p AS (SELECT event_id, user_id, movie_id, ts FROM e WHERE event_type = 'play'),
m AS (SELECT r.event_id AS rate_event_id, r.user_id, r.movie_id, r.ts AS rate_ts, p.event_id AS play_event_id, p.ts AS play_ts,
        row_number() OVER (PARTITION BY r.event_id ORDER BY p.ts DESC, p.event_id DESC) AS k
      FROM r LEFT JOIN p ON p.user_id = r.user_id AND p.movie_id = r.movie_id AND p.ts <= r.ts)
SELECT rate_event_id, user_id, movie_id, rate_ts, play_event_id, play_ts,
  (epoch_us(rate_ts) - epoch_us(play_ts)) / 1e6 AS seconds_since_play
FROM m WHERE k = 1
"""
