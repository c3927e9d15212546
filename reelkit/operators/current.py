"""Current ratings: one latest valid rating per member and film.

The ratings table holds every rating event as delivered: exact repeats,
re-ratings, dirty values.  A rating is *valid* when it is one of the ten half
stars and its timestamp is not before 2000 (older stamps are clock resets).
The current rating of a (member, film) pair is its valid row with the latest
``ts``; among rows sharing that ``ts`` the largest rating wins.

Plan shape: two hash aggregates, both with map-side partial aggregation, so a
hot pair or a flood of exact repeats collapses before any shuffle.  The first
removes exact repeats, the second keeps the latest version per pair via
``max(struct(ts, rating))`` — no window, no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The valid half-star scale.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
# Ratings stamped before this instant are clock resets and invalid.
EARLIEST_VALID_TS = "2000-01-01 00:00:00"


def is_valid_rating(rating: Column | str = "rating", ts: Column | str = "ts") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    t = F.col(ts) if isinstance(ts, str) else ts
    return (
        r.isNotNull()
        & r.isin(HALF_STARS)
        & t.isNotNull()
        & (t >= F.lit(EARLIEST_VALID_TS).cast("timestamp"))
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_rating())


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): latest valid rating, its ts and n_versions.

    ``n_versions`` counts the distinct (rating, ts) values among the pair's
    valid rows.  The latest version is the maximum of one packed long,
    ``unix_micros(ts) * 16 + 2 * rating``: later stamps win and, at equal
    stamps, larger ratings.  A long keeps both aggregates hash-based (a struct
    maximum would force a sort-based aggregate).  Valid stamps are after 2000
    and below 2^59 microseconds, so the packing never overflows.
    """
    packed = F.unix_micros("ts") * 16 + (F.col("rating") * 2).cast("long")
    versions = (
        valid_ratings(ratings)
        .select("user_id", "movie_id", packed.alias("_v"))
        .groupBy("user_id", "movie_id", "_v")
        .agg(F.lit(1).alias("_one"))
    )
    latest = (
        versions.groupBy("user_id", "movie_id")
        .agg(F.max("_v").alias("_v"), F.count(F.lit(1)).alias("n_versions"))
    )
    return latest.select(
        "user_id",
        "movie_id",
        (F.pmod(F.col("_v"), F.lit(16)) / 2.0).alias("rating"),
        F.timestamp_micros(F.expr("_v div 16")).alias("ts"),
        "n_versions",
    )


def split_by_time(current: DataFrame, cutoff: str = "2024-01-01 00:00:00") -> tuple[DataFrame, DataFrame]:
    """Training rows (ts before ``cutoff``) and held-out rows (ts from ``cutoff`` on)."""
    c = F.lit(cutoff).cast("timestamp")
    return current.where(F.col("ts") < c), current.where(F.col("ts") >= c)
