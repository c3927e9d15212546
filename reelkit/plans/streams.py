"""Streaming jobs run over the tables as they stand.

Each job streams its table's files from the data folder (every file present
is new to a fresh checkpoint), runs to the end of the input, and returns its
final result.  Work folders and checkpoints live under the shared root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.plans.genome import Genome
from reelkit.session import run_folder
from reelkit.sources.tables import read_table
from reelkit.streaming import activity as SA
from reelkit.streaming import ratings as SR
from reelkit.streaming.common import table_stream

log = logging.getLogger("reelkit")

# Accounts whose events are removed before enrichment (the site's crawler).
BLOCKED_ACCOUNTS = [2]


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "activity")


def activity_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_folder(spark, "activity_stream_ingest")
    return SA.ingest_activity(_activity(spark, data_dir), f"{work}/events", f"{work}/checkpoint")


def stream_play_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_folder(spark, "stream_play_enrichment")
    plays, blocked = SA.enrich_plays(_activity(spark, data_dir), read_table(spark, data_dir, "movies"), BLOCKED_ACCOUNTS, work)
    removed = blocked.agg(F.coalesce(F.sum("blocked"), F.lit(0))).collect()[0][0]
    log.info("stream_play_enrichment removed %d events of blocked accounts", removed)
    return plays


def stream_watch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.watch_durations(_activity(spark, data_dir), run_folder(spark, "stream_watch_durations"))


def stream_member_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.member_visits(_activity(spark, data_dir), run_folder(spark, "stream_member_visits"))


def stream_member_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.member_state(_activity(spark, data_dir), run_folder(spark, "stream_member_state"))


def stream_closing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.closing_sessions(_activity(spark, data_dir), run_folder(spark, "stream_closing_sessions"))


def stream_sliding_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.sliding_page_counts(_activity(spark, data_dir), run_folder(spark, "stream_sliding_page_counts"))


def stream_zip_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.zip_error_rates(_activity(spark, data_dir), run_folder(spark, "stream_zip_error_rates"))


def stream_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.active_members(_activity(spark, data_dir), run_folder(spark, "stream_active_members"))


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.hourly_event_counts(_activity(spark, data_dir), run_folder(spark, "stream_hourly_event_counts"))


def stream_kmeans_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.streaming_kmeans(_activity(spark, data_dir), run_folder(spark, "stream_kmeans_members"))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "ratings")


def stream_rating_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    work = run_folder(spark, "stream_rating_file_ingest")
    cur = SR.ingest_rating_files(_ratings(spark, data_dir), f"{work}/current", f"{work}/quarantine", f"{work}/checkpoint")
    return cur.select("user_id", "movie_id", "rating", "ts", "n_versions")


def stream_ab_rating_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.welch_ab_test(_ratings(spark, data_dir), run_folder(spark, "stream_ab_rating_test"))


def stream_online_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final weights of the online genome regression, one row per tag plus the intercept (NULL tag)."""
    g = Genome(spark, data_dir)
    w = SR.online_rating_regression(_ratings(spark, data_dir), g.vectors(), g.dim, run_folder(spark, "stream_online_regression"))
    flat = w.select(F.posexplode("w").alias("idx", "weight"))
    return flat.join(F.broadcast(g.tags.select("idx", "tag_id")), "idx", "left").select("tag_id", "weight")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "reviews")


def stream_review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, dropped = SR.review_word_counts(_reviews(spark, data_dir), run_folder(spark, "stream_review_word_counts"))
    log.info("stream_review_word_counts dropped %d excluded words", dropped.collect()[0][0])
    return counts


def stream_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.review_sentiment(_reviews(spark, data_dir), read_table(spark, data_dir, "lexicon"),
                               run_folder(spark, "stream_review_sentiment"))
