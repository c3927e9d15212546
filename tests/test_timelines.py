import pytest
from pyspark.sql import functions as F

from reelkit.operators import tables
from reelkit.operators.current import current_ratings
from reelkit.plans import timelines as TL
from reelkit.sources.tables import read_table
from tests.oracle import assert_same, duck, spark_rows

CASES = [
    (TL.member_rating_gaps, TL.MEMBER_RATING_GAPS_SQL),
    (TL.movie_rolling_mean, TL.MOVIE_ROLLING_MEAN_SQL),
    (TL.movie_trailing_30d, TL.MOVIE_TRAILING_30D_SQL),
    (TL.member_running_totals, TL.MEMBER_RUNNING_TOTALS_SQL),
    (TL.rate_event_last_play, TL.RATE_EVENT_LAST_PLAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


@pytest.mark.parametrize("fn", [TL.rating_gaps, TL.rolling_mean, TL.trailing_days])
def test_hot_key_split_equals_plain_window(spark, sf001, fn):
    # A tiny chunk size makes every film and member "hot", so the chunked
    # path with carried context runs; it must equal the unsplit window.
    cur = current_ratings(read_table(spark, sf001, "ratings")).select("user_id", "movie_id", "rating", "ts")
    plain = spark_rows(fn(cur))
    split = fn(cur, rows_per_chunk=7, max_hot_keys=100_000)
    assert_same(split, plain)


def test_first_deliveries_are_picked_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 100)
    events = spark.range(5000).select((F.col("id") % 4000).alias("event_id"), F.col("id").alias("received"))
    first = TL.distinct_events(events).select("event_id", "received", F.spark_partition_id().alias("part")).collect()
    assert sorted((r["event_id"], r["received"]) for r in first) == [(i, i) for i in range(4000)]
    assert len({r["part"] for r in first}) == 50
