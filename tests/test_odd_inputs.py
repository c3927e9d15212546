"""Inputs that once broke a job: short reviews and ids beyond 32 bits."""

import datetime as dt
from reelkit.plans.text import review_bigrams
from reelkit.sources.tables import SCHEMAS


def test_bigrams_of_empty_and_one_word_reviews(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    texts = ["", "one", "one two", "One two, one TWO"]
    rows = [(i, 1, 1, at, "en", 3.0, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMAS["reviews"]).write.parquet(str(tmp_path / "reviews.parquet"))
    found = {r.bigram: (r["count"], r.reviews) for r in review_bigrams(spark, str(tmp_path)).collect()}
    assert found == {"one two": (3, 2), "two one": (1, 1)}
