"""Declared schemas and readers for the movie site's tables.

Every job reads its inputs with a declared schema rather than inferring one,
so a file with a drifted type fails loudly at the scan instead of producing a
silently different result.  Columns a job does not select are pruned at the
Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Table name -> DDL schema of the site's exported tables.
SCHEMAS: dict[str, str] = {
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "genome_tags": "tag_id BIGINT, tag STRING",
    "genome_scores": "movie_id BIGINT, tag_id BIGINT, relevance DOUBLE",
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts TIMESTAMP",
    "tags": "user_id BIGINT, movie_id BIGINT, tag STRING, ts TIMESTAMP",
    "members": "user_id BIGINT, handle STRING, name STRING, zip_code STRING, joined TIMESTAMP",
    "follows": "src BIGINT, dst BIGINT, ts TIMESTAMP",
    "activity": (
        "event_id BIGINT, user_id BIGINT, event_type STRING, movie_id BIGINT, page STRING, "
        "status INT, zip_code STRING, props STRING, ts TIMESTAMP, received TIMESTAMP"
    ),
    "weblog": "log_id BIGINT, received TIMESTAMP, line STRING",
    "reviews": (
        "review_id BIGINT, user_id BIGINT, movie_id BIGINT, ts TIMESTAMP, lang STRING, "
        "stars DOUBLE, text STRING"
    ),
    "lexicon": "word STRING, score INT",
}

# Tables whose size does not grow with the data set (a fixed vocabulary or
# lexicon).  Only these are broadcast explicitly; joins against growing tables
# are left to Spark's size-checked broadcast threshold and AQE.
FIXED_TABLES = {"genome_tags": 100_000, "lexicon": 1_000_000}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the site with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def small_dimension(df: DataFrame, name: str) -> DataFrame:
    """Broadcast hint for a table whose size is fixed by design.

    ``FIXED_TABLES`` bounds the row count of such tables; anything else is
    returned unchanged so that Spark decides from its size estimates.
    """
    return F.broadcast(df) if name in FIXED_TABLES else df


class Tables:
    """Lazy accessor for the tables under one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
