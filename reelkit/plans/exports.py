"""Hand-off exports and distribution checks.

JSON-lines and ORC copies of cleaned tables for downstream systems, read back
with declared schemas so a round trip can be verified; a descriptive summary
of current ratings; and a normality test of per-film mean ratings.
"""

from __future__ import annotations

from pyspark.ml.stat import KolmogorovSmirnovTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators.current import current_ratings
from reelkit.plans.timelines import distinct_events
from reelkit.session import run_folder
from reelkit.sources.tables import SCHEMAS, read_table

CURRENT_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts TIMESTAMP, n_versions BIGINT"


def activity_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First deliveries of activity events as JSON lines, read back with the declared schema.

    Timestamps are written with microseconds and an offset so they read back
    to the same instant; NULL fields are left out of each object and read
    back as NULL.
    """
    path = out_dir or run_folder(spark, "activity_json")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    distinct_events(read_table(spark, data_dir, "activity")).write.mode("overwrite").option(
        "timestampFormat", fmt
    ).json(path)
    return spark.read.schema(SCHEMAS["activity"]).option("timestampFormat", fmt).json(path)


ACTIVITY_JSON_EXPORT_SQL = "SELECT DISTINCT ON (event_id) * FROM activity ORDER BY event_id, received"


def ratings_orc_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current-ratings table as ORC files, clustered by member, read back."""
    path = out_dir or run_folder(spark, "ratings_orc")
    cur = current_ratings(read_table(spark, data_dir, "ratings"))
    cur.hint("rebalance", "user_id").sortWithinPartitions("user_id", "movie_id").write.mode("overwrite").orc(path)
    return spark.read.schema(CURRENT_SCHEMA).orc(path)


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of current ratings and of their version counts."""
    cur = current_ratings(read_table(spark, data_dir, "ratings")).select(
        "rating", F.col("n_versions").cast("double").alias("n_versions")
    )
    s = cur.summary("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
    return s.select(
        F.col("summary").alias("statistic"),
        F.col("rating").cast("double").alias("rating"),
        F.col("n_versions").cast("double").alias("n_versions"),
    )


def film_mean_normality(spark: SparkSession, data_dir: str, min_ratings: int = 20) -> DataFrame:
    """Kolmogorov-Smirnov test of per-film mean ratings against a fitted normal distribution.

    Films with at least ``min_ratings`` current ratings take part; the
    normal's mean and deviation are those of the film means.
    """
    means = (
        current_ratings(read_table(spark, data_dir, "ratings"))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
        .where(F.col("n") >= min_ratings)
        .select("mean_rating")
        .cache()
    )
    mu, sd, n = means.agg(F.avg("mean_rating"), F.stddev_samp("mean_rating"), F.count(F.lit(1))).collect()[0]
    if not n or sd is None or sd == 0:
        return spark.createDataFrame([(n or 0, None, None)], "films bigint, statistic double, p_value double")
    r = KolmogorovSmirnovTest.test(means, "mean_rating", "norm", float(mu), float(sd)).collect()[0]
    return spark.createDataFrame([(int(n), float(r["statistic"]), float(r["pValue"]))],
                                 "films bigint, statistic double, p_value double")
