"""Exploratory summaries over the movie site's tables.

Fills, pivots, correlation matrices, quantile bins and histograms that
analysts pull for dashboards and model features.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.catalog import GENRE_ORDER, genre_list, release_year
from reelkit.operators.current import current_ratings
from reelkit.operators.ordered import forward_fill
from reelkit.plans.ratings import _CURRENT_CTE
from reelkit.plans.timelines import distinct_events
from reelkit.sources.tables import read_table


def activity_zip_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's zip code, or the member's latest earlier known zip code when missing.

    Events are counted once (first delivery); anonymous events keep their
    own value.  ``filled`` stays NULL until the member's first known zip.
    """
    ev = distinct_events(
        read_table(spark, data_dir, "activity").select("event_id", "user_id", "ts", "zip_code", "received")
    ).drop("received")
    members = ev.where(F.col("user_id").isNotNull())
    filled = forward_fill(members, ["user_id"], ["ts", "event_id"], "ts", "zip_code")
    anon = ev.where(F.col("user_id").isNull()).withColumn("filled", F.col("zip_code"))
    return filled.unionByName(anon).select(
        "event_id", "user_id", "ts", "zip_code", F.col("filled").alias("filled_zip_code"),
        (F.col("zip_code").isNull() & F.col("filled").isNotNull()).alias("was_filled"),
    )


ACTIVITY_ZIP_FILL_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, user_id, ts, zip_code FROM activity ORDER BY event_id, received)
SELECT event_id, user_id, ts, zip_code,
  CASE WHEN user_id IS NULL THEN zip_code ELSE
    last_value(zip_code IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS filled_zip_code,
  zip_code IS NULL AND user_id IS NOT NULL AND last_value(zip_code IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NOT NULL AS was_filled
FROM e
"""


def genre_rating_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current rating per release decade, one column per genre of the fixed genre list.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    movies = read_table(spark, data_dir, "movies").select(
        "movie_id",
        (release_year("title") - F.pmod(release_year("title"), F.lit(10))).alias("decade"),
        F.explode(genre_list("genres")).alias("genre"),
    )
    hist = current_ratings(read_table(spark, data_dir, "ratings")).groupBy("movie_id", "rating").agg(
        F.count(F.lit(1)).alias("c")
    )
    per = hist.join(movies, "movie_id").groupBy("decade", "genre").agg(
        (F.sum(F.col("c") * F.col("rating")) / F.sum("c")).alias("m")
    )
    return per.groupBy("decade").pivot("genre", GENRE_ORDER).agg(F.first("m"))


GENRE_RATING_PIVOT_SQL = _CURRENT_CTE + """
, g AS (SELECT movie_id, CASE WHEN regexp_matches(trim(title, ' \t\n\r'), '\\((\\d{4})\\)$')
    THEN CAST(regexp_extract(trim(title, ' \t\n\r'), '\\((\\d{4})\\)$', 1) AS INTEGER) END AS year,
    unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres <> '(no genres listed)')
, x AS (SELECT g.year - g.year % 10 AS decade, g.genre, cur.rating FROM cur JOIN g USING (movie_id))
SELECT decade, """ + ", ".join(
    f"avg(rating) FILTER (WHERE genre = '{g}') AS \"{g}\"" for g in GENRE_ORDER
) + """ FROM x GROUP BY decade
"""


FEATURES = ["year", "log_n", "mean_rating", "high_share", "std_rating"]


def movie_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlations between per-film rating features.

    Films with at least two current ratings and a release year take part.
    Spark's correlation aggregates a d x d matrix (d = 5) across tasks.
    """
    movies = read_table(spark, data_dir, "movies").select("movie_id", release_year("title").cast("double").alias("year"))
    stats = current_ratings(read_table(spark, data_dir, "ratings")).groupBy("movie_id").agg(
        F.log1p(F.count(F.lit(1))).alias("log_n"),
        F.avg("rating").alias("mean_rating"),
        F.avg((F.col("rating") >= 4.0).cast("double")).alias("high_share"),
        F.stddev_samp("rating").alias("std_rating"),
    )
    rows = movies.join(stats, "movie_id").dropna(subset=FEATURES)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="f").transform(rows).select("f").cache()
    out = []
    for method in ("pearson", "spearman"):
        m = Correlation.corr(vec, "f", method).collect()[0][0].toArray()
        out.append(m)
    data = [
        (a, b, float(out[0][i, j]), float(out[1][i, j]))
        for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES) if i < j
    ]
    return spark.createDataFrame(data, "feature_a string, feature_b string, pearson double, spearman double")


def member_activity_bins(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Members binned into ``bins`` groups of about equal size by their number of current ratings.

    Bin edges come from Spark's approximate quantile sketch.
    """
    per = current_ratings(read_table(spark, data_dir, "ratings")).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    model = QuantileDiscretizer(numBuckets=bins, inputCol="n", outputCol="bin", relativeError=0.001).fit(per)
    return model.transform(per).select("user_id", F.col("n").cast("bigint").alias("ratings"), F.col("bin").cast("int").alias("bin"))


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 9, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Current ratings in ``bins`` even bins over [lo, hi], right-open except the last.

    Values outside the range are left out; every bin is listed, empty ones with 0.
    """
    width = (hi - lo) / bins
    r = current_ratings(read_table(spark, data_dir, "ratings")).select("rating").where(
        F.col("rating").between(lo, hi)
    )
    idx = F.least(F.floor((F.col("rating") - lo) / width), F.lit(bins - 1)).cast("int")
    counts = r.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * width).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * width).alias("upper"),
    )
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).alias("n")
    )


RATING_HISTOGRAM_SQL = _CURRENT_CTE + """
, b AS (SELECT CAST(least(floor((rating - 0.5) / 0.5), 8) AS INTEGER) AS bin FROM cur WHERE rating BETWEEN 0.5 AND 5.0)
SELECT CAST(r.i AS INTEGER) AS bin, 0.5 + r.i * 0.5 AS lower, 0.5 + (r.i + 1) * 0.5 AS upper, count(b.bin) AS n
FROM range(9) r(i) LEFT JOIN b ON b.bin = r.i GROUP BY r.i
"""
