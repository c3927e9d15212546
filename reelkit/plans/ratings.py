"""Rating jobs: the current-ratings table and the statistics built on it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.operators.current import (
    HALF_STARS,
    current_ratings,
    split_by_time,
    valid_ratings,
)
from reelkit.operators.ranking import value_ranks
from reelkit.operators.tables import VersionedTable
from reelkit.session import run_folder
from reelkit.sources.tables import SCHEMAS, read_table

RATING_COLS = ["user_id", "movie_id", "rating", "ts"]


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "ratings"))


# ---------------------------------------------------------------- current-ratings table

def merge_ratings(spark: SparkSession, table_root: str, new_rows: DataFrame) -> DataFrame:
    """Merge rating rows into the current-ratings table at ``table_root``.

    The table keeps the distinct valid versions seen so far and the current
    rating derived from them.  Merging the same rows again, or any subset of
    them, yields the same table: versions are a set, and the current row is a
    pure function of that set.  Only the parts that hold the new rows' members
    are read and rewritten.
    """
    table = VersionedTable(spark, table_root, "user_id")
    incoming = valid_ratings(new_rows.select(*RATING_COLS))
    parts = table.touched(incoming)
    if parts:
        old = table.read("versions", parts)
        versions = (incoming if old is None else old.unionByName(incoming)).dropDuplicates(RATING_COLS)
        table.commit(
            parts,
            {
                "versions": lambda base: versions,
                "current": lambda base: current_ratings(spark.read.parquet(f"{base}/versions")),
            },
        )
    return read_merged(spark, table_root)


def read_merged(spark: SparkSession, table_root: str) -> DataFrame:
    """The current ratings at ``table_root``; no rows before the first merge."""
    merged = VersionedTable(spark, table_root, "user_id").read("current")
    return current_ratings(spark.createDataFrame([], SCHEMAS["ratings"])) if merged is None else merged


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "current_ratings")
    return merge_ratings(spark, root, read_table(spark, data_dir, "ratings")).select(
        "user_id", "movie_id", "rating", "ts", "n_versions"
    )


_CURRENT_CTE = """
WITH v AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) AND ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
),
cur AS (
  SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*) AS n_versions
  FROM v GROUP BY user_id, movie_id
)
"""

RATINGS_UPSERT_SQL = _CURRENT_CTE + "SELECT user_id, movie_id, rating, ts, n_versions FROM cur"


# ---------------------------------------------------------------- daily figures

def daily_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "ratings").where(
        F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    return r.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct("user_id").alias("distinct_users"),
        F.countDistinct("movie_id").alias("distinct_movies"),
    )


DAILY_RATING_AVERAGES_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS n, avg(rating) AS mean_rating,
  count(DISTINCT user_id) AS distinct_users, count(DISTINCT movie_id) AS distinct_movies
FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1
"""


def approx_daily_raters(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Distinct raters per day from a mergeable HLL sketch with 2^lg_k buckets.

    The sketch keeps exact hash coupons while a day is small and switches to
    a fixed-size register array (about 1.04 / sqrt(2^lg_k) relative error)
    once it grows, so memory per day stays bounded at any scale.
    """
    r = read_table(spark, data_dir, "ratings")
    return r.groupBy(F.to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("raters"),
        F.count(F.lit(1)).alias("rows"),
    )


# ---------------------------------------------------------------- snapshot diff

def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer comparison of two current-ratings snapshots.

    Both sides come out of an aggregate hash-partitioned on the pair, so the
    join reuses that partitioning instead of shuffling again.
    """
    o = old.select("user_id", "movie_id", F.col("rating").alias("old_rating"))
    n = new.select("user_id", "movie_id", F.col("rating").alias("new_rating"))
    change = (
        F.when(F.col("old_rating").isNull(), "added")
        .when(F.col("new_rating").isNull(), "removed")
        .when(F.col("old_rating") != F.col("new_rating"), "changed")
        .otherwise("same")
    )
    return o.join(n, ["user_id", "movie_id"], "full").select(
        "user_id", "movie_id", "old_rating", "new_rating", change.alias("change")
    )


def ratings_snapshot_diff(spark: SparkSession, data_dir: str, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    r = read_table(spark, data_dir, "ratings")
    old = current_ratings(r.where(F.col("ts") < F.lit(as_of).cast("timestamp")))
    return snapshot_diff(old, current_ratings(r))


# ---------------------------------------------------------------- distributions

DENSITY_POINTS = [i * 0.25 for i in range(23)]


def kernel_density(values: DataFrame, col: str, points: list[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density of ``col`` at ``points``.

    The sum runs over the value histogram (a partial aggregate), so each
    distinct value is weighed once with its multiplicity; the points are an
    array exploded against that histogram, never joined to the rows.
    """
    hist = values.groupBy(F.col(col).alias("x")).agg(F.count(F.lit(1)).alias("c"))
    norm = 1.0 / (bandwidth * math.sqrt(2 * math.pi))
    contrib = hist.select(
        F.explode(F.array(*[F.lit(float(p)) for p in points])).alias("point"), "x", "c"
    ).select(
        "point",
        (F.col("c") * F.exp(-0.5 * F.pow((F.col("point") - F.col("x")) / bandwidth, 2))).alias("k"),
        "c",
    )
    total = hist.select(F.sum("c")).scalar()
    sums = contrib.groupBy("point").agg(F.sum("k").alias("k"))
    return sums.select("point", (F.col("k") * norm / total).alias("density"))


def rating_density(spark: SparkSession, data_dir: str, bandwidth: float = 0.25) -> DataFrame:
    return kernel_density(_current(spark, data_dir), "rating", DENSITY_POINTS, bandwidth)


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "ratings")
    counts = r.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.select(F.struct(F.sum("n").alias("all"), F.max("n").alias("top"))).scalar()
    return counts.select(
        "rating", "n", (F.col("n") / totals["all"]).alias("share"), (F.col("n") == totals["top"]).alias("is_mode")
    )


RATING_VALUE_COUNTS_SQL = """
WITH c AS (SELECT rating, count(*) AS n FROM ratings GROUP BY rating)
SELECT rating, n, n / (SELECT sum(n) FROM c) AS share, n = (SELECT max(n) FROM c) AS is_mode FROM c
"""


# ---------------------------------------------------------------- per film and member

def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.avg((F.col("rating") >= 4.0).cast("double")).alias("high_share"),
    )


MOVIE_RATING_STATS_SQL = _CURRENT_CTE + """
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
  min(rating) AS min_rating, max(rating) AS max_rating, avg(CASE WHEN rating >= 4.0 THEN 1.0 ELSE 0.0 END) AS high_share
FROM cur GROUP BY movie_id
"""


def movie_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per film from Spark's mergeable quantile sketch.

    ``percentile_approx`` returns values that occur, with a rank error of at
    most n / accuracy; small groups are answered exactly.
    """
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        _current(spark, data_dir)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("movie_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


def member_best_rated_film(spark: SparkSession, data_dir: str) -> DataFrame:
    best = F.min(F.struct((-F.col("rating")).alias("neg"), F.col("ts"), F.col("movie_id")))
    return (
        _current(spark, data_dir)
        .groupBy("user_id")
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("n"))
        .select(
            "user_id",
            (-F.col("_b.neg")).alias("best_rating"),
            F.col("_b.movie_id").alias("movie_id"),
            F.col("_b.ts").alias("ts"),
            "n",
        )
    )


MEMBER_BEST_RATED_FILM_SQL = _CURRENT_CTE + """
SELECT user_id, max(rating) AS best_rating,
  arg_min(movie_id, (-rating, ts, movie_id)) AS movie_id, arg_min(ts, (-rating, ts, movie_id)) AS ts, count(*) AS n
FROM cur GROUP BY user_id
"""


def new_member_ratings(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    members = read_table(spark, data_dir, "members").select("user_id", "joined")
    early = _current(spark, data_dir).join(members, "user_id").where(
        (F.col("ts") >= F.col("joined"))
        & (F.col("ts") < F.col("joined") + F.expr(f"INTERVAL {int(days)} DAYS"))
    )
    return early.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("early_n"),
        F.avg("rating").alias("early_mean"),
        F.min("ts").alias("first_rating_ts"),
    )


NEW_MEMBER_RATINGS_SQL = _CURRENT_CTE + """
SELECT c.user_id, count(*) AS early_n, avg(rating) AS early_mean, min(ts) AS first_rating_ts
FROM cur c JOIN members m ON m.user_id = c.user_id
WHERE c.ts >= m.joined AND c.ts < m.joined + INTERVAL 30 DAY
GROUP BY c.user_id
"""


def movie_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _current(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    r = value_ranks(counts, "n", descending=True)
    return r.select(
        "movie_id",
        "n",
        ((F.col("first_pos") + F.col("last_pos")) / 2.0).alias("avg_rank"),
        "dense_rank",
        F.when(F.col("total") > 1, (F.col("first_pos") - 1) / (F.col("total") - 1)).otherwise(F.lit(0.0)).alias(
            "pct_rank"
        ),
        (F.col("last_pos") / F.col("total")).alias("cume_dist"),
    )


MOVIE_POPULARITY_RANK_SQL = _CURRENT_CTE + """
, c AS (SELECT movie_id, count(*) AS n FROM cur GROUP BY movie_id)
SELECT movie_id, n,
  (rank() OVER (ORDER BY n DESC) + rank() OVER (ORDER BY n DESC) + count(*) OVER (PARTITION BY n) - 1) / 2.0 AS avg_rank,
  CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS dense_rank,
  CASE WHEN count(*) OVER () > 1 THEN (rank() OVER (ORDER BY n DESC) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS pct_rank,
  cume_dist() OVER (ORDER BY n DESC) AS cume_dist
FROM c
"""


def stratified_rating_sample(
    spark: SparkSession, data_dir: str, fractions: dict[float, float] | None = None, seed: int = 7
) -> DataFrame:
    """Bernoulli sample with a fraction per rating value; unlisted values (NULL, NaN) are dropped."""
    fractions = fractions if fractions is not None else {v: 0.1 for v in HALF_STARS}
    r = read_table(spark, data_dir, "ratings").where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    return r.sampleBy("rating", fractions, seed).select(*RATING_COLS)


def tagged_without_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = read_table(spark, data_dir, "tags")
    ratings = read_table(spark, data_dir, "ratings").select("user_id", "movie_id")
    pairs = tags.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("tag_rows"))
    return pairs.join(ratings, ["user_id", "movie_id"], "left_anti")


TAGGED_WITHOUT_RATING_SQL = """
SELECT user_id, movie_id, count(*) AS tag_rows FROM tags t
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = t.user_id AND r.movie_id = t.movie_id)
GROUP BY user_id, movie_id
"""


# ---------------------------------------------------------------- hold-out evaluation

def baseline_rating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-mean predictor fitted before 2024, judged on ratings from 2024 on."""
    train, test = split_by_time(_current(spark, data_dir))
    film_mean = train.groupBy("movie_id").agg(F.avg("rating").alias("film_mean"))
    overall = train.select(F.avg("rating")).scalar()
    pred = (
        test.join(film_mean, "movie_id", "left")
        .select("rating", F.coalesce(F.col("film_mean"), overall).alias("pred"))
        .withColumn("res", F.col("rating") - F.col("pred"))
    )
    s = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("res") * F.col("res")).alias("mse"),
        F.avg(F.abs("res")).alias("mae"),
        F.var_pop("rating").alias("var_y"),
        F.var_pop("res").alias("var_res"),
    )
    return s.select(
        "n",
        F.sqrt("mse").alias("rmse"),
        "mse",
        "mae",
        (1 - F.try_divide(F.col("mse"), F.col("var_y"))).alias("r2"),
        (1 - F.try_divide(F.col("var_res"), F.col("var_y"))).alias("explained_variance"),
    )


BASELINE_RATING_METRICS_SQL = _CURRENT_CTE + """
, tr AS (SELECT * FROM cur WHERE ts < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
te AS (SELECT * FROM cur WHERE ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
fm AS (SELECT movie_id, avg(rating) AS fmean FROM tr GROUP BY movie_id),
p AS (SELECT te.rating, te.rating - coalesce(fm.fmean, (SELECT avg(rating) FROM tr)) AS res
      FROM te LEFT JOIN fm USING (movie_id))
SELECT count(*) AS n, sqrt(avg(res*res)) AS rmse, avg(res*res) AS mse, avg(abs(res)) AS mae,
  1 - avg(res*res) / var_pop(rating) AS r2, 1 - var_pop(res) / var_pop(rating) AS explained_variance
FROM p
"""


def popularity_ranking_metrics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Precision, recall, MAP and NDCG at k of a most-popular-unseen recommender.

    Films get one global popularity position (count descending, id
    ascending).  A member's k best unseen films lie among the first
    k + (films they rated) positions, so candidates are generated by
    exploding that many positions per member — work linear in the ratings,
    with no member-by-film product.
    """
    train, test = split_by_time(_current(spark, data_dir))
    pop = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = value_ranks(pop, "n", descending=True)
    pos = ranked.withColumn(
        "pos",
        F.col("first_pos") + F.row_number().over(Window.partitionBy("n").orderBy("movie_id")) - 1,
    ).select("movie_id", "pos")
    films = pop.select(F.count(F.lit(1))).scalar()
    seen = train.select("user_id", "movie_id").join(pos, "movie_id")
    per_member = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("r"))
    cand = per_member.select(
        "user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("r") + k, films))).alias("pos")
    )
    unseen = cand.join(seen.select("user_id", "pos"), ["user_id", "pos"], "left_anti")
    recs = (
        unseen.withColumn("i", F.row_number().over(Window.partitionBy("user_id").orderBy("pos")))
        .where(F.col("i") <= k)
        .join(pos, "pos")
    )
    relevant = test.where(F.col("rating") >= 4.0).select("user_id", "movie_id")
    n_rel = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("rel"))
    hits = recs.join(relevant.withColumn("hit", F.lit(1)), ["user_id", "movie_id"], "left").fillna(0, ["hit"])
    w = Window.partitionBy("user_id").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    hits = hits.withColumn("cum", F.sum("hit").over(w))
    per = hits.groupBy("user_id").agg(
        F.sum("hit").alias("h"),
        F.sum(F.when(F.col("hit") == 1, F.col("cum") / F.col("i")).otherwise(0.0)).alias("ap_sum"),
        F.sum(F.when(F.col("hit") == 1, 1.0 / F.log2(F.col("i") + 1)).otherwise(0.0)).alias("dcg"),
    )
    per = per.join(n_rel, "user_id").withColumn(
        "idcg",
        F.aggregate(
            F.sequence(F.lit(1), F.least(F.col("rel"), F.lit(k)).cast("int")),
            F.lit(0.0),
            lambda acc, j: acc + 1.0 / F.log2(j + 1),
        ),
    )
    return per.agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("h") / k).alias("precision_at_10"),
        F.avg(F.col("h") / F.col("rel")).alias("recall_at_10"),
        F.avg(F.col("ap_sum") / F.least(F.col("rel"), F.lit(k))).alias("map_at_10"),
        F.avg(F.col("dcg") / F.col("idcg")).alias("ndcg_at_10"),
    )
