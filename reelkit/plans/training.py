"""Tables that rating models train on, and plays expected from what is known of a film."""

from __future__ import annotations

import json

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.functions.catalog import genre_list
from reelkit.operators.current import current_ratings
from reelkit.operators.ordered import running_aggregates
from reelkit.plans.models import _write_metrics
from reelkit.plans.timelines import distinct_events
from reelkit.session import ensure_checkpoint_dir, run_folder
from reelkit.sources.tables import read_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "ratings")).select("user_id", "movie_id", "rating", "ts")


# ---------------------------------------------------------------- the dense core

def dense_core(rows: DataFrame, sides: tuple[str, str], least: int) -> DataFrame:
    """The largest part of ``rows`` in which every value of both ``sides`` has ``least`` rows or more.

    Each pass drops the values with too few rows, which may leave others with
    too few, until a pass drops nothing.  Passes are checkpointed, so a lost
    executor repeats one of them at most.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    size, before = rows.count(), -1
    while size != before:
        for side in sides:
            enough = rows.groupBy(side).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
            rows = rows.join(enough, side, "left_semi")
        rows = rows.checkpoint()
        size, before = rows.count(), size
    return rows


def ratings_core(spark: SparkSession, data_dir: str, least: int = 10) -> DataFrame:
    """Current ratings of members and films with at least ``least`` ratings among each other."""
    core = dense_core(_current(spark, data_dir), ("user_id", "movie_id"), least)
    return core.select("user_id", "movie_id", "rating", "ts")


# ---------------------------------------------------------------- training rows

def earlier_ratings(current: DataFrame, key: str, other: str) -> DataFrame:
    """Add ``<key>_n`` and ``<key>_mean``: the key's ratings at a strictly earlier time, NULL mean if none.

    Running totals leave out ratings of the same instant by taking those of its
    first rating, less that rating itself.
    """
    totals = running_aggregates(current, [key], ["ts", other], "ts", "rating")
    first = F.min(F.struct("running_n", "running_sum", "rating")).over(Window.partitionBy(key, "ts"))
    n, total = F.col("_first.running_n") - 1, F.col("_first.running_sum") - F.col("_first.rating")
    return totals.withColumn("_first", first).select(
        *current.columns, n.cast("double").alias(f"{key}_n"), F.try_divide(total, n).alias(f"{key}_mean")
    )


def genre_names(films: DataFrame) -> list[str]:
    """Names of all genres in ``films``, in code-point order; a fixed vocabulary of a few dozen."""
    return sorted(r[0] for r in films.select(F.explode(genre_list("genres"))).distinct().collect())


def rating_training_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each current rating with what was known of its member and film before it, scaled, and its film's genres.

    Also writes the rows as text files of labelled sparse vectors, and the order
    and scaling of the features, which a model needs to score new ratings.
    """
    out = out_dir or run_folder(spark, "rating_training_rows")
    known = earlier_ratings(earlier_ratings(_current(spark, data_dir), "user_id", "movie_id"), "movie_id", "user_id")
    known.write.parquet(f"{out}/known")
    known = spark.read.parquet(f"{out}/known")
    history = ["user_id_n", "user_id_mean", "movie_id_n", "movie_id_mean"]
    scales = known.agg(*[f(c).alias(f"{c} {f.__name__}") for c in history for f in (F.avg, F.stddev_samp)]).first()

    def scaled(column: str):
        mean, spread = scales[f"{column} avg"], scales[f"{column} stddev_samp"]
        return F.coalesce((F.col(column) - mean) / spread, F.lit(0.0)) if spread else F.lit(0.0)

    films = read_table(spark, data_dir, "movies")
    names = genre_names(films)
    genres = films.select("movie_id", genre_list("genres").alias("genres"))
    has = [F.coalesce(F.array_contains("genres", name), F.lit(False)).cast("double") for name in names]
    rows = known.join(genres, "movie_id", "left").select(
        "user_id", "movie_id", "rating", F.array(*[scaled(c) for c in history], *has).alias("features")
    )
    rows.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    order = ["member_ratings", "member_mean", "film_ratings", "film_mean", *names]
    # The assembler keeps vectors sparse, so zeros take no room in the text.
    single = rows.select("rating", *[F.get("features", F.lit(i)).alias(f"f{i}") for i in range(len(order))])
    vectors = VectorAssembler(inputCols=single.columns[1:], outputCol="features").transform(single)
    vectors.select(F.col("rating").alias("label"), "features").write.format("libsvm").save(f"{out}/vectors")
    scaling = [{"feature": f, "mean": scales[f"{c} avg"], "deviation": scales[f"{c} stddev_samp"]} for f, c in zip(order, history)]
    lines = [json.dumps(f) for f in scaling + [{"feature": name} for name in names]]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{out}/features")
    return rows


# ---------------------------------------------------------------- expected plays

def expected_film_plays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each film's plays beside those its genres and number of ratings suggest.

    A Poisson regression over all films; its coefficient of each genre is in
    the metrics.  Likelihood keeps growing as the coefficient of a genre that
    nobody plays falls, so films of such a genre are expected to have no plays.
    """
    out = out_dir or run_folder(spark, "expected_film_plays")
    events = read_table(spark, data_dir, "activity").select("event_id", "ts", "user_id", "event_type", "movie_id", "received")
    count, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
    plays = distinct_events(events).where("event_type = 'play'").groupBy("movie_id").agg(count.alias("plays"))
    rated = _current(spark, data_dir).groupBy("movie_id").agg(count.alias("ratings"))
    films = read_table(spark, data_dir, "movies")
    names = genre_names(films)
    films = films.join(plays, "movie_id", "left").join(rated, "movie_id", "left").select(
        "movie_id", F.coalesce("plays", none).alias("plays"), F.log1p(F.coalesce("ratings", none)).alias("ratings"),
        F.coalesce(genre_list("genres"), F.array()).alias("genres"),
    )
    films.write.parquet(f"{out}/films")
    films = spark.read.parquet(f"{out}/films")

    played = films.where("plays > 0").select(F.explode("genres")).distinct().collect()
    played = [name for name in names if name in {r[0] for r in played}]
    unplayed = F.arrays_overlap("genres", F.array(*[F.lit(n) for n in names if n not in played]).cast("array<string>"))
    if films.where("plays > 0").isEmpty():
        return films.select("movie_id", "plays", F.lit(0.0).alias("expected"))
    model = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="plays", predictionCol="expected", maxIter=50, tol=1e-9
    )
    rows = films.where(~unplayed).select(
        "movie_id", "plays", "ratings", *[F.array_contains("genres", name).cast("double").alias(f"g{i}") for i, name in enumerate(played)]
    )
    rows = VectorAssembler(inputCols=rows.columns[2:], outputCol="features").transform(rows)
    fitted = model.fit(rows)
    fitted.write().overwrite().save(f"{out}/model")
    weights = fitted.coefficients.toArray().tolist()
    _write_metrics(spark, out, {
        "constant": fitted.intercept, "ratings": weights[0], "genres": dict.fromkeys(names) | dict(zip(played, weights[1:])),
    })
    silent = films.where(unplayed).select("movie_id", "plays", F.lit(0.0).alias("expected"))
    return fitted.transform(rows).select("movie_id", "plays", "expected").unionByName(silent)
