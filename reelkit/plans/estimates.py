"""Fitted curves, effects and lifetimes, and totals estimated from a sample."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.catalog import genre_list
from reelkit.functions.weblog import with_fields
from reelkit.operators.current import current_ratings, valid_ratings
from reelkit.operators.matrix import tall_qr
from reelkit.plans.models import _write_metrics
from reelkit.plans.text import review_lexicon_scores
from reelkit.session import run_folder
from reelkit.sources.tables import read_table

# ---------------------------------------------------------------- how long members stay

# A member is taken to have stopped after so many days without a rating.
STOPPED_AFTER = 365
# Days of a member's first ratings that predictions may use.
EARLY_DAYS = 30
LIFETIME_FEATURES = ["early_ratings", "early_active_days", "early_span", "early_mean", "waited", "named"]
# Lifetimes of a single rating count as an hour, since the model works on their logarithm.
_SHORTEST = 1 / 24


def member_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating member's observed lifetime and what was known of them after their first month."""
    rows = valid_ratings(read_table(spark, data_dir, "ratings")).select("user_id", "rating", "ts")
    day = 86_400_000_000
    ends = rows.groupBy("user_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    age = (F.unix_micros("ts") - F.unix_micros("first")) / day
    early = (
        rows.join(ends, "user_id").withColumn("age", age).where(F.col("age") <= EARLY_DAYS).groupBy("user_id")
        .agg(
            F.log1p(F.count(F.lit(1))).alias("early_ratings"), F.count_distinct(F.floor("age")).cast("double").alias("early_active_days"),
            F.max("age").alias("early_span"), F.avg("rating").alias("early_mean"),
        )
    )
    members = read_table(spark, data_dir, "members").groupBy("user_id").agg(
        F.min("joined").alias("joined"), F.max(F.col("name").isNotNull().cast("double")).alias("named")
    )
    latest = ends.select(F.max("last")).scalar()
    waited = F.log1p(F.greatest((F.unix_micros("first") - F.unix_micros("joined")) / day, F.lit(0.0)))
    return ends.join(early, "user_id").join(members, "user_id", "left").select(
        "user_id", ((F.unix_micros("last") - F.unix_micros("first")) / day).alias("days"),
        (F.unix_micros(latest) - F.unix_micros("last") > STOPPED_AFTER * day).alias("stopped"),
        *LIFETIME_FEATURES[:4], F.coalesce(waited, F.lit(0.0)).alias("waited"), F.coalesce("named", F.lit(0.0)).alias("named"),
    )


def member_lifetimes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Days for which each member keeps rating, and the days expected from their first month.

    Members who still rate have an unknown lifetime of at least the days seen;
    an accelerated failure time model learns from them too.  Every fifth member
    is left out of the fit.  The model is saved, and its metrics tell by what
    factor one standard deviation more of each feature changes the lifetime.
    With no stopped member to learn from, everyone gets the mean days seen.
    """
    out = out_dir or run_folder(spark, "member_lifetimes")
    member_traits(spark, data_dir).write.parquet(f"{out}/traits")
    traits = (
        spark.read.parquet(f"{out}/traits")
        .withColumn("label", F.greatest("days", F.lit(_SHORTEST))).withColumn("censor", F.col("stopped").cast("double"))
    )
    train = traits.where("user_id % 5 != 0")
    if train.where("stopped").isEmpty():
        mean = traits.select(F.greatest(F.avg("days"), F.lit(_SHORTEST))).scalar()
        return traits.select("user_id", "days", "stopped", mean.alias("expected_days"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=LIFETIME_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        AFTSurvivalRegression(quantileProbabilities=[0.5], quantilesCol="quantiles"),
    ]).fit(train)
    model.write().overwrite().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    factors = np.exp(model.stages[-1].coefficients.toArray()).tolist()
    _write_metrics(spark, out, {"lifetime_factor": dict(zip(LIFETIME_FEATURES, factors))})
    expected = F.get(vector_to_array("quantiles"), F.lit(0))
    return model.transform(traits).select("user_id", "days", "stopped", expected.alias("expected_days"))


# ---------------------------------------------------------------- calibrated sentiment

def review_sentiment_calibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance that a review's writer liked the film, as a rising curve of its mean word score.

    The curve is the best one that never falls.  Reviews of one score are
    summed up before it is fitted, so the fit sees distinct scores only.
    """
    out = out_dir or run_folder(spark, "review_sentiment_calibration")
    liked = F.when(F.col("stars").isNotNull() & ~F.isnan("stars"), F.col("stars") >= 4.0)
    scored = review_lexicon_scores(spark, data_dir).select("review_id", "mean_score", liked.alias("liked"))
    points = (
        scored.where("mean_score IS NOT NULL AND liked IS NOT NULL").groupBy("mean_score")
        .agg(F.avg(F.col("liked").cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    )
    points.write.parquet(f"{out}/points")
    points = spark.read.parquet(f"{out}/points")
    if points.isEmpty():
        return scored.withColumn("chance", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="mean_score", weightCol="weight", predictionCol="chance")
    curve.fit(points).write().overwrite().save(f"{out}/curve")
    curve = IsotonicRegressionModel.load(f"{out}/curve")
    known = curve.transform(scored.withColumn("score", F.col("mean_score")).fillna(0.0, ["mean_score"]))
    return known.select(
        "review_id", F.col("score").alias("mean_score"), "liked", F.when(F.col("score").isNotNull(), F.col("chance")).alias("chance")
    )


# ---------------------------------------------------------------- what a genre does to a rating

def genre_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares effect of each genre on a rating, with its standard error.

    All ratings of a film share its genres, so a film is one weighted row of
    the fit and the spread within films is added to the residual.  The rows are
    reduced to one small triangular factor, from which everything follows.
    """
    films = read_table(spark, data_dir, "movies").select("movie_id", F.array_distinct(genre_list("genres")).alias("genres"))
    # The catalog's list of genre names; it doesn't grow with the films.
    names = sorted(r[0] for r in films.select(F.explode("genres")).distinct().collect())
    rated = (
        current_ratings(read_table(spark, data_dir, "ratings")).groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"), F.var_pop("rating").alias("var"))
        .join(films, "movie_id")
    )
    weight = F.sqrt(F.col("n").cast("double"))
    row = [F.lit(1.0), *(F.array_contains("genres", g).cast("double") for g in names), F.col("mean")]
    path = f"{run_folder(spark, 'genre_rating_effects')}/films"
    rated.select("n", (F.col("n") * F.col("var")).alias("within"), "genres", F.array(*[weight * x for x in row]).alias("row")).write.parquet(path)
    rated = spark.read.parquet(path)
    total = rated.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("within"), F.lit(0.0))).first()
    counts = dict(rated.select("n", F.explode("genres").alias("g")).groupBy("g").agg(F.sum("n")).collect())

    r = tall_qr(rated, "row", len(names) + 2)
    x, y = r[:-1, :-1], r[:-1, -1]
    _, size, right = np.linalg.svd(x)
    rank = int((size > max(size[0], 1e-300) * 1e-10).sum()) if total[0] else 0
    kept = right[:rank] / size[:rank, None]
    inverse = kept.T @ kept
    effects = inverse @ (x.T @ y)
    free = total[0] - rank
    variance = (total[1] + float(np.sum((y - x @ effects) ** 2)) + float(r[-1, -1]) ** 2) / free if free > 0 else None
    # A direction that the ratings don't touch may change the columns it names at will.
    fixed = np.abs(right[rank:]).max(axis=0, initial=0.0) < 1e-8
    rows = [
        (
            name, int(total[0] if name is None else counts.get(name, 0)), float(effects[i]) if fixed[i] else None,
            float(np.sqrt(variance * inverse[i, i])) if fixed[i] and variance is not None else None,
        )
        for i, name in enumerate([None, *names])
    ]
    return spark.createDataFrame(rows, "genre string, ratings long, effect double, std_error double")


# ---------------------------------------------------------------- traffic from a sample

# Share of log lines that are parsed.
DRAWN_SHARE = 0.2


def daily_traffic_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes sent per day with a 95% interval, from a random fifth of the log lines.

    Whether a line is drawn depends on a hash of its id alone, so the same log
    gives the same draw; only drawn lines are parsed.  A day with a single
    drawn line borrows the spread of the whole sample.
    """
    log_lines = read_table(spark, data_dir, "weblog")
    is_drawn = F.pmod(F.xxhash64("log_id", F.lit("traffic")), F.lit(1_000_000)) < int(DRAWN_SHARE * 1_000_000)
    parsed = with_fields(log_lines.where(is_drawn)).where("parsed")
    sent = parsed.select("received", F.coalesce(F.col("bytes").try_cast("double"), F.lit(0.0)).alias("size"))
    day = F.to_date("received").alias("day")
    # Lines that don't parse sent nothing; they count by their number alone.
    sizes = sent.groupBy(day).agg(F.sum("size").alias("sum"), F.sum(F.col("size") * F.col("size")).alias("squares"))
    days = (
        log_lines.groupBy(day).agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_drawn).alias("drawn"))
        .join(sizes, "day", "left").fillna(0.0, ["sum", "squares"])
    )
    spread = lambda n, total, squares: F.when(n > 1, F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1))
    overall = days.select(F.coalesce(spread(F.sum("drawn"), F.sum("sum"), F.sum("squares")), F.lit(0.0))).scalar()
    var = F.coalesce(spread(F.col("drawn"), F.col("sum"), F.col("squares")), overall)
    margin = 1.96 * F.col("lines") * F.sqrt(var / F.col("drawn") * (1 - F.col("drawn") / F.col("lines")))
    total = F.col("lines") * F.col("sum") / F.col("drawn")
    seen = F.col("drawn") > 0
    # What was seen was sent, so the interval never starts below it.
    return days.select(
        "day", "lines", "drawn", F.when(seen, total).alias("bytes"),
        F.when(seen, F.greatest(total - margin, F.col("sum"))).alias("low"), F.when(seen, total + margin).alias("high"),
    )
