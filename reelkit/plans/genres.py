"""Catalog and genre jobs.

Genre statistics never join raw ratings to genres.  Current ratings are first
folded into a per-film rating histogram (at most ten rows per film: the valid
half stars), and only that histogram meets the exploded genre list.  A
blockbuster with millions of ratings therefore contributes ten rows to the
genre join, so the hottest film cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.functions.catalog import NO_GENRES, clean_name, genre_list, genre_vector, release_year
from reelkit.functions.stats import chi2_p_value
from reelkit.operators.current import HALF_STARS, current_ratings
from reelkit.operators.ranking import top_per_group
from reelkit.plans.ratings import _CURRENT_CTE
from reelkit.sources.tables import read_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "ratings"))


def film_histogram(current: DataFrame) -> DataFrame:
    """(movie_id, rating, c): how many current ratings of each value a film has."""
    return current.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))


def film_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): one row per genre of each catalogued film."""
    return movies.select("movie_id", F.explode(genre_list("genres")).alias("genre"))


def genre_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """(genre, rating, c) over current ratings of catalogued films."""
    hist = film_histogram(_current(spark, data_dir))
    fg = film_genres(read_table(spark, data_dir, "movies"))
    return hist.join(fg, "movie_id").groupBy("genre", "rating").agg(F.sum("c").alias("c"))


_GENRE_CTE = _CURRENT_CTE + """
, fg AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres <> '(no genres listed)')
, gr AS (SELECT fg.genre, cur.rating, cur.movie_id FROM cur JOIN fg USING (movie_id))
"""


# ---------------------------------------------------------------- catalog

def movie_title_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "movies")
    return m.select("movie_id", clean_name("title").alias("name"), release_year("title").alias("year"))


MOVIE_TITLE_PARSE_SQL = """
WITH t AS (SELECT movie_id, trim(title, ' \t\n\r') AS t FROM movies),
y AS (SELECT movie_id, t,
  CASE WHEN regexp_matches(t, '\\((\\d{4})\\)$') THEN CAST(regexp_extract(t, '\\((\\d{4})\\)$', 1) AS INTEGER) END AS year,
  CASE WHEN regexp_matches(t, '\\((\\d{4})\\)$') THEN trim(regexp_replace(t, '\\((\\d{4})\\)$', ''), ' \t\n\r') ELSE t END AS nm
  FROM t)
SELECT movie_id,
  CASE WHEN regexp_matches(nm, ', (The|A|An)$')
       THEN regexp_extract(nm, ', (The|A|An)$', 1) || ' ' || regexp_replace(nm, ', (The|A|An)$', '')
       ELSE nm END AS name,
  year
FROM y
"""


def movie_genres_long(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "movies")
    parts = F.when(F.col("genres") == NO_GENRES, F.array().cast("array<string>")).otherwise(
        F.split("genres", r"\|", -1)
    )
    return m.select("movie_id", F.posexplode_outer(parts).alias("position", "genre")).select(
        "movie_id", F.col("position").cast("int").alias("position"), "genre"
    )


MOVIE_GENRES_LONG_SQL = """
SELECT movie_id, CAST(NULL AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS genre FROM movies WHERE genres = '(no genres listed)'
UNION ALL
SELECT movie_id, CAST(generate_subscripts(string_split(genres, '|'), 1) - 1 AS INTEGER) AS position,
  unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres <> '(no genres listed)'
"""


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready features per catalogued film."""
    movies = read_table(spark, data_dir, "movies")
    stats = _current(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    return movies.join(stats, "movie_id", "left").select(
        "movie_id",
        release_year("title").alias("year"),
        genre_vector("genres").alias("genre_vector"),
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        F.log1p(F.coalesce("n_ratings", F.lit(0))).alias("log_n"),
        "mean_rating",
    )


# ---------------------------------------------------------------- genre statistics

def genre_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = film_histogram(_current(spark, data_dir))
    movies = read_table(spark, data_dir, "movies")
    fg = movies.select(
        "movie_id",
        F.explode(genre_list("genres")).alias("genre"),
        (release_year("title") - F.pmod(release_year("title"), F.lit(10))).alias("decade"),
    )
    rolled = (
        hist.join(fg, "movie_id")
        .rollup("genre", "decade")
        .agg(
            F.grouping_id().alias("_gid"),
            F.sum("c").alias("n"),
            (F.sum(F.col("c") * F.col("rating")) / F.sum("c")).alias("mean_rating"),
        )
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.alias("level"), "genre", "decade", "n", "mean_rating")


GENRE_DECADE_ROLLUP_SQL = _GENRE_CTE + """
, yr AS (SELECT movie_id, CASE WHEN regexp_matches(rtrim(title, ' \t\n\r'), '\\((\\d{4})\\)$')
    THEN CAST(regexp_extract(rtrim(title, ' \t\n\r'), '\\((\\d{4})\\)$', 1) AS INTEGER) END AS year FROM movies)
, g AS (SELECT gr.genre, gr.rating, yr.year - yr.year % 10 AS decade FROM gr JOIN yr USING (movie_id))
SELECT CAST(CASE grouping(genre, decade) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  genre, decade, count(*) AS n, avg(rating) AS mean_rating
FROM g GROUP BY ROLLUP (genre, decade)
"""


def genre_rating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    gh = genre_histogram(spark, data_dir)
    genres = gh.select("genre").distinct()
    grid = genres.select("genre", F.explode(F.array(*[F.lit(v) for v in HALF_STARS])).alias("rating"))
    return grid.join(gh, ["genre", "rating"], "left").select(
        "genre", "rating", F.coalesce("c", F.lit(0)).cast("bigint").alias("n")
    )


GENRE_RATING_CROSSTAB_SQL = _GENRE_CTE + """
, vals AS (SELECT unnest([0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0]) AS rating)
, c AS (SELECT genre, rating, count(*) AS n FROM gr GROUP BY genre, rating)
SELECT g.genre, CAST(v.rating AS DOUBLE) AS rating, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT genre FROM gr) g CROSS JOIN vals v LEFT JOIN c ON c.genre = g.genre AND c.rating = v.rating
"""


def genre_rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    gh = genre_histogram(spark, data_dir)
    base = gh.groupBy("genre").agg(
        F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("rating")) / F.sum("c")).alias("mean")
    )
    d = F.col("rating") - F.col("mean")
    m = gh.join(base, "genre").groupBy("genre", "n", "mean").agg(
        (F.sum(F.col("c") * d * d) / F.first("n")).alias("m2"),
        (F.sum(F.col("c") * d * d * d) / F.first("n")).alias("m3"),
        (F.sum(F.col("c") * d * d * d * d) / F.first("n")).alias("m4"),
    )
    return m.select(
        "genre",
        "n",
        "mean",
        F.when(F.col("n") > 1, F.col("n") * F.col("m2") / (F.col("n") - 1)).alias("var_samp"),
        F.col("m2").alias("var_pop"),
        F.when(F.col("m2") != 0, F.col("m3") / F.pow("m2", 1.5)).alias("skewness"),
        F.when(F.col("m2") != 0, F.col("m4") / (F.col("m2") * F.col("m2")) - 3).alias("kurtosis"),
    )


GENRE_RATING_MOMENTS_SQL = _GENRE_CTE + """
, b AS (SELECT genre, count(*) AS n, avg(rating) AS mean FROM gr GROUP BY genre)
, m AS (SELECT b.genre, b.n, b.mean, sum(power(rating - mean, 2)) / b.n AS m2,
         sum(power(rating - mean, 3)) / b.n AS m3, sum(power(rating - mean, 4)) / b.n AS m4
        FROM gr JOIN b USING (genre) GROUP BY b.genre, b.n, b.mean)
SELECT genre, n, mean, CASE WHEN n > 1 THEN n * m2 / (n - 1) END AS var_samp, m2 AS var_pop,
  CASE WHEN m2 <> 0 THEN m3 / power(m2, 1.5) END AS skewness,
  CASE WHEN m2 <> 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM m
"""


def genre_rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles (value at position ceil(p n)), fences, whiskers and outliers.

    Positions are read off the cumulative genre histogram — at most ten rows
    per genre — so no genre's ratings are ever sorted.
    """
    gh = genre_histogram(spark, data_dir)
    w = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    cum = gh.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy("genre")))

    def q(p: float):
        return F.min(F.when(F.col("cum") >= F.ceil(F.lit(p) * F.col("n")), F.col("rating")))

    quart = cum.groupBy("genre").agg(F.first("n").alias("n"), q(0.25).alias("q25"), q(0.5).alias("q50"), q(0.75).alias("q75"))
    quart = quart.withColumn("iqr", F.col("q75") - F.col("q25")).withColumn(
        "lower_fence", F.col("q25") - 1.5 * F.col("iqr")
    ).withColumn("upper_fence", F.col("q75") + 1.5 * F.col("iqr"))
    inside = (F.col("rating") >= F.col("lower_fence")) & (F.col("rating") <= F.col("upper_fence"))
    extra = gh.join(quart.select("genre", "lower_fence", "upper_fence"), "genre").groupBy("genre").agg(
        F.min(F.when(inside, F.col("rating"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("rating"))).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("c")).otherwise(0)).alias("outliers"),
    )
    return quart.join(extra, "genre").select(
        "genre", "n", "q25", "q50", "q75", "iqr", "lower_fence", "upper_fence", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


GENRE_RATING_BOX_STATS_SQL = _GENRE_CTE + """
, o AS (SELECT genre, rating, row_number() OVER (PARTITION BY genre ORDER BY rating) AS pos,
               count(*) OVER (PARTITION BY genre) AS n FROM gr)
, q AS (SELECT genre, any_value(n) AS n,
    min(CASE WHEN pos = ceil(0.25 * n) THEN rating END) AS q25,
    min(CASE WHEN pos = ceil(0.5 * n) THEN rating END) AS q50,
    min(CASE WHEN pos = ceil(0.75 * n) THEN rating END) AS q75 FROM o GROUP BY genre)
, f AS (SELECT *, q75 - q25 AS iqr, q25 - 1.5 * (q75 - q25) AS lower_fence, q75 + 1.5 * (q75 - q25) AS upper_fence FROM q)
SELECT f.genre, f.n, q25, q50, q75, iqr, lower_fence, upper_fence,
  min(CASE WHEN rating BETWEEN lower_fence AND upper_fence THEN rating END) AS whisker_low,
  max(CASE WHEN rating BETWEEN lower_fence AND upper_fence THEN rating END) AS whisker_high,
  CAST(sum(CASE WHEN rating BETWEEN lower_fence AND upper_fence THEN 0 ELSE 1 END) AS BIGINT) AS outliers
FROM f JOIN gr USING (genre)
GROUP BY f.genre, f.n, q25, q50, q75, iqr, lower_fence, upper_fence
"""


def genre_liking_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square of genre against liked (rating >= 4.0)."""
    gh = genre_histogram(spark, data_dir).withColumn("liked", F.col("rating") >= 4.0)
    obs = gh.groupBy("genre").agg(
        F.sum(F.when(F.col("liked"), F.col("c")).otherwise(0)).alias("o1"),
        F.sum(F.when(~F.col("liked"), F.col("c")).otherwise(0)).alias("o0"),
    ).withColumn("row", F.col("o1") + F.col("o0"))
    # Table margins as one scalar subquery of four fields.
    tot = obs.select(
        F.struct(F.sum("o1").alias("c1"), F.sum("o0").alias("c0"), F.sum("row").alias("N"),
                 F.count(F.lit(1)).alias("G"))
    ).scalar()
    e1 = F.col("row") * tot["c1"] / tot["N"]
    e0 = F.col("row") * tot["c0"] / tot["N"]
    cell = F.try_divide((F.col("o1") - e1) ** 2, e1) + F.try_divide((F.col("o0") - e0) ** 2, e0)
    stat = obs.agg(F.sum(cell).alias("statistic"), F.count(F.lit(1)).alias("G"))
    return stat.select(
        "statistic",
        (F.col("G") - 1).cast("int").alias("dof"),
        chi2_p_value(F.col("statistic"), (F.col("G") - 1).cast("double")).alias("p_value"),
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 50) -> DataFrame:
    movies = read_table(spark, data_dir, "movies")
    stats = (
        _current(spark, data_dir)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
        .where(F.col("n") >= min_ratings)
    )
    per_genre = stats.join(
        movies.select("movie_id", "title", F.explode(genre_list("genres")).alias("genre")), "movie_id"
    )
    top = top_per_group(
        per_genre, ["genre"], [F.col("mean_rating").desc(), F.col("n").desc(), F.col("movie_id").asc()], k
    )
    return top.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n", "mean_rating")


TOP_MOVIES_PER_GENRE_SQL = _CURRENT_CTE + """
, s AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM cur GROUP BY movie_id HAVING count(*) >= 50)
, g AS (SELECT m.movie_id, m.title, unnest(string_split(m.genres, '|')) AS genre FROM movies m WHERE genres <> '(no genres listed)')
, r AS (SELECT g.genre, g.movie_id, g.title, s.n, s.mean_rating,
    row_number() OVER (PARTITION BY g.genre ORDER BY s.mean_rating DESC, s.n DESC, g.movie_id) AS rank
    FROM g JOIN s USING (movie_id))
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, n, mean_rating FROM r WHERE rank <= 10
"""
