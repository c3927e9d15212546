import pytest
from pyspark.sql import functions as F

from reelkit.plans import tagging as T
from tests.oracle import assert_same, duck

CASES = [
    (T.top_tag_per_title, T.TOP_TAG_PER_TITLE_SQL),
    (T.tagged_ratings, T.TAGGED_RATINGS_SQL),
    (T.user_tag_ranking, T.USER_TAG_RANKING_SQL),
    (T.user_favourite_tags, T.USER_FAVOURITE_TAGS_SQL),
    (T.deepest_ranked_user_tags, T.DEEPEST_RANKED_USER_TAGS_SQL),
    (T.tag_ranking, T.TAG_RANKING_SQL),
    (T.worst_tags, T.WORST_TAGS_SQL),
    (T.top_tag_rating_correlation, T.TOP_TAG_RATING_CORRELATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


def test_best_tag_edge_cases(spark):
    movies = spark.createDataFrame(
        [(1, "Same (2000)"), (2, "Same (2000)"), (3, None), (4, "Solo"), (5, "Empty")],
        "movie_id long, title string",
    ).withColumn("genres", F.lit("Drama"))
    tags = spark.createDataFrame([(10, "a"), (11, "b"), (12, "c")], "tag_id long, tag string")
    scores = spark.createDataFrame(
        [(1, 10, 0.9), (2, 11, 0.9), (2, 12, 0.5), (3, 10, 1.0), (4, 10, 0.2), (4, 99, 0.99),
         (5, 10, None), (1, 10, 0.9)],
        "movie_id long, tag_id long, relevance double",
    )
    got = sorted(tuple(r) for r in T.best_tag_per_title(movies, scores, tags).collect())
    # Tied maximum across two films of one title stays, the repeated score row too;
    # NULL title, unknown tag and all-NULL scores drop out.
    assert got == [("Same (2000)", "a", 0.9), ("Same (2000)", "a", 0.9), ("Same (2000)", "b", 0.9),
                   ("Solo", "a", 0.2)]


def test_tag_ranking_nan_and_null(spark):
    tagged = spark.createDataFrame(
        [("x", 4.0), ("y", float("nan")), ("z", None), ("w", 4.0), ("v", 1.0)], "tag string, rating double"
    )
    got = {r["tag"]: r["rank"] for r in T.rank_tags(tagged).collect()}
    assert got == {"y": 1, "x": 2, "w": 2, "v": 3, "z": 4}


def test_jobs_report_row_counts(spark, sf001, tmp_path):
    from reelkit.plans.report import run_job

    n = run_job(spark, T.top_tag_per_title, sf001, str(tmp_path / "best"))
    assert n == len(duck(sf001, T.TOP_TAG_PER_TITLE_SQL))
    m = run_job(spark, T.tagged_ratings, sf001, str(tmp_path / "tagged"))
    assert m == len(duck(sf001, T.TAGGED_RATINGS_SQL))


@pytest.mark.parametrize("job", [T.top_tag_per_title, T.tagged_ratings])
def test_queries_report_their_row_count(spark, sf0001, job):
    result = job(spark, sf0001)
    rows = len(result.collect())
    assert rows and result._jdf.queryExecution().observedMetrics().apply(job.__name__).getLong(0) == rows
