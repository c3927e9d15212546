import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelkit.plans import genres as G
from reelkit.plans import ratings as R
from tests.oracle import assert_same, duck

CASES = [
    (R.ratings_upsert, R.RATINGS_UPSERT_SQL),
    (R.daily_rating_averages, R.DAILY_RATING_AVERAGES_SQL),
    (R.rating_value_counts, R.RATING_VALUE_COUNTS_SQL),
    (R.movie_rating_stats, R.MOVIE_RATING_STATS_SQL),
    (R.member_best_rated_film, R.MEMBER_BEST_RATED_FILM_SQL),
    (R.new_member_ratings, R.NEW_MEMBER_RATINGS_SQL),
    (R.movie_popularity_rank, R.MOVIE_POPULARITY_RANK_SQL),
    (R.tagged_without_rating, R.TAGGED_WITHOUT_RATING_SQL),
    (R.baseline_rating_metrics, R.BASELINE_RATING_METRICS_SQL),
    (G.movie_title_parse, G.MOVIE_TITLE_PARSE_SQL),
    (G.movie_genres_long, G.MOVIE_GENRES_LONG_SQL),
    (G.genre_decade_rollup, G.GENRE_DECADE_ROLLUP_SQL),
    (G.genre_rating_crosstab, G.GENRE_RATING_CROSSTAB_SQL),
    (G.genre_rating_moments, G.GENRE_RATING_MOMENTS_SQL),
    (G.genre_rating_box_stats, G.GENRE_RATING_BOX_STATS_SQL),
    (G.top_movies_per_genre, G.TOP_MOVIES_PER_GENRE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


def test_upsert_is_idempotent(spark, sf0001, tmp_path):
    from reelkit.sources.tables import read_table

    r = read_table(spark, sf0001, "ratings")
    root = str(tmp_path / "cur")
    first = sorted(map(tuple, R.merge_ratings(spark, root, r.where(F.col("user_id") % 2 == 0)).collect()))
    full = sorted(map(tuple, R.merge_ratings(spark, root, r).collect()))
    again = sorted(map(tuple, R.merge_ratings(spark, root, r.where(F.col("user_id") % 2 == 1)).collect()))
    assert again == full and len(first) < len(full)


def test_a_merge_rewrites_only_the_parts_it_touches(spark, sf0001, tmp_path):
    from reelkit.sources.tables import read_table

    r = read_table(spark, sf0001, "ratings")
    root = str(tmp_path / "cur")
    assert R.merge_ratings(spark, root, r.limit(0)).collect() == []
    before = {(x["user_id"], x["movie_id"]): x["rating"] for x in R.merge_ratings(spark, root, r).collect()}
    user, film = next(iter(before))
    later = spark.sql(f"SELECT {user}L AS user_id, {film}L AS movie_id, 0.5D AS rating, TIMESTAMP '2030-01-01' AS ts")
    after = {(x["user_id"], x["movie_id"]): x["rating"] for x in R.merge_ratings(spark, root, later).collect()}
    assert after == before | {(user, film): 0.5}
    for table in ("versions", "current"):
        written = [len(list((tmp_path / "cur" / f"gen={g}" / table).glob("part=*"))) for g in (1, 2)]
        assert written[0] > 10 and written[1] == 1


def test_density_and_diff(spark, sf001):
    d = {r["point"]: r["density"] for r in R.rating_density(spark, sf001).collect()}
    assert len(d) == 23 and all(v >= 0 for v in d.values())
    # Riemann sum over the grid approximates the total mass of 1.
    assert abs(sum(d.values()) * 0.25 - 1) < 0.05
    diff = R.ratings_snapshot_diff(spark, sf001)
    assert diff.groupBy("user_id", "movie_id").count().where("count > 1").count() == 0
    kinds = {r["change"] for r in diff.select("change").distinct().collect()}
    assert kinds <= {"added", "removed", "changed", "same"}


def test_quantiles_within_rank_error(spark, sf001):
    from reelkit.operators.current import current_ratings
    from reelkit.sources.tables import read_table

    cur = current_ratings(read_table(spark, sf001, "ratings")).toPandas()
    got = R.movie_rating_quantiles(spark, sf001).toPandas().set_index("movie_id")
    for mid, grp in cur.groupby("movie_id"):
        vals = sorted(grp["rating"])
        n = len(vals)
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            target = math.ceil(p * n)
            v = got.loc[mid, col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (mid, p)


def test_approx_raters_and_sample(spark, sf001):
    approx = {r["day"]: r["raters"] for r in R.approx_daily_raters(spark, sf001).collect()}
    exact = dict(duck(sf001, "SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS u FROM ratings GROUP BY 1").rows)
    assert set(approx) == set(exact)
    err = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(err) < 0.15 and sum(e < 0.05 for e in err) >= 0.95 * len(err)
    s = R.stratified_rating_sample(spark, sf001)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, R.stratified_rating_sample(spark, sf001).collect()))
    counts = duck(sf001, "SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating").rows
    kept = {r["rating"]: r["count"] for r in s.groupBy("rating").count().collect()}
    for rating, n in counts:
        k = kept.get(rating, 0)
        if rating in [x / 2 for x in range(1, 11)]:
            assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
        else:
            assert k == 0


def test_chi_square_and_features(spark, sf001):
    row = G.genre_liking_chi_square(spark, sf001).collect()[0]
    assert row["statistic"] >= 0 and 0 <= row["p_value"] <= 1 and row["dof"] >= 1
    f = G.movie_features(spark, sf001)
    assert f.count() == duck(sf001, "SELECT count(*) AS c FROM movies").rows[0][0]
    assert all(len(r["genre_vector"]) == 19 for r in f.collect())


def test_popularity_metrics_equal_a_plain_count(spark, sf001):
    rows = duck(sf001, R._CURRENT_CTE + "SELECT user_id, movie_id, rating, epoch_us(ts) FROM cur").rows
    cutoff = 1_704_067_200_000_000  # 2024-01-01 UTC
    seen, relevant, count = {}, {}, Counter()
    for user, film, rating, ts in rows:
        if ts < cutoff:
            seen.setdefault(user, set()).add(film)
            count[film] += 1
        elif rating >= 4:
            relevant.setdefault(user, set()).add(film)
    popular = sorted(count, key=lambda film: (-count[film], film))
    discount = lambda i: 1 / math.log2(i + 1)
    figures = []
    for user in seen.keys() & relevant.keys():
        wanted = relevant[user]
        shown = [film for film in popular if film not in seen[user]][:10]
        hits = [i for i, film in enumerate(shown, 1) if film in wanted]
        best = min(len(wanted), 10)
        figures.append((
            len(hits) / 10,
            len(hits) / len(wanted),
            sum(n / i for n, i in enumerate(hits, 1)) / best,
            sum(map(discount, hits)) / sum(map(discount, range(1, best + 1))),
        ))
    got = R.popularity_ranking_metrics(spark, sf001).first()
    assert got["members"] == len(figures) > 0
    want = [sum(column) / len(figures) for column in zip(*figures)]
    names = ["precision_at_10", "recall_at_10", "map_at_10", "ndcg_at_10"]
    assert [got[n] for n in names] == pytest.approx(want, abs=1e-9)
