"""Fitted curves, effects, lifetimes and sampled totals against exact answers and held-out members."""

import json
import os

import numpy as np
import pytest

from reelkit.operators.matrix import tall_qr
from reelkit.plans import estimates as E
from reelkit.plans.ratings import RATINGS_UPSERT_SQL
from reelkit.plans.text import REVIEW_LEXICON_SCORES_SQL
from reelkit.sources.tables import read_table
from tests.oracle import duck


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_lifetimes_order_held_out_members(spark, data_root, tmp_path):
    rows = E.member_lifetimes(spark, os.path.join(data_root, "sf0.1"), out_dir=str(tmp_path)).collect()
    assert all(r.expected_days > 0 for r in rows)
    held = [r for r in rows if r.user_id % 5 == 0]
    right = total = 0.0
    for a in held:
        for b in held:
            if a.stopped and a.days < b.days:
                total += 1
                right += 1.0 if a.expected_days < b.expected_days else 0.5 * (a.expected_days == b.expected_days)
    # Equal expectations for everyone, as from a constant rate of leaving, would give one half.
    assert len(held) >= 100 and right / total >= 0.55
    factors = json.loads(spark.read.text(f"{tmp_path}/metrics").first()[0])["lifetime_factor"]
    assert set(factors) == set(E.LIFETIME_FEATURES)


def test_lifetimes_of_every_rating_member(spark, folder):
    sql = """WITH v AS (SELECT * FROM ratings WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) AND ts >= '2000-01-01')
      SELECT user_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400e6 AS days,
        max(ts) + INTERVAL 365 DAY < (SELECT max(ts) FROM v) AS stopped FROM v GROUP BY user_id"""
    found = {r.user_id: (round(r.days, 6), r.stopped) for r in E.member_lifetimes(spark, folder).collect()}
    assert found == {u: (round(d, 6), s) for u, d, s in duck(folder, sql).rows}


def rising(points):
    """Best rising fit by pooling neighbours: (score, sum, count) in order of score."""
    pools = []
    for score, total, n in points:
        pools.append([total, n, [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + scores]
    return {s: total / n for total, n, scores in pools for s in scores}


def test_sentiment_curve_is_the_best_rising_one(spark, folder, tmp_path):
    scored = duck(folder, REVIEW_LEXICON_SCORES_SQL)
    labelled = {}
    for score, stars in zip(scored.column("mean_score"), scored.column("stars")):
        if score is not None and stars is not None and stars == stars:
            total, n = labelled.get(score, (0, 0))
            labelled[score] = (total + (stars >= 4), n + 1)
    fit = rising([(s, *labelled[s]) for s in sorted(labelled)])
    x = sorted(fit)
    rows = E.review_sentiment_calibration(spark, folder, out_dir=str(tmp_path)).collect()
    assert len(rows) == len(scored)
    for r in rows:
        want = None if r.mean_score is None else float(np.interp(r.mean_score, x, [fit[s] for s in x]))
        assert r.chance == (want if want is None else pytest.approx(want, abs=1e-9))
    assert os.path.exists(f"{tmp_path}/curve")


def test_triangular_factor_gives_the_gram_matrix(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 5))
    x[:, 4] = x[:, 0] - x[:, 1]
    table = spark.createDataFrame([(row.tolist(),) for row in x], "v array<double>")
    for parts in (1, 9, 40):
        r = tall_qr(table.repartition(parts), "v", 5, fan_in=3)
        assert np.allclose(r, np.triu(r)) and np.allclose(r.T @ r, x.T @ x)
    assert not tall_qr(table.limit(0), "v", 5).any()


def test_genre_effects_equal_a_plain_fit(spark, folder):
    genres = duck(folder, "SELECT DISTINCT unnest(string_split(genres, '|')) AS g FROM movies WHERE genres != '(no genres listed)' ORDER BY g").column("g")
    rows = duck(folder, f"SELECT rating, string_split(genres, '|') AS g FROM ({RATINGS_UPSERT_SQL}) JOIN movies USING (movie_id)").rows
    x = np.array([[1.0, *(g in own for g in genres)] for _, own in rows]).reshape(len(rows), -1)
    y = np.array([r for r, _ in rows])
    found = {r.genre: r for r in E.genre_rating_effects(spark, folder).collect()}
    assert set(found) == {None, *genres}
    gram = np.linalg.pinv(x.T @ x, rcond=1e-10)
    rank = np.linalg.matrix_rank(x)
    determined = np.abs(np.eye(x.shape[1]) - gram @ x.T @ x).max(axis=1) < 1e-6
    best = gram @ x.T @ y
    variance = ((y - x @ best) ** 2).sum() / max(len(y) - rank, 1)
    for i, name in enumerate([None, *genres]):
        r = found[name]
        assert r.ratings == x[:, i].sum()
        if determined[i]:
            assert r.effect == pytest.approx(best[i], abs=1e-6) and r.std_error == pytest.approx((variance * gram[i, i]) ** 0.5, abs=1e-6)
        else:
            assert r.effect is None and r.std_error is None


def test_traffic_of_a_small_log(spark, data_root):
    for r in E.daily_traffic_estimates(spark, os.path.join(data_root, "odd")).collect():
        assert (r.drawn == 0) == (r.bytes is None) == (r.low is None) == (r.high is None)
