"""Training tables and expected plays against plain Python and NumPy."""

import collections
import json
import os

import numpy as np
import pytest

from reelkit.plans import training as T
from reelkit.plans.ratings import RATINGS_UPSERT_SQL
from tests.oracle import duck


@pytest.mark.parametrize("tables,least", [("sf0.01", 10), ("sf0.001", 3), ("odd", 2)])
def test_core_is_what_repeated_dropping_leaves(spark, data_root, tables, least):
    folder = os.path.join(data_root, tables)
    core = {(u, m): r for u, m, r in duck(folder, f"SELECT user_id, movie_id, rating FROM ({RATINGS_UPSERT_SQL})").rows}
    while True:
        counts = collections.Counter(("user", u) for u, _ in core) + collections.Counter(("film", m) for _, m in core)
        kept = {k: r for k, r in core.items() if counts["user", k[0]] >= least and counts["film", k[1]] >= least}
        if len(kept) == len(core):
            break
        core = kept
    assert {(r.user_id, r.movie_id): r.rating for r in T.ratings_core(spark, folder, least).collect()} == core


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_training_rows_know_only_earlier_ratings(spark, data_root, tmp_path, tables):
    folder, out = os.path.join(data_root, tables), str(tmp_path / "rows")
    current = duck(folder, f"SELECT user_id, movie_id, rating, ts FROM ({RATINGS_UPSERT_SQL})").rows
    genres = {m: (g or "").split("|") for m, g in duck(folder, "SELECT movie_id, genres FROM movies").rows}
    names = sorted({g for gs in genres.values() for g in gs} - {"", "(no genres listed)"})
    known = []
    for u, m, _, ts in current:
        row = []
        for before in ([r for a, _, r, t in current if a == u and t < ts], [r for _, b, r, t in current if b == m and t < ts]):
            row += [len(before), np.mean(before) if before else np.nan]
        known.append(row)
    known = np.array(known, float)
    scaled = np.nan_to_num((known - np.nanmean(known, axis=0)) / np.nanstd(known, axis=0, ddof=1))
    wanted = {
        (u, m, r): [*x, *[float(g in genres.get(m, [])) for g in names]] for (u, m, r, _), x in zip(current, scaled.tolist())
    }
    rows = T.rating_training_rows(spark, folder, out_dir=out).collect()
    assert len(rows) == len(wanted)
    assert all(np.allclose(r.features, wanted[r.user_id, r.movie_id, r.rating], atol=1e-9) for r in rows)
    order = [json.loads(r[0])["feature"] for r in spark.read.text(f"{out}/features").collect()]
    assert order[4:] == names
    back = spark.read.format("libsvm").option("numFeatures", len(order)).load(f"{out}/vectors").collect()
    written = sorted([r.label, *r.features.toArray().tolist()] for r in back)
    assert np.allclose(written, sorted([r.rating, *r.features] for r in rows))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_expected_plays_add_up_to_plays(spark, data_root, tmp_path, tables):
    folder = os.path.join(data_root, tables)
    rows = T.expected_film_plays(spark, folder, out_dir=str(tmp_path / "out")).collect()
    plays = dict(duck(folder, """SELECT movie_id, count(*) FROM (SELECT DISTINCT ON (event_id) * FROM activity
      ORDER BY event_id, received, ts, user_id NULLS FIRST, event_type, movie_id NULLS FIRST) WHERE event_type = 'play' GROUP BY movie_id""").rows)
    films = duck(folder, "SELECT movie_id, genres FROM movies").rows
    assert sorted((r.movie_id, r.plays) for r in rows) == sorted((m, plays.get(m, 0)) for m, _ in films)
    expected = {r.movie_id: r.expected for r in rows}
    for genre in {g for _, gs in films for g in (gs or "").split("|")} - {"", "(no genres listed)"}:
        own = [m for m, gs in films if genre in (gs or "").split("|")]
        assert sum(expected[m] for m in own) == pytest.approx(sum(plays.get(m, 0) for m in own), rel=1e-3, abs=1e-2)
    assert sum(r.expected for r in rows) == pytest.approx(sum(r.plays for r in rows), rel=1e-3, abs=1e-2)
