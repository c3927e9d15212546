"""Viewing jobs against DuckDB; interval joins, mergeable states and buckets on small rows."""

import os
import random

import pandas as pd
import pytest

from reelkit.operators import mergeable
from reelkit.operators.intervals import overlapping_pairs
from reelkit.operators.tables import save_bucketed
from reelkit.plans import viewing as V
from reelkit.sources.tables import read_table
from tests.oracle import assert_same, duck

JOBS = [
    (V.shared_viewings, V.SHARED_VIEWINGS_SQL),
    (V.member_film_history, V.MEMBER_FILM_HISTORY_SQL),
    (V.member_daily_streaks, V.MEMBER_DAILY_STREAKS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_oracle(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("crowd", [2000, 3])
def test_overlaps_equal_all_pairs_with_long_intervals(spark, crowd):
    rng = random.Random(3)
    second = 1_000_000
    rows = []
    for _ in range(150):
        start = rng.randrange(20_000) * second
        rows.append((rng.randrange(2), rng.randrange(12), start, start + rng.choice([1, 5 * second, 900 * second, 15_000 * second])))
    found = overlapping_pairs(spark.createDataFrame(rows, "film long, user long, start long, stop long"), "film", "user", 600, crowd)
    wanted = sorted(
        (f, a, b, max(s, t), min(e, u)) for f, a, s, e in rows for g, b, t, u in rows if f == g and a < b and max(s, t) < min(e, u)
    )
    assert sorted(map(tuple, found.collect())) == wanted


def test_joins_by_member_need_no_exchange(spark, sf0001):
    history = V.member_film_history(spark, sf0001)
    ratings = save_bucketed(read_table(spark, sf0001, "ratings"), f"ratings_{os.getpid()}", ["user_id"], ["user_id"])
    joined = history.hint("merge").join(ratings, "user_id").groupBy("user_id").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() > 0


def test_streaks_do_not_depend_on_partitioning(spark, monkeypatch):
    rng = random.Random(4)
    days = [(rng.choice([1, 1, 1, *range(2, 9)]), rng.randrange(200)) for _ in range(900)]
    table = spark.createDataFrame([(u, d, d) for u, d in days], "user_id long, first int, last int")
    wanted = sorted(map(tuple, V.merge_runs(pd.DataFrame(table.toPandas())).itertuples(index=False)))
    assert sum(b - a + 1 for _, a, b in wanted) == len(set(days))
    monkeypatch.setattr(mergeable, "HELD_ROWS", 20)
    for parts in (1, 7, 60):
        found = mergeable.merged_states(table.repartition(parts), "user_id", V.merge_runs)
        assert sorted(map(tuple, found.collect())) == wanted
    assert mergeable.merged_states(table.limit(0), "user_id", V.merge_runs).collect() == []
