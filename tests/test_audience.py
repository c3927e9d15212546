"""Audience jobs against DuckDB, and the split's size, independence and repeatability."""

import os

import pytest

from reelkit.plans import audience as A
from reelkit.plans.ratings import RATINGS_UPSERT_SQL
from tests.oracle import assert_same, duck

JOBS = [
    (A.member_activity_funnel, A.MEMBER_ACTIVITY_FUNNEL_SQL),
    (A.member_retention_cohorts, A.MEMBER_RETENTION_COHORTS_SQL),
    (A.review_language_mix, A.REVIEW_LANGUAGE_MIX_SQL),
    (A.tag_vocabulary_gap, A.TAG_VOCABULARY_GAP_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_oracle(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), duck(folder, sql))


def test_split_is_random_and_repeatable(spark, sf001, tmp_path):
    rows = A.rating_train_test_split(spark, sf001, out_dir=str(tmp_path / "split")).collect()
    assert {tuple(r)[:2] for r in rows} == {r[:2] for r in duck(sf001, RATINGS_UPSERT_SQL).rows}
    groups = [rows, [r for r in rows if r.rating >= 4], [r for r in rows if r.movie_id == 1], [r for r in rows if r.user_id % 2]]
    for group in groups:
        n = len(group)
        assert abs(sum(r.part == "test" for r in group) - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1
    test = spark.read.parquet(str(tmp_path / "split" / "part=test"))
    assert test.count() == sum(r.part == "test" for r in rows)
    assert {tuple(r) for r in A.rating_train_test_split(spark, sf001).collect()} == {tuple(r) for r in rows}
