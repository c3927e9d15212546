"""Best matches by blocks."""

import numpy as np
import pytest

from reelkit.operators.matrix import best_columns, blocked_top_k


def test_few_scores_are_left_to_sort():
    scores = np.random.default_rng(1).integers(0, 10_000, (50, 5_003)).astype(float)
    scores[3] = -np.inf
    row, column = best_columns(scores, 5)
    assert len(row) < 50 * 20
    for r in range(50):
        least = np.sort(scores[r])[-5]
        wanted = np.flatnonzero((scores[r] >= least) & (scores[r] > -np.inf))
        assert set(wanted) <= set(column[row == r])


@pytest.mark.parametrize("block_rows", [None, 300])
def test_best_matches_with_ties_and_exclusions(spark, block_rows):
    rng = np.random.default_rng(2)
    left, right = rng.integers(-3, 4, (40, 3)).astype(float), rng.integers(-3, 4, (900, 3)).astype(float)
    banned = [sorted({int(x) for x in rng.integers(0, 900, 200)}) for _ in left]
    lefts = spark.createDataFrame(
        [(i, v.tolist(), b) for i, (v, b) in enumerate(zip(left, banned))], "id long, vec array<double>, no array<long>"
    )
    rights = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(right)], "id long, vec array<double>")
    found = blocked_top_k(lefts, rights, 4, block_rows=block_rows, exclude_col="no").collect()
    wanted = set()
    for i, v in enumerate(left):
        best = sorted((-float(v @ w), j) for j, w in enumerate(right) if j not in banned[i])[:4]
        wanted |= {(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
