"""Nearest vectors against all inner products."""

import numpy as np

from reelkit.llm import exact_search
from reelkit.llm.exact_search import nearest_by_product, similar_embeddings


def expected(vectors, queries, k):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)
        out += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_equals_all_products_with_ties_copies_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(exact_search, "FEW", 1)
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-4, 5, 6).tolist()) for i in range(300)] + [(i, [3, 3, 3, 3, 3, 3]) for i in range(300, 340)]
    vectors += [(400, [0] * 6), (401, [9]), (402, [])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    asked = [v for v in vectors if v[0] % 10 == 0]
    found = nearest_by_product(table, spark.createDataFrame(asked, table.schema), 5)
    assert sorted(map(tuple, found.collect())) == expected(vectors, asked, 5)


def test_large_numbers_stay_exact(spark):
    vectors = [(1, [1 << 30, 1]), (2, [1 << 30, 2]), (3, [1 << 30, 3])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    assert sorted(map(tuple, nearest_by_product(table, table, 1).collect())) == expected(vectors, vectors, 1)


def test_embeddings_with_odd_components(spark, tmp_path):
    # Rows with a null or non-finite component, or without a vector, must vanish.
    bad = [(50, [1.0, None]), (51, [float("nan"), 1.0]), (52, [float("inf"), 1.0]), (53, None)]
    good = [(0, [0.5, -0.25]), (1, [0.51, 0.0]), (2, [-1.0, 1.0]), (100, [0.004, 0.003])]
    schema = "vec_id long, embedding array<float>, score int"
    spark.createDataFrame([(*r, 1) for r in bad + good], schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in good]
    found = similar_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == expected(steps, [s for s in steps if s[0] % 50 == 0], 5)
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert similar_embeddings(spark, f"{tmp_path}/none").collect() == []
