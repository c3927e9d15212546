from collections import defaultdict, deque
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelkit.plans import follows as FL
from tests.oracle import assert_same, duck

CASES = [
    (FL.follow_degrees, FL.FOLLOW_DEGREES_SQL),
    (FL.follow_degree_histogram, FL.FOLLOW_DEGREE_HISTOGRAM_SQL),
    (FL.follow_triangles, FL.FOLLOW_TRIANGLES_SQL),
    (FL.follow_suggestions, FL.FOLLOW_SUGGESTIONS_SQL),
    (FL.followee_summary, FL.FOLLOWEE_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


def _graph(data_dir):
    members = [r[0] for r in duck(data_dir, "SELECT user_id FROM members").rows]
    raw = duck(data_dir, "SELECT src, dst FROM follows").rows
    edges = {(s, d) for s, d in raw if s != d}
    verts = set(members) | {s for s, _ in raw} | {d for _, d in raw}
    return verts, edges, raw


@pytest.fixture(scope="module")
def graph(sf001):
    return _graph(sf001)


def test_pagerank_rounds_brute_force(spark, sf001, graph):
    _, _, raw = graph
    links = set(raw)
    out = defaultdict(list)
    for s, d in links:
        out[s].append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(10):
        nxt = defaultdict(float)
        for u, r in ranks.items():
            for d in out.get(u, []):
                nxt[d] += r / len(out[u])
        ranks = {v: 0.15 + 0.85 * c for v, c in nxt.items()}
    got = {r["user_id"]: r["rank"] for r in FL.follow_pagerank_rounds(spark, sf001).collect()}
    assert set(got) == set(ranks)
    assert all(abs(got[v] - ranks[v]) < 1e-9 for v in ranks)


def test_pagerank_converged(spark, sf001, graph):
    verts, edges, _ = graph
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    ranks = {v: 0.15 for v in verts}
    for _ in range(500):
        nxt = {v: 0.15 for v in verts}
        for u in verts:
            for d in out.get(u, []):
                nxt[d] += 0.85 * ranks[u] / len(out[u])
        done = max(abs(nxt[v] - ranks[v]) for v in verts) < 1e-12
        ranks = nxt
        if done:
            break
    got = {r["user_id"]: r["rank"] for r in FL.follow_pagerank_converged(spark, sf001).collect()}
    assert set(got) == verts
    assert all(abs(got[v] - ranks[v]) <= 1e-3 * ranks[v] for v in verts)


def test_pagerank_frees_its_links(spark, sf0001):
    held = spark.sparkContext._jsc.getPersistentRDDs
    before = set(held())
    assert FL.follow_pagerank_converged(spark, sf0001).count()
    assert set(held()) <= before


def test_components_hops_reach(spark, sf001, graph):
    verts, edges, _ = graph
    nb = defaultdict(set)
    out = defaultdict(set)
    for s, d in edges:
        nb[s].add(d)
        nb[d].add(s)
        out[s].add(d)
    comp = {}
    for v in sorted(verts):
        if v in comp:
            continue
        stack, seen = [v], {v}
        while stack:
            x = stack.pop()
            for y in nb[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = min(seen)
    got = {r["user_id"]: (r["component"], r["size"]) for r in FL.follow_components(spark, sf001).collect()}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}

    dist = {3: 0}
    q = deque([3])
    while q:
        x = q.popleft()
        for y in out[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    hops = {r["user_id"]: r["hops"] for r in FL.follow_hops_from_source(spark, sf001).collect()}
    assert hops == {v: dist.get(v) for v in verts}

    def reach(v):
        seen, st = set(), [v]
        while st:
            x = st.pop()
            for y in out[x]:
                if y not in seen:
                    seen.add(y)
                    st.append(y)
        seen.discard(v)
        return len(seen)

    got_reach = {r["user_id"]: r["reach"] for r in FL.follow_reach_counts(spark, sf001).collect()}
    assert got_reach == {v: reach(v) for v in verts}


def test_graph_odd_cases(spark):
    from reelkit.operators import graph as G

    # A cycle, a self-loop, a repeated edge, a dangling and an isolated vertex.
    follows = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (3, 3), (1, 2), (4, 1)], "src long, dst long"
    )
    members = spark.createDataFrame([(1,), (2,), (5,)], "id long")
    v, e = G.simple_graph(members, follows)
    assert sorted(tuple(r) for r in e.collect()) == [(1, 2), (2, 3), (3, 1), (4, 1)]
    comp = {r["id"]: r["component"] for r in G.connected_components(v, e).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5}
    tri = {r["id"]: r["triangles"] for r in G.triangle_counts(v, e).collect()}
    assert tri == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}
    reach = {r["id"]: r["reach"] for r in G.reach_counts(v, e).collect()}
    assert reach == {1: 2, 2: 2, 3: 2, 4: 3, 5: 0}


def test_reach_lists_no_pairs_of_the_core(spark):
    from reelkit.operators import graph as G

    # 2,000 accounts and account 0 follow each other; a path leads in (-3, -2, -1), one out (-4, -5), one past (-2, -6).
    core = [(0, i) for i in range(1, 2001)] + [(i, 0) for i in range(1, 2001)]
    links = spark.createDataFrame(core + [(-3, -2), (-2, -1), (-1, 7), (9, -4), (-4, -5), (-2, -6), (-7, -5)], "src long, dst long")
    G.ensure_checkpoint_dir(spark)
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    written = lambda: sum(f.stat().st_size for f in Path(root).rglob("part-*"))
    before = written()
    reach = {r["id"]: r["reach"] for r in G.reach_counts(*G.simple_graph(links.select(F.col("src").alias("id")), links)).collect()}
    outside = {-1: 2003, -2: 2005, -3: 2006, -4: 1, -5: 0, -6: 0, -7: 1}
    assert reach == {i: 2002 for i in range(2001)} | outside
    assert written() - before < 10_000_000


def test_power_iteration_clusters(spark, sf001):
    out = FL.follow_power_iteration_clusters(spark, sf001)
    rows = out.collect()
    assert rows and len({r["user_id"] for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} <= set(range(8))


def test_suggestions_do_not_list_every_path_through_a_hub(spark):
    # Account 0 links 20,000 followers to 20,000 accounts: 400 million paths.
    n = 20_000
    followers = spark.range(1, n + 1).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    followed = spark.range(n + 1, 2 * n + 1).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    # Member 1 already follows the first of them; member 2 also reaches the last one through another account.
    own = spark.createDataFrame([(1, n + 1), (2, 3 * n), (3 * n, 2 * n)], "src long, dst long")
    got = FL.G.two_hop_suggestions(followers.unionByName(followed).unionByName(own), k=3)
    rows = {(r.user_id, r.rank): (r.suggested_id, r.common) for r in got.where("user_id <= 3").collect()}
    assert [rows[1, i] for i in (1, 2, 3)] == [(n + 2, 1), (n + 3, 1), (n + 4, 1)]
    assert [rows[2, i] for i in (1, 2, 3)] == [(2 * n, 2), (n + 1, 1), (n + 2, 1)]
    assert [rows[3, i] for i in (1, 2, 3)] == [(n + 1, 1), (n + 2, 1), (n + 3, 1)]
    assert got.count() == 3 * n
