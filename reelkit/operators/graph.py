"""Graph operators on edge tables (src, dst) and vertex tables (id, ...).

Iterative algorithms run as driver loops over DataFrames.  Each loop keeps
the edge table cached and partitioned by its join key, checkpoints the state
to the shared checkpoint folder every few rounds (cutting lineage so a lost
executor recomputes one round, not all of them), and raises if it hits its
round limit instead of returning a half-converged answer.

Hot vertices — accounts followed by a large share of all members — are
handled by aggregation with map-side combine (contributions and degrees),
by AQE's skew-join splitting, and, for triangles, by orienting each edge
towards the endpoint of higher degree so that no vertex's list grows with
its follower count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 3


class RoundLimitExceeded(RuntimeError):
    pass


def _checkpoint(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def simple_graph(vertex_ids: DataFrame, follows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices (``id``) and distinct directed edges without self-loops.

    ``vertex_ids`` has one column ``id``; vertices are those ids plus every
    endpoint of an edge.
    """
    edges = follows.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    vertices = (
        vertex_ids.select("id")
        .unionByName(follows.select(F.col("src").alias("id")))
        .unionByName(follows.select(F.col("dst").alias("id")))
        .distinct()
    )
    return vertices, edges


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, in_degree, out_degree, mutual) with zeros for isolated vertices."""
    ind = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    outd = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = edges.join(rev, ["src", "dst"]).groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("mutual")
    )
    return (
        vertices.join(ind, "id", "left")
        .join(outd, "id", "left")
        .join(mutual, "id", "left")
        .select(
            "id",
            F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
            F.coalesce("mutual", F.lit(0)).alias("mutual"),
        )
    )


def pagerank_rounds(links: DataFrame, rounds: int = 10, reset: float = 0.15, damping: float = 0.85) -> DataFrame:
    """``rounds`` of the simple update over distinct links (self-loops kept).

    Only vertices that receive a contribution keep a rank; nothing is
    redistributed, so mass leaks from vertices without incoming links.
    """
    links = links.select("src", "dst").distinct()
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = links.join(outdeg, "src").select("src", "dst", (1.0 / F.col("_deg")).alias("_w"))
    weighted = weighted.repartition("src").cache()
    ranks = weighted.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        contrib = weighted.join(ranks.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), (F.col("rank") * F.col("_w")).alias("c")
        )
        ranks = contrib.groupBy("id").agg((reset + damping * F.sum("c")).alias("rank"))
        ranks = _checkpoint(ranks, i)
    return ranks


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    tol: float = 1e-4,
    max_rounds: int = 200,
    reset: float = 0.15,
    damping: float = 0.85,
    rounds_per_check: int = 4,
) -> DataFrame:
    """Rank of every vertex: rank = reset + damping * sum of rank(u) / outdeg(u).

    Iterates from ``reset`` until no rank moves by more than ``tol``; the
    stopping test is one aggregate every ``rounds_per_check`` rounds.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    parts = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = edges.join(outdeg, "src").select("src", "dst", (1.0 / F.col("_deg")).alias("_w"))
    # A weightless link to itself keeps every vertex in each round and brings
    # its old rank along, so a round is one join and one shuffle.
    links = weighted.unionByName(vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("_w")))
    links = links.repartition(parts, "src").sortWithinPartitions("src").cache()
    ranks = vertices.select("id", F.lit(reset).alias("rank"))

    def step(r: DataFrame) -> DataFrame:
        # Ranks grow with the graph: merged in place, never gathered for a broadcast.
        sent = links.join(r.select(F.col("id").alias("src"), "rank").hint("merge"), "src")
        return sent.groupBy(F.col("dst").alias("id")).agg(
            (reset + damping * F.sum(F.col("rank") * F.col("_w"))).alias("rank"),
            F.max(F.when(F.col("src") == F.col("dst"), F.col("rank"))).alias("_old"),
        )

    done = 0
    while done < max_rounds:
        for _ in range(rounds_per_check):
            ranks = step(ranks)
        ranks = ranks.checkpoint(eager=True)
        done += rounds_per_check
        delta = ranks.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).collect()[0][0]
        if delta is None or delta <= tol:
            links.unpersist()
            return ranks.drop("_old")
    raise RoundLimitExceeded(f"PageRank did not converge in {max_rounds} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component): the smallest vertex id reachable ignoring direction.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Ends when no label changes.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.distinct().repartition("src").cache()
    labels = vertices.select("id", F.col("id").alias("label"))
    for i in range(1, max_rounds + 1):
        nbr = und.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min("label").alias("nl")
        )
        step = labels.join(nbr, "id", "left").select("id", F.least("label", "nl").alias("label"))
        jumped = step.alias("a").join(
            step.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("id", F.least(F.col("label"), F.coalesce("ll", F.col("label"))).alias("label"))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "id").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RoundLimitExceeded(f"components did not settle in {max_rounds} rounds")


def bfs_hops(vertices: DataFrame, edges: DataFrame, source: int, max_rounds: int = 10_000) -> DataFrame:
    """(id, hops): fewest directed steps from ``source``; NULL when unreachable."""
    ensure_checkpoint_dir(vertices.sparkSession)
    e = edges.select("src", "dst").repartition("src").cache()
    visited = vertices.where(F.col("id") == source).select("id", F.lit(0).alias("hops"))
    frontier = visited.select("id")
    for i in range(1, max_rounds + 1):
        nxt = (
            e.join(frontier.withColumnRenamed("id", "src"), "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
        )
        nxt = nxt.checkpoint(eager=True)
        if nxt.limit(1).count() == 0:
            return vertices.select("id").join(visited, "id", "left")
        visited = visited.unionByName(nxt.withColumn("hops", F.lit(i)))
        if i % CHECKPOINT_EVERY == 0:
            visited = visited.checkpoint(eager=True)
        frontier = nxt
    raise RoundLimitExceeded(f"search did not finish in {max_rounds} rounds")


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, triangles) in the undirected simple graph.

    Each undirected edge points from the endpoint of lower degree to the one
    of higher (ties by id), so every out-list is at most about sqrt(2m) long.
    A triangle is then found exactly once, at its first edge, as a common
    out-neighbour of both endpoints, by intersecting two bounded lists — no
    pairs of neighbours are ever enumerated.
    """
    und = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    deg = (
        und.select(F.col("a").alias("id"))
        .unionAll(und.select(F.col("b").alias("id")))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("d"))
    )
    da = deg.select(F.col("id").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("d").alias("db"))
    oriented = und.join(da, "a").join(db, "b").select(
        F.when(F.struct("da", "a") < F.struct("db", "b"), F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(F.struct("da", "a") < F.struct("db", "b"), F.col("b")).otherwise(F.col("a")).alias("v"),
    )
    adj = oriented.groupBy("u").agg(F.collect_list("v").alias("out"))
    tri = (
        oriented.join(adj, "u")
        .join(adj.select(F.col("u").alias("v"), F.col("out").alias("out_v")), "v")
        .select("u", "v", F.array_intersect("out", "out_v").alias("w"))
        .where(F.size("w") > 0)
    )
    credits = (
        tri.select(F.col("u").alias("id"), F.size("w").alias("t"))
        .unionAll(tri.select(F.col("v").alias("id"), F.size("w").alias("t")))
        .unionAll(tri.select(F.explode("w").alias("id"), F.lit(1).alias("t")))
        .groupBy("id")
        .agg(F.sum("t").alias("triangles"))
    )
    return vertices.select("id").join(credits, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def _reachable(edges: DataFrame, start: DataFrame, max_rounds: int) -> DataFrame:
    """(id): the vertices that can be reached from any of ``start``, those included."""
    frontier = start.select("id").checkpoint(eager=True)
    found = [frontier]
    for _ in range(max_rounds):
        seen = reduce(DataFrame.unionByName, found)
        frontier = (
            edges.join(frontier.withColumnRenamed("id", "src").hint("merge"), "src")
            .select(F.col("dst").alias("id")).distinct()
            .join(seen.hint("merge"), "id", "left_anti")
        ).checkpoint(eager=True)
        if frontier.isEmpty():
            return seen
        found.append(frontier)
    raise RoundLimitExceeded(f"search did not finish in {max_rounds} rounds")


def reach_counts(vertices: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(id, reach): how many other vertices each vertex reaches by directed paths.

    Most accounts of a follow graph reach each other, so their pairs are
    counted, not listed.  Each component has a hub, the vertex with most links
    in and out.  Whoever reaches the hub also reaches all that the hub does;
    for these vertices only pairs outside the hub's reach are left to find.
    The others never pass a vertex that reaches the hub.

    The pairs left are found by semi-naive closure: each round extends only
    the pairs of the previous round by one edge and keeps those not seen
    before.  They stay on disk, each written once.  A graph without a large
    core can still have up to n^2 of them.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    e = edges.select("src", "dst").distinct().checkpoint(eager=True)
    groups = connected_components(vertices, e).checkpoint(eager=True)
    ends = degrees(vertices, e).select("id", (F.col("in_degree") * F.col("out_degree")).alias("links"))
    hubs = groups.join(ends, "id").groupBy("component").agg(F.max_by("id", F.struct("links", "id")).alias("id"))
    hubs = hubs.select("id").checkpoint(eager=True)
    below = _reachable(e, hubs, max_rounds).withColumn("below", F.lit(True))
    above = _reachable(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")), hubs, max_rounds)
    placed = groups.join(below, "id", "left").join(above.withColumn("above", F.lit(True)), "id", "left").select(
        "id", "component", F.coalesce("below", F.lit(False)).alias("below"), F.coalesce("above", F.lit(False)).alias("above")
    ).checkpoint(eager=True)
    sizes = placed.groupBy("component").agg(F.count_if("below").alias("size"))

    e = e.join(placed.select(F.col("id").alias("dst"), "below"), "dst").checkpoint(eager=True)
    # Edges inside the core are in no pair that is left to find.
    pairs = e.join(placed.select(F.col("id").alias("src"), "above"), "src").where(~(F.col("above") & F.col("below")))
    delta = pairs.select(F.col("src").alias("a"), F.col("dst").alias("b"), "above").checkpoint(eager=True)
    found = [delta]
    for _ in range(max_rounds):
        closure = reduce(DataFrame.unionByName, found)
        delta = (
            delta.join(e.withColumnRenamed("src", "b").hint("merge"), "b")
            .where(~(F.col("above") & F.col("below")) & (F.col("a") != F.col("dst")))
            .select("a", F.col("dst").alias("b"), "above")
            .distinct()
            .join(closure.hint("merge"), ["a", "b"], "left_anti")
        ).checkpoint(eager=True)
        if delta.isEmpty():
            break
        found.append(delta)
    else:
        raise RoundLimitExceeded(f"closure did not finish in {max_rounds} rounds")
    counts = closure.where(F.col("a") != F.col("b")).groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    shared = F.when(F.col("above"), F.col("size") - F.col("below").cast("long")).otherwise(0)
    return placed.join(sizes, "component").join(counts, "id", "left").select(
        "id", (shared + F.coalesce("n", F.lit(0))).alias("reach")
    )


def two_hop_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, suggested_id, common): accounts two follows away, not yet followed.

    Paths through most accounts are listed and counted.  A hub, with more
    paths through it than the graph has edges, would pair all its followers
    with all it follows.  Followers of the same hubs get the same accounts
    from them, so these are counted and ranked once for each such class.  A
    member then needs only the first of the class's ranking: ``k``, and one
    more for each account that may not be suggested to them.  Anything further
    down comes up only through other accounts, whose paths are all listed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select("src", "dst").checkpoint(eager=True)
    outs = e.groupBy(F.col("src").alias("m")).agg(F.count(F.lit(1)).alias("outs"))
    ins = e.groupBy(F.col("dst").alias("m")).agg(F.count(F.lit(1)).alias("ins"))
    hubs = ins.join(outs, "m").where(F.col("ins") * F.col("outs") > e.count()).select("m").checkpoint(eager=True)
    to_middle, from_middle = e.select(F.col("src").alias("u"), F.col("dst").alias("m")), e.select(F.col("src").alias("m"), F.col("dst").alias("c"))

    followed = to_middle.join(hubs, "m").groupBy("u").agg(F.sort_array(F.collect_list("m")).alias("hubs"))
    classes = followed.groupBy("hubs").agg(F.min("u").alias("class"))
    members = followed.join(classes, "hubs").select("u", "class").checkpoint(eager=True)
    through_hubs = (
        classes.select("class", F.explode("hubs").alias("m")).join(from_middle, "m")
        .groupBy("class", "c").agg(F.count(F.lit(1)).alias("shared"))
    )
    best_first = Window.partitionBy("class").orderBy(F.col("shared").desc(), F.col("c").asc())
    through_hubs = through_hubs.withColumn("place", F.row_number().over(best_first)).checkpoint(eager=True)

    sizes = through_hubs.groupBy("class").agg(F.max("place").alias("size"))
    wanted = members.join(sizes, "class").join(outs.withColumnRenamed("m", "u"), "u")
    places = F.explode(F.sequence(F.lit(1), F.least(F.col("size"), (F.col("outs") + k + 1).cast("int"))))
    first = wanted.select("u", "class", places.alias("place")).join(through_hubs, ["class", "place"])

    listed = to_middle.join(hubs, "m", "left_anti").join(from_middle, "m").groupBy("u", "c").agg(F.count(F.lit(1)).alias("n"))
    listed = listed.join(members, "u", "left").join(through_hubs.drop("place"), ["class", "c"], "left")
    listed = listed.select("u", "c", (F.col("n") + F.coalesce("shared", F.lit(0))).alias("common"))

    two = listed.unionByName(first.select("u", "c", F.col("shared").alias("common"))).where(F.col("u") != F.col("c"))
    two = two.groupBy("u", "c").agg(F.max("common").alias("common"))
    fresh = two.join(e.select(F.col("src").alias("u"), F.col("dst").alias("c")), ["u", "c"], "left_anti")
    w = Window.partitionBy("u").orderBy(F.col("common").desc(), F.col("c").asc())
    return (
        fresh.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("u").alias("user_id"), F.col("rank").cast("int").alias("rank"),
                F.col("c").alias("suggested_id"), "common")
    )
