"""Follow-graph jobs: degrees, PageRank, components, reachability, suggestions.

The graph's vertices are all members plus every account that appears in a
follow; its edges are the distinct follows without self-loops (except where
a job states otherwise).
"""

from __future__ import annotations

from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import graph as G
from reelkit.sources.tables import read_table


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    members = read_table(spark, data_dir, "members").select(F.col("user_id").alias("id"))
    return G.simple_graph(members, read_table(spark, data_dir, "follows"))


_GRAPH_CTE = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
v AS (SELECT user_id AS id FROM members UNION SELECT src FROM follows UNION SELECT dst FROM follows)
"""


def follow_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = _graph(spark, data_dir)
    members = read_table(spark, data_dir, "members").select(F.col("user_id").alias("id"), F.lit(True).alias("m"))
    return G.degrees(v, e).join(members, "id", "left").select(
        F.col("id").alias("user_id"), "in_degree", "out_degree", "mutual",
        F.coalesce("m", F.lit(False)).alias("is_member"),
    )


FOLLOW_DEGREES_SQL = _GRAPH_CTE + """
SELECT v.id AS user_id,
  (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
  (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
  (SELECT count(*) FROM e JOIN e r ON r.src = e.dst AND r.dst = e.src WHERE e.src = v.id) AS mutual,
  v.id IN (SELECT user_id FROM members) AS is_member
FROM v
"""


def follow_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = _graph(spark, data_dir)
    return G.degrees(v, e).groupBy("in_degree").agg(F.count(F.lit(1)).alias("vertices"))


FOLLOW_DEGREE_HISTOGRAM_SQL = _GRAPH_CTE + """
, d AS (SELECT v.id, count(e.dst) AS in_degree FROM v LEFT JOIN e ON e.dst = v.id GROUP BY v.id)
SELECT in_degree, count(*) AS vertices FROM d GROUP BY in_degree
"""


def follow_pagerank_rounds(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    links = read_table(spark, data_dir, "follows").select("src", "dst")
    return G.pagerank_rounds(links, rounds).select(F.col("id").alias("user_id"), "rank")


def follow_pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = _graph(spark, data_dir)
    handles = read_table(spark, data_dir, "members").select(F.col("user_id").alias("id"), "handle")
    return G.pagerank(v, e).join(handles, "id", "left").select(F.col("id").alias("user_id"), "handle", "rank")


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = _graph(spark, data_dir)
    comp = G.connected_components(v, e)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("user_id"), "component", "size")


def follow_hops_from_source(spark: SparkSession, data_dir: str, source: int = 3) -> DataFrame:
    v, e = _graph(spark, data_dir)
    return G.bfs_hops(v, e, source).select(F.col("id").alias("user_id"), F.col("hops").cast("int").alias("hops"))


def follow_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = _graph(spark, data_dir)
    return G.triangle_counts(v, e).select(F.col("id").alias("user_id"), "triangles")


FOLLOW_TRIANGLES_SQL = _GRAPH_CTE + """
, u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e)
, t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON y.a = x.b JOIN u z ON z.a = x.a AND z.b = y.b)
, c AS (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t)
SELECT v.id AS user_id, (SELECT count(*) FROM c WHERE c.id = v.id) AS triangles FROM v
"""


def follow_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = _graph(spark, data_dir)
    return G.reach_counts(v, e).select(F.col("id").alias("user_id"), "reach")


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    _, e = _graph(spark, data_dir)
    return G.two_hop_suggestions(e, k)


FOLLOW_SUGGESTIONS_SQL = _GRAPH_CTE + """
, c AS (SELECT a.src AS u, b.dst AS c, count(*) AS common FROM e a JOIN e b ON b.src = a.dst
        WHERE b.dst <> a.src AND NOT EXISTS (SELECT 1 FROM e x WHERE x.src = a.src AND x.dst = b.dst)
        GROUP BY a.src, b.dst)
, r AS (SELECT u, c, common, row_number() OVER (PARTITION BY u ORDER BY common DESC, c) AS rank FROM c)
SELECT u AS user_id, CAST(rank AS INTEGER) AS rank, c AS suggested_id, common FROM r WHERE rank <= 10
"""


def followee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = _graph(spark, data_dir)
    ind = e.groupBy(F.col("dst").alias("f")).agg(F.count(F.lit(1)).alias("ind"))
    joined = read_table(spark, data_dir, "members").select(F.col("user_id").alias("f"), "joined")
    x = e.select("src", F.col("dst").alias("f")).join(ind, "f").join(joined, "f", "left")
    return x.groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("followees"),
        F.avg("ind").alias("mean_followee_in_degree"),
        F.min("joined").alias("earliest_followee_joined"),
    )


FOLLOWEE_SUMMARY_SQL = _GRAPH_CTE + """
, ind AS (SELECT dst AS f, count(*) AS ind FROM e GROUP BY dst)
SELECT e.src AS user_id, count(*) AS followees, avg(ind.ind) AS mean_followee_in_degree, min(m.joined) AS earliest_followee_joined
FROM e JOIN ind ON ind.f = e.dst LEFT JOIN members m ON m.user_id = e.dst GROUP BY e.src
"""


def follow_power_iteration_clusters(spark: SparkSession, data_dir: str, k: int = 8, rounds: int = 20) -> DataFrame:
    """Clusters of the follow graph by power iteration over an affinity matrix.

    Affinity between two accounts is 2 when they follow each other and 1
    when only one follows the other; the graph is taken as undirected.
    """
    _, e = _graph(spark, data_dir)
    und = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    weights = und.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    pic = PowerIterationClustering(k=k, maxIter=rounds, initMode="degree", srcCol="a", dstCol="b",
                                   weightCol="weight")
    return pic.assignClusters(weights).select(F.col("id").alias("user_id"), "cluster")
