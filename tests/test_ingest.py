import os

import pytest
from pyspark.sql import functions as F

from reelkit.plans import ingest as I
from reelkit.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    (I.ratings_monthly_partitions, I.RATINGS_MONTHLY_PARTITIONS_SQL),
    (I.activity_compaction, I.ACTIVITY_COMPACTION_SQL),
    (I.movies_csv_export, I.MOVIES_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_round_trips(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


CATALOG_SQL = """
WITH m AS (SELECT * FROM movies), s AS (SELECT * FROM genome_scores),
r AS (SELECT * FROM ratings), t AS (SELECT * FROM tags)
SELECT 'movies' AS table_name, (SELECT count(*) FROM m) AS rows_in, (SELECT count(*) FROM m WHERE title IS NULL) AS rejected,
  (SELECT count(*) FROM m WHERE title IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT * FROM m WHERE title IS NOT NULL)) AS repeated,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM m WHERE title IS NOT NULL)) AS accepted
UNION ALL
SELECT 'genome_tags', (SELECT count(*) FROM genome_tags), 0,
  (SELECT count(*) FROM genome_tags) - (SELECT count(*) FROM (SELECT DISTINCT * FROM genome_tags)),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM genome_tags))
UNION ALL
SELECT 'genome_scores', (SELECT count(*) FROM s), (SELECT count(*) FROM s WHERE NOT ok), (SELECT count(*) FROM s WHERE ok) - (SELECT count(*) FROM (SELECT DISTINCT movie_id, tag_id, relevance FROM s WHERE ok)),
  (SELECT count(*) FROM (SELECT DISTINCT movie_id, tag_id, relevance FROM s WHERE ok))
FROM (SELECT 1) x, (SELECT 1) y
UNION ALL
SELECT 'ratings', (SELECT count(*) FROM r), (SELECT count(*) FROM r WHERE NOT ok), (SELECT count(*) FROM r WHERE ok) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM r WHERE ok)),
  (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM r WHERE ok))
UNION ALL
SELECT 'tags', (SELECT count(*) FROM t), (SELECT count(*) FROM t WHERE NOT ok), (SELECT count(*) FROM t WHERE ok) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, tag, ts FROM t WHERE ok)),
  (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, tag, ts FROM t WHERE ok))
"""


def test_catalog_ingest(spark, sf001, tmp_path):
    sql = CATALOG_SQL.replace(
        "s AS (SELECT * FROM genome_scores)",
        "s AS (SELECT *, coalesce(relevance IS NOT NULL AND NOT isnan(relevance) AND relevance BETWEEN 0 AND 1 "
        "AND tag_id IN (SELECT tag_id FROM genome_tags), false) AS ok FROM genome_scores)",
    ).replace(
        "r AS (SELECT * FROM ratings)",
        "r AS (SELECT *, coalesce(rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) AND ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00', false) AS ok FROM ratings)",
    ).replace(
        "t AS (SELECT * FROM tags)",
        "t AS (SELECT *, coalesce(trim(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')) <> '', false) AS ok FROM tags)",
    ).replace("FROM (SELECT 1) x, (SELECT 1) y\n", "")
    out = str(tmp_path / "ingest")
    assert_same(I.catalog_ingest(spark, sf001, out), duck(sf001, sql))
    clean = spark.read.parquet(out + "/clean/ratings")
    assert clean.count() == clean.distinct().count()
    assert spark.read.parquet(out + "/quarantine/ratings").select("_rule").distinct().count() == 1


def test_reference_integrity(spark, odd, tmp_path):
    got = {r["reference"]: (r["rows"], r["orphans"], r["distinct_orphans"])
           for r in I.reference_integrity(spark, odd, str(tmp_path / "ri")).collect()}
    assert len(got) == 12
    for table, col, master, mcol in I.REFERENCES:
        rows = duck(odd, f"""SELECT count(*), count(*) FILTER (WHERE m.k IS NULL), count(DISTINCT CASE WHEN m.k IS NULL THEN t.{col} END)
            FROM {table} t LEFT JOIN (SELECT DISTINCT {mcol} AS k FROM {master}) m ON m.k = t.{col} WHERE t.{col} IS NOT NULL""").rows[0]
        assert got[f"{table}.{col}"] == tuple(rows), (table, col)
        q = spark.read.parquet(str(tmp_path / "ri" / "quarantine" / f"{table}.{col}")).count()
        assert q == rows[1]


def test_rule_checks(spark, sf001, tmp_path):
    report = {r["rule"]: r["violations"] for r in I.table_rule_checks(spark, sf001, str(tmp_path / "rules")).collect()}
    assert len(report) == 8 and all(v == 0 for v in report.values())


def test_rule_checks_fail_on_duplicates(spark, sf0001, tmp_path):
    # Build a copy of the master tables with one repeated member id.
    d = tmp_path / "bad"
    for t in ["movies", "genome_tags", "lexicon"]:
        read_table(spark, sf0001, t).write.parquet(str(d / f"{t}.parquet"))
    m = read_table(spark, sf0001, "members")
    m.unionByName(m.limit(1)).write.parquet(str(d / "members.parquet"))
    with pytest.raises(I.DataRuleViolation):
        I.table_rule_checks(spark, str(d), str(tmp_path / "rules"))
    report = {r["rule"]: r["violations"] for r in spark.read.parquet(str(tmp_path / "rules" / "report")).collect()}
    assert report["members.user_id:unique"] == 2


def test_monthly_replace_only_present_months(spark, sf0001, tmp_path):
    path = str(tmp_path / "monthly")
    r = read_table(spark, sf0001, "ratings")
    I.write_monthly_ratings(r, path)
    before = I.read_monthly_ratings(spark, path)
    months = before.select("year", "month").distinct().orderBy("year", "month").limit(2).collect()
    y, mth = months[0]["year"], months[0]["month"]
    load = r.where((F.year("ts") == y) & (F.month("ts") == mth)).limit(1)
    I.write_monthly_ratings(load, path)
    after = I.read_monthly_ratings(spark, path)
    def same(df):
        return sorted(map(tuple, df.where(~((F.col("year") == y) & (F.col("month") == mth))).collect()))

    assert same(after) == same(before)
    assert after.where((F.col("year") == y) & (F.col("month") == mth)).count() == 1


def test_compaction_files_sorted(spark, sf001, tmp_path):
    path = str(tmp_path / "compact")
    I.activity_compaction(spark, sf001, files=3, out_dir=path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    assert len(files) == 3
    for f in files:
        rows = spark.read.parquet(os.path.join(path, f)).select("user_id", "ts").collect()
        assert rows
        keys = [((r[0] is not None), r[0] or 0, r[1]) for r in rows]
        assert keys == sorted(keys)


def test_compaction_gives_no_task_more_than_it_can_sort(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(I, "stored_bytes", lambda *_: 1 << 30)
    I.activity_compaction(spark, sf001, out_dir=str(tmp_path))
    assert len(list(tmp_path.glob("*.parquet"))) == 9


def test_csv_round_trip_odd_values(spark, tmp_path):
    # Made-up titles with quotes, commas, line breaks, spaces and empty text.
    rows = [(1, ' Lead, "quoted"\nline ', "A|B"), (2, None, "(no genres listed)"), (3, "", "Drama"), (4, "Ærø ñ 東京", "X")]
    df = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    I.export_csv(df, str(tmp_path / "csv"))
    back = I.import_csv(spark, str(tmp_path / "csv"), "movie_id BIGINT, title STRING, genres STRING")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
