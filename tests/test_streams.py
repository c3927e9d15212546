"""Streaming jobs: final results against batch answers, restarts, and late rows."""

import datetime as dt
import os
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelkit.plans import streams as ST
from reelkit.plans.ratings import RATINGS_UPSERT_SQL
from reelkit.sources.tables import SCHEMAS, read_table
from reelkit.streaming import ratings as SR
from reelkit.streaming.common import file_stream
from tests.oracle import assert_same, duck, spark_rows

DEDUP = "(SELECT DISTINCT ON (event_id) * FROM activity ORDER BY event_id, received)"


def _windows(duration_s, slide_s):
    n = -(-duration_s // slide_s)
    return f"""(SELECT e.*, make_timestamp((epoch_us(ts) // {slide_s * 1_000_000} - k) * {slide_s * 1_000_000}) AS ws
      FROM {DEDUP} e, range({n}) r(k))"""


def test_ingest_matches_first_deliveries(spark, sf001):
    sql = f"SELECT *, CAST(ts AS DATE) AS event_date FROM {DEDUP}"
    assert_same(ST.activity_stream_ingest(spark, sf001), duck(sf001, sql))


def _cut(spark, table, src, folder, parts, order_col):
    """Cut a table into files by ranges of one column, as if they landed over time."""
    df = read_table(spark, src, table)
    # Test input is a few thousand rows: one ordered window is fine here.
    w = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"{table}-{i:03d}")
        w.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        paths.append((p, f))
    return paths


def _land(paths, landing, upto, table):
    os.makedirs(landing, exist_ok=True)
    for i, (p, f) in enumerate(paths[:upto]):
        dst = os.path.join(landing, f"{table}-{i:03d}.parquet")
        if not os.path.exists(dst):
            os.link(os.path.join(p, f), dst)


def test_rating_file_ingest_resumes(spark, sf0001, tmp_path):
    paths = _cut(spark, "ratings", sf0001, str(tmp_path / "cut"), 3, "ts")
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # Files land out of time order: the last cut first.
    _land(list(reversed(paths)), landing, 1, "ratings")
    SR.ingest_rating_files(file_stream(spark, landing, "ratings"), f"{work}/cur", f"{work}/q", f"{work}/ckpt")
    _land(list(reversed(paths)), landing, 3, "ratings")
    got = SR.ingest_rating_files(file_stream(spark, landing, "ratings"), f"{work}/cur", f"{work}/q", f"{work}/ckpt")
    assert_same(got.select("user_id", "movie_id", "rating", "ts", "n_versions"), duck(sf0001, RATINGS_UPSERT_SQL))


def test_enrichment(spark, sf001):
    sql = f"""SELECT e.event_id, e.user_id, e.movie_id, e.ts, m.title, m.genres FROM {DEDUP} e
      LEFT JOIN movies m USING (movie_id) WHERE e.event_type = 'play' AND (e.user_id IS NULL OR e.user_id <> 2)"""
    assert_same(ST.stream_play_enrichment(spark, sf001), duck(sf001, sql))


def test_sliding_page_counts(spark, sf0001):
    sql = f"""SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, page, count(*) AS views
      FROM {_windows(10, 2)} WHERE ts < ws + INTERVAL 10 SECOND GROUP BY ws, page"""
    assert_same(ST.stream_sliding_page_counts(spark, sf0001), duck(sf0001, sql))


def test_zip_error_rates(spark, sf0001):
    sql = f"""SELECT ws AS window_start, zip_code, count(*) AS events, CAST(sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) AS BIGINT) AS errors,
      sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) / count(*) AS error_ratio,
      sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) / count(*) > 0.05 AS flagged
      FROM {_windows(30, 2)} WHERE ts < ws + INTERVAL 30 SECOND GROUP BY ws, zip_code"""
    assert_same(ST.stream_zip_error_rates(spark, sf0001), duck(sf0001, sql))


def test_active_members(spark, sf0001):
    sql = f"""SELECT ws AS window_start, ws + INTERVAL 15 SECOND AS window_end, count(DISTINCT user_id) AS active_members
      FROM {_windows(15, 2)} WHERE ts < ws + INTERVAL 15 SECOND AND user_id IS NOT NULL GROUP BY ws"""
    assert_same(ST.stream_active_members(spark, sf0001), duck(sf0001, sql))


def test_hourly_counts_emitted_windows(spark, sf001):
    sql = f"""SELECT date_trunc('hour', ts) AS window_start, event_type, count(*) AS events, count(DISTINCT user_id) AS distinct_members
      FROM {DEDUP} GROUP BY 1, 2
      HAVING date_trunc('hour', ts) + INTERVAL 1 HOUR <= (SELECT max(ts) FROM activity) - INTERVAL 4 DAY"""
    assert_same(ST.stream_hourly_event_counts(spark, sf001), duck(sf001, sql))


def test_member_state(spark, sf001):
    sql = f"""SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'play') AS plays,
      count(DISTINCT movie_id) FILTER (WHERE event_type = 'play') AS distinct_movies_played, min(ts) AS first_ts, max(ts) AS last_ts,
      arg_max(event_type, (ts, event_id)) AS last_event_type FROM {DEDUP} WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_same(ST.stream_member_state(spark, sf001), duck(sf001, sql))


def _sessions(rows, closing):
    by_user = {}
    for uid, eid, etype, ts in rows:
        by_user.setdefault(uid, []).append((ts, eid, etype))
    gap = dt.timedelta(minutes=30)
    out = []
    for uid, evs in by_user.items():
        evs.sort()
        cur = None
        for ts, _, etype in evs:
            if cur and (ts - cur[1] > gap):
                out.append((uid, cur[0], cur[1] + gap, cur[2], False))
                cur = None
            cur = (cur[0], ts, cur[2] + 1) if cur else (ts, ts, 1)
            if closing and etype == "logout":
                out.append((uid, cur[0], ts, cur[2], True))
                cur = None
        if cur:
            out.append((uid, cur[0], cur[1] + gap, cur[2], False))
    return out


def test_closing_sessions_and_visits(spark, sf001):
    rows = duck(sf001, f"SELECT user_id, event_id, event_type, ts FROM {DEDUP} WHERE user_id IS NOT NULL").rows
    rows = [(u, e, t, ts.astimezone(dt.timezone.utc).replace(tzinfo=None)) for u, e, t, ts in rows]
    horizon = max(r[3] for r in rows) - dt.timedelta(days=4)
    want = {(u, s): (int((e - s).total_seconds() * 1000), n, c)
            for u, s, e, n, c in _sessions(rows, True) if c or e <= horizon}
    got = {(r["user_id"], r["start_ts"]): (r["duration_ms"], r["n_events"], r["closed"])
           for r in ST.stream_closing_sessions(spark, sf001).collect()}
    assert got == want
    visits = {(u, s): (e, n) for u, s, e, n, _ in _sessions(rows, False) if e <= horizon}
    got_v = {(r["user_id"], r["visit_start"]): (r["visit_end"], r["events"])
             for r in ST.stream_member_visits(spark, sf001).collect()}
    assert got_v == visits


def test_watch_durations(spark, sf001):
    sql = f"""WITH p AS (SELECT * FROM {DEDUP} WHERE event_type = 'play' AND user_id IS NOT NULL AND movie_id IS NOT NULL),
      x AS (SELECT * FROM {DEDUP} WHERE event_type IN ('pause', 'stop'))
      SELECT p.event_id AS play_event_id, p.user_id, p.movie_id, p.ts AS play_ts,
        arg_min(x.event_id, (x.ts, x.event_id)) AS end_event_id,
        (epoch_us(min(x.ts)) - epoch_us(p.ts)) / 1e6 AS watch_seconds
      FROM p LEFT JOIN x ON x.user_id = p.user_id AND x.movie_id = p.movie_id AND x.ts > p.ts AND x.ts <= p.ts + INTERVAL 4 HOUR
      GROUP BY p.event_id, p.user_id, p.movie_id, p.ts"""
    want = {r[0]: r for r in duck(sf001, sql).rows}
    got = {r["play_event_id"]: tuple(r) for r in ST.stream_watch_durations(spark, sf001).collect()}
    last = duck(sf001, "SELECT max(ts) FROM activity").rows[0][0]
    passed = {k for k, w in want.items() if w[4] is not None or w[3] + dt.timedelta(hours=4) <= last}
    assert set(got) == passed
    for k, g in got.items():
        w = want[k]
        assert g[4] == w[4] and (g[5] is None) == (w[5] is None) and (g[5] is None or abs(g[5] - w[5]) < 1e-6)


def test_ab_test_and_words(spark, sf001):
    row = ST.stream_ab_rating_test(spark, sf001).collect()[0]
    a = duck(sf001, """SELECT count(*) FILTER (WHERE user_id % 2 = 0), count(*) FILTER (WHERE user_id % 2 = 1),
      avg(rating) FILTER (WHERE user_id % 2 = 0), avg(rating) FILTER (WHERE user_id % 2 = 1),
      var_samp(rating) FILTER (WHERE user_id % 2 = 0), var_samp(rating) FILTER (WHERE user_id % 2 = 1)
      FROM ratings WHERE rating BETWEEN 0.5 AND 5.0 AND NOT isnan(rating)""").rows[0]
    na, nb, ma, mb, va, vb = a
    t = (ma - mb) / ((va / na + vb / nb) ** 0.5)
    assert (row["n_a"], row["n_b"]) == (na, nb) and abs(row["t"] - t) < 1e-6 and 0 <= row["p_value"] <= 1
    words = duck(sf001, "SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM reviews) GROUP BY word")
    assert_same(ST.stream_review_word_counts(spark, sf001), words)


def test_review_sentiment(spark, sf001):
    sql = """WITH o AS (SELECT strftime(ts, '%Y-%m') AS month, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM reviews),
      c AS (SELECT month, word, count(*) AS occurrences, CAST(count(*) * any_value(l.score) AS BIGINT) AS happiness FROM o JOIN lexicon l USING (word) GROUP BY month, word),
      r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY happiness DESC, word) AS rank FROM c)
      SELECT month, word, occurrences, happiness, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10"""
    assert_same(ST.stream_review_sentiment(spark, sf001), duck(sf001, sql))


def test_online_models_run(spark, sf0001):
    km = ST.stream_kmeans_members(spark, sf0001).collect()
    assert 1 <= len(km) <= 5 and all(len(r["centre"]) == 9 for r in km)
    w = ST.stream_online_rating_regression(spark, sf0001).collect()
    assert len(w) == 601 and sum(1 for r in w if r["tag_id"] is None) == 1


def test_online_regression_learns_over_batches(spark, tmp_path):
    rng = np.random.default_rng(4)
    vec = rng.random((40, 3))
    genome = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vec)], "movie_id long, vec array<double>")
    stars = np.clip(np.round(2 * (1 + 3 * vec[:, 0] + vec[:, 1])) / 2, 0.5, 5)
    now = dt.datetime(2020, 1, 1)
    for i in range(6):
        rows = [(int(u), int(m), float(stars[m]), now) for u, m in rng.integers(0, 40, (80, 2))] + [(1, 2, None, now), (1, 999, 3.0, now)]
        spark.createDataFrame(rows, SCHEMAS["ratings"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = file_stream(spark, str(tmp_path / "in"), "ratings", glob="*.parquet", files_per_batch=1)
    SR.online_rating_regression(stream, genome, 3, str(tmp_path / "work"), step=0.3)
    errors = []
    for i in range(6):
        w = np.array(spark.read.parquet(str(tmp_path / f"work/weights/batch_id={i}")).first()["w"])
        errors.append(np.mean((vec @ w[:3] + w[3] - stars) ** 2))
    assert all(b < a for a, b in zip(errors, errors[1:])) and errors[-1] < errors[0] / 4


def test_member_clusters_improve_over_batches(spark, tmp_path):
    rng = np.random.default_rng(5)
    now, event, profiles = dt.datetime(2024, 6, 1), 0, []
    for i in range(5):
        rows = []
        for user in range(i * 30, i * 30 + 30):
            # Even members mostly play, odd ones mostly search.
            plays, searches = rng.poisson((20, 2) if user % 2 == 0 else (2, 20))
            profiles.append((np.log1p(searches), np.log1p(plays)))
            for kind in ["play"] * plays + ["search"] * searches:
                event += 1
                rows.append((event, user, kind, None, None, 200, None, None, now, now))
        activity = spark.createDataFrame(rows, SCHEMAS["activity"])
        activity.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = file_stream(spark, str(tmp_path / "in"), "activity", glob="*.parquet", files_per_batch=1)
    SR.streaming_kmeans(stream, str(tmp_path / "work"), k=2)

    def error(batch):
        rows = spark.read.parquet(str(tmp_path / f"work/centres/batch_id={batch}")).collect()
        centres = np.array([r["centre"] for r in rows])[:, 2:4]
        return np.mean(((np.array(profiles)[:, None] - centres) ** 2).sum(2).min(1))

    assert error(4) < error(0)
    assert error(4) < 0.7 * np.var(profiles, axis=0).sum()


ACTIVITY = SCHEMAS["activity"]
BASE = dt.datetime(2024, 6, 10, 10, 0, 0)


def _event(event_id, minute, kind="browse"):
    at = BASE + dt.timedelta(minutes=minute)
    return (event_id, 7, kind, None, "/", 200, None, None, at, at)


FOLDER_JOBS = [
    (ST.stream_review_word_counts, "reviews", "ts"),
    (ST.stream_ab_rating_test, "ratings", "ts"),
    (ST.stream_rating_file_ingest, "ratings", "ts"),
    (ST.stream_member_state, "activity", "received"),
    (ST.stream_closing_sessions, "activity", "received"),
    (ST.stream_member_visits, "activity", "received"),
    (ST.stream_watch_durations, "activity", "received"),
    (ST.activity_stream_ingest, "activity", "received"),
    (ST.stream_zip_error_rates, "activity", "received"),
]


@pytest.mark.parametrize("job,table,order", FOLDER_JOBS, ids=[j.__name__ for j, _, _ in FOLDER_JOBS])
def test_folder_in_several_batches_equals_one_file(spark, sf0001, tmp_path, monkeypatch, job, table, order):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("movies", "genome_tags", "genome_scores", "lexicon"):
        os.symlink(f"{sf0001}/{name}.parquet", folder / f"{name}.parquet")
    _land(_cut(spark, table, sf0001, str(tmp_path / "cut"), 3, order), str(folder / f"{table}.parquet"), 3, table)
    whole = spark_rows(job(spark, sf0001))
    monkeypatch.setattr(ST, "table_stream", partial(ST.table_stream, files_per_batch=1))
    assert len(whole) > 0
    assert_same(job(spark, str(folder)), whole)
