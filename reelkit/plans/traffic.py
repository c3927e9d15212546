"""How busy the site is, what visitors search for, and which pages nobody tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.operators.ordered import CHUNK, CONTEXT, running_aggregates, with_row_context
from reelkit.plans.activity import VISIT_GAP_SECONDS, parse_weblog
from reelkit.plans.timelines import distinct_events
from reelkit.plans.viewing import _EVENTS_CTE
from reelkit.session import run_folder
from reelkit.sources.tables import read_table

HOUR = 3600 * 1_000_000
# A play this long after a search, or sooner, counts as its outcome.
OUTCOME_MICROS = 1800 * 1_000_000


# ---------------------------------------------------------------- visits at the same time

def visit_changes(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """(at, change, started): by how much the number of visits going on changes at each instant.

    ``events`` has columns (user_id, event_id, ts), without NULLs.  ``at`` is in microseconds.  A visit counts from its first event to its
    last, both included, so it is gone one microsecond after the last.  An
    event after a long silence starts one visit and tells when the one before
    ended; visits are never gathered.
    """
    order = ["ts", "event_id"]
    rows = with_row_context(events, ["user_id"], order, "ts", 1)
    before = F.unix_micros(F.lag("ts").over(Window.partitionBy("user_id", CHUNK).orderBy(*order)))
    begins = (
        rows.select(CONTEXT, F.unix_micros("ts").alias("at"), before.alias("before"))
        .where(~F.col(CONTEXT) & (F.col("before").isNull() | (F.col("at") - F.col("before") > gap_seconds * 1_000_000)))
    )
    starts = begins.select("at", F.lit(1).alias("change"), F.lit(1).alias("started"))
    ends = begins.where("before IS NOT NULL").select((F.col("before") + 1).alias("at"))
    last = events.groupBy("user_id").agg((F.max(F.unix_micros("ts")) + 1).alias("at")).select("at")
    ends = ends.unionByName(last).select("at", F.lit(-1).alias("change"), F.lit(0).alias("started"))
    return starts.unionByName(ends).groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))


def visit_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits started in each hour, and the most that went on at any one instant of it.

    Each hour runs its own sum over the changes inside it, in time chunks when
    it is crowded; what earlier hours leave is added from one row per hour.
    """
    columns = ["event_id", "ts", "user_id", "event_type", "movie_id", "received"]
    # Both tables are read several times, so each is worked out once.
    out = run_folder(spark, "visit_concurrency")
    events = distinct_events(read_table(spark, data_dir, "activity").select(*columns))
    events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "event_id", "ts").write.parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    start_of = lambda at: at - F.pmod(at, F.lit(HOUR))
    span = events.agg(F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.sequence(start_of(F.col("first")), start_of(F.col("last")), F.lit(HOUR))).alias("at"))
    # Every hour has a row at its start, where visits from before still count.
    marks = hours.select("at", F.lit(0).alias("change"), F.lit(0).alias("started"))
    changes = visit_changes(events).unionByName(marks).groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    changes.select("*", start_of(F.col("at")).alias("hour"), F.timestamp_micros("at").alias("ts")).write.parquet(f"{out}/changes")
    summed = running_aggregates(spark.read.parquet(f"{out}/changes"), ["hour"], ["at"], "ts", "change")
    per_hour = summed.groupBy("hour").agg(
        F.sum("started").alias("started"), F.sum("change").alias("change"), F.max("running_sum").alias("highest")
    )
    carried = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        per_hour.withColumn("peak", (carried + F.col("highest")).cast("bigint"))
        # The last visits may be gone only in the hour after the last event.
        .join(hours.select(F.col("at").alias("hour")), "hour", "left_semi")
        .select(F.timestamp_micros("hour").alias("hour"), "started", "peak")
    )


VISIT_CONCURRENCY_SQL = _EVENTS_CTE + """,
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) <= INTERVAL 30 MINUTE AS goes_on FROM e WHERE user_id IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS visit FROM g),
v AS (SELECT min(ts) AS began, max(ts) AS ended FROM n GROUP BY user_id, visit),
h AS (SELECT unnest(generate_series(min(date_trunc('hour', ts)), max(date_trunc('hour', ts)), INTERVAL 1 HOUR)) AS hour FROM g),
-- The number of visits is highest right at the start of one of them, or of the hour.
i AS (SELECT hour, hour AS moment, 0 AS started FROM h UNION ALL SELECT date_trunc('hour', began), began, 1 FROM v),
c AS (SELECT hour, moment, sum(started) AS started FROM i GROUP BY hour, moment),
o AS (SELECT c.hour, c.moment, any_value(c.started) AS started, count(v.began) AS visits
  FROM c LEFT JOIN v ON v.began <= c.moment AND v.ended >= c.moment GROUP BY c.hour, c.moment)
SELECT hour, sum(started)::BIGINT AS started, max(visits) AS peak FROM o GROUP BY hour
"""


# ---------------------------------------------------------------- searches

def search_term_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per term, and how many of the members' own led to a play within half an hour.

    A play is copied into the half hour before its own, so each search finds
    its outcome inside one half hour of one member.
    """
    columns = ["event_id", "ts", "user_id", "event_type", "movie_id", "page", "received"]
    events = distinct_events(read_table(spark, data_dir, "activity").select(*columns)).where("event_type IN ('search', 'play')")
    query = F.when(F.contains("page", F.lit("?")), F.expr("substring(page, locate('?', page) + 1)"))
    asked = F.get(F.filter(F.split(query, "&"), lambda part: part.startswith("q=")), F.lit(0))
    term = F.lower(F.regexp_replace(F.substring(asked, 3, 1 << 30), r"^\s+|\s+$", ""))
    at = F.unix_micros("ts")
    events = events.select("user_id", "event_type", term.alias("term"), at.alias("at"), F.expr(f"unix_micros(ts) div {OUTCOME_MICROS}").alias("slot"))

    searches = events.where("event_type = 'search' AND term != ''")
    plays = events.where("event_type = 'play' AND user_id IS NOT NULL").withColumn("slot", F.explode(F.array("slot", F.col("slot") - 1)))
    # From the latest event back, so one running minimum holds the next play; at
    # one instant searches come first, as only a later play counts.
    is_play = F.col("event_type") == "play"
    later = Window.partitionBy("user_id", "slot").orderBy(F.col("at").desc(), is_play).rowsBetween(Window.unboundedPreceding, 0)
    next_play = F.min(F.when(is_play, F.col("at"))).over(later)
    played = F.coalesce(next_play - F.col("at") <= OUTCOME_MICROS, F.lit(False))
    members = (
        searches.where("user_id IS NOT NULL").unionByName(plays)
        .withColumn("played", played.cast("int"))
        .where("event_type = 'search'")
    )
    everyone = members.unionByName(searches.where("user_id IS NULL").withColumn("played", F.lit(0)))
    per_member = everyone.groupBy("term", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("played").alias("played"))
    known = F.col("user_id").isNotNull()
    return (
        per_member.groupBy("term")
        .agg(
            F.sum("n").alias("searches"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("member_searches"),
            F.count("user_id").alias("members"), F.sum("played").alias("played"),
        )
        .withColumn("play_share", F.try_divide("played", "member_searches"))
    )


SEARCH_TERM_OUTCOMES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM activity
  ORDER BY event_id, received, ts, user_id NULLS FIRST, event_type, movie_id NULLS FIRST, page NULLS FIRST),
q AS (SELECT *, list_filter(string_split(substr(page, instr(page, '?') + 1), '&'), lambda p: starts_with(p, 'q='))[1] AS part
  FROM e WHERE event_type = 'search' AND contains(page, '?')),
s AS (SELECT lower(regexp_replace(substr(part, 3), '^\\s+|\\s+$', '', 'g')) AS term, user_id, EXISTS (
    SELECT 1 FROM e p WHERE p.event_type = 'play' AND p.user_id = q.user_id AND p.ts > q.ts AND p.ts <= q.ts + INTERVAL 30 MINUTE) AS played
  FROM q)
SELECT term, count(*) AS searches, count(user_id) AS member_searches, count(DISTINCT user_id) AS members,
  count(*) FILTER (WHERE played) AS played, count(*) FILTER (WHERE played) / nullif(count(user_id), 0) AS play_share
FROM s WHERE term != '' GROUP BY term
"""


# ---------------------------------------------------------------- pages

def page_tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and tracked events per page; pages that only one of the two sources knows lack tracking or logging."""
    requests, _ = parse_weblog(read_table(spark, data_dir, "weblog"))
    events = distinct_events(read_table(spark, data_dir, "activity").select("event_id", "page", "received"))
    page = lambda address: F.substring_index(address, "?", 1).alias("page")
    seen = requests.where("path IS NOT NULL").select(page("path"), F.lit(1).alias("requests"), F.lit(0).alias("events"))
    seen = seen.unionByName(events.select(page("page"), F.lit(0).alias("requests"), F.lit(1).alias("events")))
    counts = seen.groupBy("page").agg(F.sum("requests").alias("requests"), F.sum("events").alias("events"))
    found = F.when(F.col("events") == 0, "log").when(F.col("requests") == 0, "collector").otherwise("both")
    return counts.select("page", found.alias("found"), "requests", "events")
