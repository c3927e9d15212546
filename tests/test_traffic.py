"""Site traffic jobs against DuckDB and plain Python."""

import collections
import datetime
import os
import re

import pytest

from reelkit.functions.weblog import LOG_PATTERN
from reelkit.plans import traffic as T
from reelkit.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

JOBS = [(T.visit_concurrency, T.VISIT_CONCURRENCY_SQL), (T.search_term_outcomes, T.SEARCH_TERM_OUTCOMES_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_oracle(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), duck(folder, sql))


def test_crowded_half_hour_is_read_once(spark, tmp_path):
    # Made-up events of one member: searches and plays at the same instants, and gaps of exactly half an hour.
    rows = [
        (i, 1, "play" if i % 3 == 0 else "search", None, f"/find?q=w{i % 5}", 200, None, None, at, at)
        for i, at in enumerate(datetime.datetime(2024, 6, 1, 12) + datetime.timedelta(minutes=m) for m in [0, 0, 5, 5, 5, 9, 35, 35, 65, 65, 95, 126])
    ]
    spark.createDataFrame(rows, SCHEMAS["activity"]).coalesce(1).write.parquet(f"{tmp_path}/made")
    (part,) = tmp_path.glob("made/*.parquet")
    part.rename(tmp_path / "activity.parquet")
    found = T.search_term_outcomes(spark, str(tmp_path))
    assert_same(found, duck(str(tmp_path), T.SEARCH_TERM_OUTCOMES_SQL))
    # A frame that moves along both ends is summed anew for every row.
    assert "RangeFrame" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pages_of_log_and_collector(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    requests, events = collections.Counter(), collections.Counter()
    for (line,) in duck(folder, "SELECT line FROM weblog").rows:
        parts = re.match(LOG_PATTERN, line or "")
        path = parts and re.fullmatch(r"(?s)[^ ]* (.*) [^ ]*", parts[5])
        if path:
            requests[path[1].split("?")[0]] += 1
    for (page,) in duck(folder, "SELECT DISTINCT ON (event_id) page FROM activity ORDER BY event_id, received, page NULLS FIRST").rows:
        events[page if page is None else page.split("?")[0]] += 1
    rows = T.page_tracking_gaps(spark, folder).collect()
    assert {r.page: (r.requests, r.events) for r in rows} == {p: (requests[p], events[p]) for p in requests | events}
    assert all(r.found == ("log" if not r.events else "both" if r.requests else "collector") for r in rows)
