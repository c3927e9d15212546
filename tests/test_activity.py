import datetime as dt
import itertools
import re

import pytest

from reelkit.functions import weblog as W
from reelkit.functions.weblog import LOG_PATTERN
from reelkit.operators import tables


def _parse(line):
    m = re.match(LOG_PATTERN, line)
    if not m:
        return None
    ip, _, user, t, req, status, nbytes, ref, agent = m.groups()
    parts = req.split(" ")
    if len(parts) >= 3:
        method, protocol = parts[0], parts[-1]
        path = req[len(method) + 1: len(req) - len(protocol) - 1]
    else:
        method = path = protocol = None
    when = dt.datetime.strptime(re.sub(r"\s", " ", t), "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc)
    nb = None if nbytes == "-" or not nbytes.isdigit() else int(nbytes)

    def dash(s):
        return None if s == "-" else s

    return (dash(user), when.replace(tzinfo=None), method, path, protocol, int(status), nb, dash(ref), dash(agent), ip)


def _visits(events, gap=1800):
    by_user = {}
    for eid, uid, etype, ts in events:
        by_user.setdefault(uid, []).append((ts, eid, etype))
    out = []
    for uid, evs in by_user.items():
        evs.sort()
        cur, last = [], None
        for ts, eid, etype in evs:
            if last is not None and (ts - last).total_seconds() > gap:
                out.append(cur)
                cur = []
            cur.append(etype)
            last = ts
        out.append(cur)
    return out


def _has(seq, pat):
    it = iter(seq)
    return all(any(x == p for x in it) for p in pat)


def test_log_fields_with_quotes_and_line_feeds(spark):
    # Log lines made up for this test.
    odd = '1.2.3.4 - a"b [01/Jun/2024:00:00:01\n+0000] "GET /x "y" HTTP/1.1" 200 - "a\nb" "c\nd" rest\nof it'
    row = W.with_fields(spark.createDataFrame([(odd,), ("junk",), (None,)], "line string")).collect()
    assert [r["parsed"] for r in row] == [True, False, False]
    want = re.match(LOG_PATTERN, odd)
    names = ["ip", "user", "time", "request", "status", "bytes", "referer", "agent"]
    assert [row[0][n] for n in names] == list(want.group(1, 3, 4, 5, 6, 7, 8, 9))
