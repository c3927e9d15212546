"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "movies", "genome_tags", "genome_scores", "ratings", "tags", "members", "follows",
    "activity", "weblog", "reviews", "lexicon",
]


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self):
        return len(self.rows)

    def column(self, name):
        i = self.columns.index(name)
        return [r[i] for r in self.rows]


def duck(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("5bool", v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        if math.isinf(v):
            return ("2num", v)
        return ("2num", round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("3ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("3ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("4arr", tuple(_norm(x) for x in v))
    return ("6str", str(v))


def spark_rows(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def assert_same(spark_df, expected: Result):
    got = spark_rows(spark_df)
    assert got.columns == expected.columns, (got.columns, expected.columns)
    a = sorted(tuple(_norm(x) for x in r) for r in got.rows)
    b = sorted(tuple(_norm(x) for x in r) for r in expected.rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"
