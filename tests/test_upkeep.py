"""Erasure of members and archives whose files differ, on small made-up tables."""

import datetime as dt

import pytest

from reelkit.plans import upkeep as U
from reelkit.sources.tables import SCHEMAS, read_table

AT = dt.datetime(2020, 5, 1, 12)
# Made-up rows: members 1 and 2 ask for erasure, and member 9, who has no data.
ROWS = {
    "members": [(u, f"m{u}", None, None, AT) for u in (1, 2, 3)],
    "ratings": [(1, 5, 4.0, AT), (1, 5, 4.0, AT), (3, 5, 2.0, AT), (None, 5, 1.0, AT)],
    "tags": [(2, 5, "dark", AT), (3, 5, None, AT)],
    "reviews": [(7, 3, 5, AT, "en", 4.0, "fine")],
    "activity": [(i, u, "play", 5, "/", 200, None, None, AT, AT) for i, u in enumerate((1, 2, 2, 3, None, 40))],
    "follows": [(1, 2, AT), (1, 1, AT), (3, 2, AT), (3, 4, AT), (None, 3, AT)],
}


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("site"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_erased_members_leave_no_rows(spark, site, tmp_path):
    out = str(tmp_path / "out")
    asked = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "user_id long")
    receipts = U.erase_members(spark, site, asked, out)
    assert receipts.columns == ["user_id", "ratings", "tags", "reviews", "events", "follows"]
    assert sorted(map(tuple, receipts.collect())) == [(1, 2, 0, 0, 1, 2), (2, 0, 1, 0, 2, 2), (9, 0, 0, 0, 0, 0)]
    for name, rows in ROWS.items():
        owners = [list(read_table(spark, site, name).columns).index(c) for c in U.PERSONAL_TABLES[name][0]]
        wanted = [r for r in rows if not any(r[i] in (1, 2, 9) for i in owners)]
        assert sorted(map(str, map(tuple, read_table(spark, out, name).collect()))) == sorted(map(str, wanted))


def test_a_table_that_keeps_a_member_fails(spark, site, tmp_path, monkeypatch):
    """A copy that still holds all rows stands for a write that went wrong."""
    read = U.read_table
    monkeypatch.setattr(U, "read_table", lambda spark, folder, name: read(spark, site, name))
    with pytest.raises(U.NotErased, match="members"):
        U.erase_members(spark, site, spark.createDataFrame([(3,)], "user_id long"), str(tmp_path / "out"))


def test_archive_files_with_other_columns(spark, tmp_path):
    folder = str(tmp_path / "archive")
    old = spark.createDataFrame([(1, 2, 3, AT, " A\nb ")], "review_id long, user_id long, movie_id long, ts timestamp, text string")
    new = spark.createDataFrame([(4, 2, 3, AT, "c", 4.5, True)], old._jdf.schema().toDDL() + ", stars double, checked boolean")
    for year, rows in ((2021, new), (2014, old)):
        rows.write.parquet(f"{folder}/archive_year={year}")
    merged = U.read_review_archive(spark, folder)
    assert merged.columns == ["review_id", "user_id", "movie_id", "ts", "lang", "stars", "text", "checked", "archive_year"]
    assert sorted(map(tuple, merged.collect())) == [
        (1, 2, 3, AT, None, None, " A\nb ", None, 2014), (4, 2, 3, AT, None, 4.5, "c", True, 2021),
    ]
