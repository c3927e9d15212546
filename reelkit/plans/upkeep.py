"""Keeping stored data in order: erasing members on request, and reading archives whose files differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkit.session import run_folder
from reelkit.sources.tables import SCHEMAS, read_table, table_path

# Tables with rows about members, the columns that name a member, and the name of their count in a receipt.
PERSONAL_TABLES = {
    "members": (["user_id"], None),
    "ratings": (["user_id"], "ratings"),
    "tags": (["user_id"], "tags"),
    "reviews": (["user_id"], "reviews"),
    "activity": (["user_id"], "events"),
    "follows": (["src", "dst"], "follows"),
}


class NotErased(RuntimeError):
    pass


def erase_members(spark: SparkSession, data_dir: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write all tables with personal rows anew, without the members who asked for erasure.

    ``requests`` has a column ``user_id``.  Returns a receipt for each of them:
    the rows erased from each table, 0 where there were none; a follow counts
    for the member at either end.  Rows that name no member stay.  Fails if a
    written table still names one of them.  The old tables are left for the
    caller to replace once the receipts are in order.
    """
    out = out_dir or run_folder(spark, "member_erasure")
    requests.select("user_id").where("user_id IS NOT NULL").distinct().write.parquet(f"{out}/requests")
    asked = spark.read.parquet(f"{out}/requests")
    counts = []
    for table, (owners, count) in PERSONAL_TABLES.items():
        rows = read_table(spark, data_dir, table)
        others = [asked.withColumnRenamed("user_id", owner) for owner in owners]
        kept = reduce(lambda left, gone: left.join(gone, gone.columns, "left_anti"), others, rows)
        kept.select(rows.columns).write.parquet(table_path(out, table))
        named = F.explode(F.array_distinct(F.array(*owners))).alias("user_id")
        if not read_table(spark, out, table).select(named).join(asked, "user_id", "left_semi").isEmpty():
            raise NotErased(f"{table} still names a member who asked for erasure")
        if count:
            # Count per member before the join, so that a busy member is one row in it.
            per_member = rows.select(named).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            counts.append(per_member.join(asked, "user_id", "left_semi").select("user_id", F.lit(count).alias("what"), "n"))
    names = [count for _, count in PERSONAL_TABLES.values() if count]
    found = reduce(DataFrame.unionByName, counts).groupBy("user_id").pivot("what", names).agg(F.sum("n"))
    return asked.join(found, "user_id", "left").fillna(0, names).select("user_id", *names)


def read_review_archive(spark: SparkSession, folder: str) -> DataFrame:
    """An archive of reviews in folders ``archive_year=<year>`` as one table.

    Files may lack columns that came later; these are NULL for their rows.  The
    columns are those of today's reviews, then any others found in a file,
    ``archive_year`` last.  Spark reads the files' footers in parallel.
    """
    found = spark.read.option("mergeSchema", True).parquet(folder)
    today = StructType.fromDDL(SCHEMAS["reviews"])
    columns = [(F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in today]
    others = [c for c in found.columns if c not in today.names and c != "archive_year"]
    return found.select(*columns, *others, F.col("archive_year").cast("int").alias("archive_year"))
