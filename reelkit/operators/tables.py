"""Table maintenance: an idempotent merge table, partition replacement, compaction.

``VersionedTable`` keeps a table in parts, and every change as a numbered
generation under one folder.  A merge rewrites only the parts that its new rows
belong to; a generation lists which earlier ones still hold the other parts.
Readers only ever see committed generations, so a job that dies half-way leaves
the table as it was.  Nothing is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.session import run_folder

_GEN = re.compile(r"^gen=(\d+)$")
_COMMITTED = "_COMMITTED"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of everything in a folder."""
    fs, p, _ = _hadoop_fs(spark, path)
    return fs.getContentSummary(p).getLength()


# Rows that one task sorts or groups at a time.
ROWS_PER_PART = 500_000


def dealt(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df`` dealt by the hash of ``by`` into parts of about ROWS_PER_PART of its ``rows``.

    The shuffle partitions are a fixed number, so what a task holds would follow
    the size of the table.  There are never fewer parts than those.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // ROWS_PER_PART)), *by)


def touch(spark: SparkSession, path: str) -> None:
    fs, p, _ = _hadoop_fs(spark, path)
    fs.create(p, True).close()


class VersionedTable:
    """Parquet tables stored under ``root``, in parts by the hash of ``key``.

    Generation N writes the parts it changes to ``gen=N/<table>/part=P`` and
    the generation that holds each part to ``gen=N/parts``.  ``parts`` counts
    for new tables; an existing one keeps the number it was made with.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, parts: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.parts = parts
        self.held: dict[int, int] = {}
        self.generation = max(self._committed(), default=0)
        if self.generation:
            rows = spark.read.parquet(f"{self.root}/gen={self.generation}/parts").collect()
            self.parts = rows[0]["parts"]
            self.held = {r["part"]: r["gen"] for r in rows}

    def _committed(self) -> list[int]:
        found = [m for m in map(_GEN.match, list_children(self.spark, self.root)) if m]
        return [int(m[1]) for m in found if path_exists(self.spark, f"{self.root}/{m[0]}/{_COMMITTED}")]

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """Parts that ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(self.part()).distinct().collect())

    def read(self, table: str, parts: list[int] | None = None) -> DataFrame | None:
        """The named table, or some parts of it; None if they hold nothing yet."""
        wanted = self.held if parts is None else [p for p in parts if p in self.held]
        paths = [f"{self.root}/gen={self.held[p]}/{table}/part={p}" for p in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, parts: list[int], tables: dict[str, Callable[[str], DataFrame]]) -> None:
        """Replace ``parts`` in all tables, then make the new generation visible.

        Each maker returns all rows of these parts.  It receives the
        generation's folder, so a later table can be derived from an earlier one
        already written there.  Large parts are written by several tasks.
        """
        generation = self.generation + 1
        base = f"{self.root}/gen={generation}"
        for name, make in tables.items():
            rows = make(base).withColumn("part", self.part()).hint("rebalance", "part")
            rows.write.mode("overwrite").partitionBy("part").parquet(f"{base}/{name}")
        held = self.held | dict.fromkeys(parts, generation)
        listing = [(p, g, self.parts) for p, g in held.items()]
        self.spark.createDataFrame(listing, "part int, gen int, parts int").coalesce(1).write.mode("overwrite").parquet(f"{base}/parts")
        touch(self.spark, f"{base}/{_COMMITTED}")
        self.generation, self.held = generation, held


def save_bucketed(df: DataFrame, table: str, by: list[str], sort: list[str], buckets: int | None = None) -> DataFrame:
    """Save ``df`` as a new catalog table in buckets, and return it as read back by name.

    Tables with equally many buckets by the same columns join without a
    shuffle.  Rows are dealt by the buckets' own hash first, so each bucket is
    one file.  By default there are as many buckets as shuffle partitions.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(buckets, *by).sortWithinPartitions(*sort)
    rows.write.bucketBy(buckets, *by).sortBy(*sort).option("path", run_folder(spark, table)).saveAsTable(table)
    return spark.table(table)
