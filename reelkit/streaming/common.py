"""Plumbing shared by the streaming jobs.

- ``file_stream``: a streaming DataFrame over the files of one table landing
  in a folder, read with the table's declared schema.
- ``run_available``: run a query over everything available now and stop;
  its checkpoint makes a later run resume where this one ended.
- ``BatchLog``: per-micro-batch output kept in ``batch_id=N`` folders.  A
  replayed batch overwrites its own folder, so sinks stay exact even though
  ``foreachBatch`` is at-least-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelkit.operators.tables import list_children
from reelkit.sources.tables import SCHEMAS

LATENESS = "4 days"


def file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table`` that land in ``folder``.

    ``glob`` selects the files (default: ``<table>*.parquet``), so one landing
    folder can hold several tables.
    """
    reader = (
        spark.readStream.schema(SCHEMAS[table])
        .option("pathGlobFilter", glob or f"{table}*.parquet")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a whole table, stored as one Parquet file or as a folder of part files.

    A micro-batch takes a few files per executor core, so its state and
    output stay bounded however large the table is.
    """
    per_batch = files_per_batch or 4 * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", per_batch)
        .parquet(f"{data_dir.rstrip('/')}/{table}.parquet*")
    )


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available (in micro-batches), then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def dedupe_events(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Drop redelivered events across micro-batches.

    Redeliveries repeat ``event_id`` and ``ts``; the watermark on ``ts`` lets
    the de-duplication state forget an id once no copy can still be on time.
    """
    return events.withWatermark("ts", lateness).dropDuplicates(["event_id", "ts"])


class BatchLog:
    """Rows written per micro-batch under ``root/batch_id=N``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def writer(self, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        def write(batch: DataFrame, batch_id: int) -> None:
            out = transform(batch, batch_id) if transform else batch
            out.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

        return write

    def batches(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_children(self.spark, self.root) if n.startswith("batch_id="))

    def read(self, schema: str) -> DataFrame:
        """All rows of all batches, with their ``batch_id``."""
        if not self.batches():
            return self.spark.createDataFrame([], schema + ", batch_id INT")
        return self.spark.read.schema(schema + ", batch_id INT").parquet(self.root)

    def latest_per_key(self, schema: str, keys: list[str]) -> DataFrame:
        """The row of the latest batch for each key (update-mode outputs)."""
        rows = self.read(schema)
        w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")
