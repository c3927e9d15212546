"""Intermediate tables and size-checked joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelkit.session import run_folder

# Largest side that is copied to every executor; larger ones are shuffled.
BROADCAST_BYTES = 32 << 20
# Rows travel between the JVM and Python in batches of at most this many bytes.
# Both sides hold a few batches per task, so long texts must not add up.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared work area and read back.

    Later steps then read it instead of computing it again, and a lost
    executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    usual = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def join_small(big: DataFrame, side: DataFrame, on: str | list[str], how: str, array: str | None = None) -> DataFrame:
    """Join ``big`` with a stored table, copied to all executors only if small.

    ``side`` is measured first (cheap for a stored table): 16 bytes a row, 8 for
    each element of its ``array`` column, and the text of string elements.  Up
    to BROADCAST_BYTES it is broadcast, so ``big`` stays where it is; above that
    both are shuffled.
    """
    size = F.lit(16) + (8 * F.size(array) if array else 0)
    if array and side.schema[array].dataType.elementType == StringType():
        size = size + F.octet_length(F.array_join(array, ""))
    small = (side.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES
    return big.join(F.broadcast(side) if small else side.hint("merge"), on, how)
