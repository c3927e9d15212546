"""Joins of time intervals that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(
    intervals: DataFrame, key: str, member: str, bin_seconds: int = 1800, crowd: int = 2000
) -> DataFrame:
    """Every overlap of two members' intervals with the same ``key``.

    ``intervals`` has ``key``, ``member``, and ``start`` and ``stop`` in
    microseconds, with start < stop.  Returns ``key``, ``a`` and ``b`` (members,
    a < b), and the overlap's ``start`` and ``stop``, once for each pair of
    overlapping intervals.

    Intervals are copied into every time bin they touch and meet only inside a
    bin; a pair counts in the bin where its overlap begins.  A key and bin with
    more than ``crowd`` intervals is dealt over several tasks, each of which
    sees a part of one side and all of the other.
    """
    width = bin_seconds * 1_000_000
    binned = intervals.select(
        key, member, "start", "stop", F.explode(F.expr(f"sequence(start div {width}, (stop - 1) div {width})")).alias("bin")
    )
    parts = F.ceil(F.count(F.lit(1)) / crowd).cast("int").alias("parts")
    crowded = binned.groupBy(key, "bin").agg(parts).where("parts > 1")
    binned = binned.join(crowded, [key, "bin"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = binned.select(
        key, "bin", F.pmod(F.xxhash64(member), "parts").cast("int").alias("part"),
        F.col(member).alias("a"), F.col("start").alias("a_start"), F.col("stop").alias("a_stop"),
    )
    other = binned.select(
        key, "bin", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col(member).alias("b"), F.col("start").alias("b_start"), F.col("stop").alias("b_stop"),
    )
    start, stop = F.greatest("a_start", "b_start"), F.least("a_stop", "b_stop")
    return (
        one.join(other, [key, "bin", "part"])
        .where(F.col("a") < F.col("b"))
        .select(key, "a", "b", "bin", start.alias("start"), stop.alias("stop"))
        .where(F.expr(f"start < stop AND start div {width} = bin"))
        .drop("bin")
    )
