"""Report how many rows a job returns or writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("reelkit")


def counted(df: DataFrame, name: str) -> DataFrame:
    """``df``, whose query reports its number of rows as the observed metric ``name``.

    Rows are counted as they are produced, without another run; query
    execution listeners receive the count.
    """
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


def write_and_report(df: DataFrame, path: str, name: str) -> int:
    """Write ``df`` to ``path`` and log and return the number of rows written.

    The count is read back from the written files, so the job's plan runs
    only once.
    """
    df.write.mode("overwrite").parquet(path)
    n = df.sparkSession.read.parquet(path).count()
    log.info("%s wrote %d rows to %s", name, n, path)
    return n


def run_job(spark: SparkSession, job, data_dir: str, out_dir: str) -> int:
    """Run ``job(spark, data_dir)`` into ``out_dir`` and report its row count."""
    return write_and_report(job(spark, data_dir), out_dir, job.__name__)
