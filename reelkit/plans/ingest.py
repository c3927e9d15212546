"""Ingestion and table maintenance jobs.

Each job writes under a fresh folder of the shared work root (or a folder the
caller passes) and returns what it wrote, read back.  Nothing a job did not
create in the same run is removed or overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators.current import is_valid_rating
from reelkit.operators.tables import stored_bytes
from reelkit.session import run_folder
from reelkit.sources.tables import SCHEMAS, read_table, small_dimension, table_path


class DataRuleViolation(RuntimeError):
    """A hard data rule is broken; the report was written before raising."""


def _blank_after_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "") == ""


# ---------------------------------------------------------------- catalog ingest

def _rules(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Each raw table with ``_rule``: the name of the first rule a row breaks, or NULL."""
    none = F.lit(None).cast("string")
    movies = read_table(spark, data_dir, "movies")
    tags_dim = read_table(spark, data_dir, "genome_tags")
    scores = read_table(spark, data_dir, "genome_scores")
    known = small_dimension(tags_dim.select("tag_id").distinct().withColumn("_known", F.lit(True)), "genome_tags")
    scores = scores.join(known, "tag_id", "left").select(*scores.columns, "_known")
    rel = F.col("relevance")
    ratings = read_table(spark, data_dir, "ratings")
    tags = read_table(spark, data_dir, "tags")
    return {
        "movies": movies.withColumn("_rule", F.when(F.col("title").isNull(), "title_null").otherwise(none)),
        "genome_tags": tags_dim.withColumn("_rule", none),
        "genome_scores": scores.withColumn(
            "_rule",
            F.when(rel.isNull() | F.isnan(rel), "relevance_missing")
            .when((rel < 0) | (rel > 1), "relevance_range")
            .when(F.col("_known").isNull(), "unknown_tag")
            .otherwise(none),
        ).drop("_known"),
        "ratings": ratings.withColumn("_rule", F.when(~F.coalesce(is_valid_rating(), F.lit(False)), "invalid_rating").otherwise(none)),
        "tags": tags.withColumn(
            "_rule",
            F.when(F.col("tag").isNull(), "tag_null").when(_blank_after_trim(F.col("tag")), "tag_blank").otherwise(none),
        ),
    }


def catalog_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and write clean tables; quarantine broken rows with their rule.

    Returns one row per table: rows_in, rejected, repeated and accepted,
    counted from the written outputs.
    """
    out = out_dir or run_folder(spark, "catalog_ingest")
    reports = []
    for name, df in _rules(spark, data_dir).items():
        cols = [c for c in df.columns if c != "_rule"]
        df.where(F.col("_rule").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        df.where(F.col("_rule").isNull()).select(*cols).dropDuplicates(cols).write.mode("overwrite").parquet(
            f"{out}/clean/{name}"
        )
        rows_in = read_table(spark, data_dir, name).select(F.count(F.lit(1))).scalar()
        rejected = spark.read.parquet(f"{out}/quarantine/{name}").select(F.count(F.lit(1))).scalar()
        accepted = spark.read.schema(SCHEMAS[name]).parquet(f"{out}/clean/{name}").select(F.count(F.lit(1))).scalar()
        reports.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                rows_in.alias("rows_in"),
                rejected.alias("rejected"),
                (rows_in - rejected - accepted).alias("repeated"),
                accepted.alias("accepted"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- reference integrity

# (table, column, master table, master column) for every checked reference.
REFERENCES = [
    ("genome_scores", "movie_id", "movies", "movie_id"),
    ("ratings", "movie_id", "movies", "movie_id"),
    ("tags", "movie_id", "movies", "movie_id"),
    ("reviews", "movie_id", "movies", "movie_id"),
    ("activity", "movie_id", "movies", "movie_id"),
    ("genome_scores", "tag_id", "genome_tags", "tag_id"),
    ("ratings", "user_id", "members", "user_id"),
    ("tags", "user_id", "members", "user_id"),
    ("reviews", "user_id", "members", "user_id"),
    ("follows", "src", "members", "user_id"),
    ("follows", "dst", "members", "user_id"),
    ("activity", "user_id", "members", "user_id"),
]


def reference_integrity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orphan counts per reference column; orphan rows go to a quarantine folder.

    References are folded to (value, count) before they meet the master
    keys, so a value used a billion times is joined once.
    """
    out = out_dir or run_folder(spark, "reference_integrity")
    reports = []
    for table, col, master, mcol in REFERENCES:
        rows = read_table(spark, data_dir, table)
        keys = read_table(spark, data_dir, master).select(F.col(mcol).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        if master == "genome_tags":
            keys = small_dimension(keys, master)
        per_value = rows.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
        checked = per_value.join(keys, "_k", "left")
        orphan = F.col("_hit").isNull()
        reports.append(
            checked.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_c"))), F.lit(0)).cast("bigint").alias("orphans"),
                F.count(F.when(orphan, F.lit(1))).alias("distinct_orphans"),
            ).select(F.lit(f"{table}.{col}").alias("reference"), "rows", "orphans", "distinct_orphans")
        )
        rows.join(keys.withColumnRenamed("_k", col), col, "left_anti").where(F.col(col).isNotNull()).write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine/{table}.{col}")
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- hard rules

def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rule, violations) for the master tables' hard rules."""

    def not_null(table: str, col: str) -> DataFrame:
        return read_table(spark, data_dir, table).agg(F.count(F.when(F.col(col).isNull(), 1)).alias("violations")).select(
            F.lit(f"{table}.{col}:not_null").alias("rule"), "violations"
        )

    def unique(table: str, col: str) -> DataFrame:
        counts = read_table(spark, data_dir, table).where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("c")
        )
        return counts.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(f"{table}.{col}:unique").alias("rule"), "violations"
        )

    score = F.col("score")
    score_range = read_table(spark, data_dir, "lexicon").agg(
        F.count(F.when(score.isNull() | (score < -5) | (score > 5) | (score == 0), 1)).alias("violations")
    ).select(F.lit("lexicon.score:range").alias("rule"), "violations")
    parts = [
        not_null("movies", "movie_id"),
        unique("movies", "movie_id"),
        not_null("members", "user_id"),
        unique("members", "user_id"),
        unique("genome_tags", "tag_id"),
        unique("genome_tags", "tag"),
        unique("lexicon", "word"),
        score_range,
    ]
    return reduce(DataFrame.unionByName, parts)


def table_rule_checks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rule report, then fail when any rule has violations."""
    out = out_dir or run_folder(spark, "table_rule_checks")
    rule_report(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    broken = report.where(F.col("violations") > 0).collect()
    if broken:
        raise DataRuleViolation("broken rules: " + ", ".join(f"{r['rule']}={r['violations']}" for r in broken))
    return report


# ---------------------------------------------------------------- partitioned ratings

def write_monthly_ratings(ratings: DataFrame, path: str) -> None:
    """Write valid ratings partitioned by year and month, replacing only the months present."""
    valid = ratings.where(is_valid_rating()).select(
        "user_id", "movie_id", "rating", "ts",
        F.year("ts").alias("year"), F.month("ts").alias("month"),
    )
    (
        # Whole months together where they are small, large months in several tasks.
        valid.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_monthly_ratings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts TIMESTAMP, year INT, month INT"
    ).parquet(path)


def ratings_monthly_partitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = out_dir or run_folder(spark, "ratings_monthly")
    write_monthly_ratings(read_table(spark, data_dir, "ratings"), path)
    return read_monthly_ratings(spark, path)


RATINGS_MONTHLY_PARTITIONS_SQL = """
SELECT user_id, movie_id, rating, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
FROM ratings WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) AND ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
"""


# ---------------------------------------------------------------- compaction

# A task sorts all rows of its file, and rows take about six times as much memory as in the file.
COMPACT_FILE_BYTES = 128 << 20


def compact(df: DataFrame, path: str, files: int, order: list[str]) -> None:
    """Rewrite ``df`` into ``files`` files, range-clustered and sorted by ``order``.

    Range partitioning on the full sort key splits even one very large
    member across files; an explicit partition count is kept as given by
    adaptive execution, so the file count is exact when the table holds at
    least that many distinct sort keys.
    """
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def activity_compaction(
    spark: SparkSession, data_dir: str, files: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the activity table as ``files`` files, by default one per COMPACT_FILE_BYTES of input."""
    path = out_dir or run_folder(spark, "activity_compaction")
    files = files or 1 + stored_bytes(spark, table_path(data_dir, "activity")) // COMPACT_FILE_BYTES
    compact(read_table(spark, data_dir, "activity"), path, files, ["user_id", "ts"])
    return spark.read.schema(SCHEMAS["activity"]).parquet(path)


ACTIVITY_COMPACTION_SQL = "SELECT * FROM activity"


# ---------------------------------------------------------------- delimited text

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text with a header; NULL is an empty field, "" an empty quoted one."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)


def import_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read what ``export_csv`` wrote: an unquoted empty field is NULL, a quoted one "".

    The parser hands an unquoted empty field over as its null marker; a
    marker text that does not occur in titles keeps it apart from the quoted
    empty string, which arrives as the empty value.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )


def movies_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = out_dir or run_folder(spark, "movies_csv")
    export_csv(read_table(spark, data_dir, "movies"), path)
    return import_csv(spark, path, SCHEMAS["movies"])


MOVIES_CSV_EXPORT_SQL = "SELECT movie_id, title, genres FROM movies"
