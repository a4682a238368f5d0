"""Intake reports: replays, per-organisation summaries and late landings.

A replayed landing repeats a whole row under the same ``row_id``.  Replays
are found and dropped with partially aggregated group-bys on ``row_id``; the
organisation summaries aggregate map-side before shuffling on the
organisation, which matters because one organisation sends a large share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.sources.tables import PERSON_ROWS, SUBMISSIONS, distinct_rows, read_table

# Rows landing more than this long after extraction count as late.
LATE_AFTER_SECONDS = 24 * 3600


def person_key(person_ref: Column | str = "person_ref") -> Column:
    """The sender's person id without outer spaces; NULL when null or blank."""
    c = F.col(person_ref) if isinstance(person_ref, str) else person_ref
    trimmed = F.trim(c)
    return F.when(trimmed != "", trimmed)


def replayed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids landed more than once, with their batch, organisation and copies."""
    rows = read_table(spark, tables_dir, PERSON_ROWS)
    counted = rows.groupBy("row_id").agg(
        F.first("batch_id").alias("batch_id"),
        F.first("org_code").alias("org_code"),
        F.count(F.lit(1)).alias("copies"),
    )
    return counted.where(F.col("copies") > 1)


def deduplicated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one copy of every landed row."""
    return distinct_rows(read_table(spark, tables_dir, PERSON_ROWS))


def org_intake_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation: batches by kind, rows, replays, persons and period."""
    subs = read_table(spark, tables_dir, SUBMISSIONS)
    per_org_batches = subs.groupBy("org_code").agg(
        F.count_if(F.col("kind") == "extract").alias("extract_batches"),
        F.count_if(F.col("kind") == "csv").alias("csv_batches"),
    )
    rows = read_table(spark, tables_dir, PERSON_ROWS)
    per_org_rows = rows.groupBy(F.col("org_code").alias("__org")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("row_id").alias("distinct_rows"),
        F.countDistinct(person_key()).alias("persons"),
        F.min("extracted_at").alias("first_extracted"),
        F.max("extracted_at").alias("last_extracted"),
    )
    joined = per_org_batches.join(per_org_rows, F.col("org_code") == F.col("__org"), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "org_code",
        F.col("extract_batches").cast("bigint").alias("extract_batches"),
        F.col("csv_batches").cast("bigint").alias("csv_batches"),
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_rows", zero).alias("distinct_rows"),
        F.coalesce("persons", zero).alias("persons"),
        "first_extracted",
        "last_extracted",
    )


def delay_seconds(loaded: str = "loaded_at", extracted: str = "extracted_at") -> Column:
    """Landing delay in seconds, to the microsecond."""
    return (F.unix_micros(F.col(loaded)) - F.unix_micros(F.col(extracted))) / F.lit(1_000_000.0)


def late_rows_report(
    spark: SparkSession, tables_dir: str, threshold_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Per organisation with late rows: how many, and the worst delay in hours."""
    rows = distinct_rows(
        read_table(spark, tables_dir, PERSON_ROWS).select(
            "row_id", "org_code", "loaded_at", "extracted_at"
        )
    ).select("org_code", delay_seconds().alias("delay"))
    per_org = rows.groupBy("org_code").agg(
        F.count_if(F.col("delay") > threshold_seconds).alias("late_rows"),
        (F.max("delay") / 3600.0).alias("max_delay_hours"),
    )
    return per_org.where(F.col("late_rows") > 0)


# Reference SQL (DuckDB, tables as views under their names) for the reports
# above, used to check them.
REPLAYED_ROWS_SQL = """
SELECT row_id, any_value(batch_id) AS batch_id, any_value(org_code) AS org_code,
       count(*) AS copies
FROM person_rows GROUP BY row_id HAVING count(*) > 1
"""

DEDUPLICATED_ROWS_SQL = "SELECT DISTINCT * FROM person_rows"

ORG_INTAKE_SUMMARY_SQL = """
WITH s AS (
  SELECT org_code,
         count(*) FILTER (WHERE kind = 'extract') AS extract_batches,
         count(*) FILTER (WHERE kind = 'csv') AS csv_batches
  FROM submissions GROUP BY org_code),
r AS (
  SELECT org_code, count(*) AS n_rows, count(DISTINCT row_id) AS distinct_rows,
         count(DISTINCT CASE WHEN trim(person_ref) <> '' THEN trim(person_ref) END) AS persons,
         min(extracted_at) AS first_extracted, max(extracted_at) AS last_extracted
  FROM person_rows GROUP BY org_code)
SELECT s.org_code, s.extract_batches, s.csv_batches, coalesce(r.n_rows, 0) AS rows,
       coalesce(r.distinct_rows, 0) AS distinct_rows, coalesce(r.persons, 0) AS persons,
       r.first_extracted, r.last_extracted
FROM s LEFT JOIN r ON s.org_code = r.org_code
"""

LATE_ROWS_SQL = """
WITH d AS (
  SELECT DISTINCT row_id, org_code,
         (epoch_us(loaded_at) - epoch_us(extracted_at)) / 1e6 AS delay
  FROM person_rows)
SELECT org_code, count(*) FILTER (WHERE delay > 86400) AS late_rows,
       max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY org_code HAVING count(*) FILTER (WHERE delay > 86400) > 0
"""


def set_aside_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation, rows naming no person (null or blank person_ref).

    Such rows are standardized but cannot take part in version tracking or
    the per-person merge; a high share points at a sender's extract setup.
    """
    rows = distinct_rows(read_table(spark, tables_dir, PERSON_ROWS).select("row_id", "org_code", "person_ref"))
    return rows.groupBy("org_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(person_key().isNull()).alias("set_aside"),
    ).select(
        "org_code", "rows", "set_aside", (F.col("set_aside") / F.col("rows")).alias("set_aside_share")
    )


SET_ASIDE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT row_id, org_code, person_ref FROM person_rows)
SELECT org_code, count(*) AS rows,
       count(*) FILTER (WHERE person_ref IS NULL OR trim(person_ref) = '') AS set_aside,
       count(*) FILTER (WHERE person_ref IS NULL OR trim(person_ref) = '') / count(*) AS set_aside_share
FROM d GROUP BY org_code
"""
