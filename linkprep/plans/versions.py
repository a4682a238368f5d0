"""Person version reports: numbering, the current row, and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.operators import standardize as std
from linkprep.operators import versions as ver
from linkprep.sources.tables import NAME_GROUPS, PERSON_ROWS, distinct_rows, read_table

# Standardized fields compared between successive versions, in code point order.
COMPARED_FIELDS = ("complete", "family", "given", "given_nickname", "month", "year")


def _keyed(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    rows = read_table(spark, tables_dir, PERSON_ROWS)
    base = ["row_id", "org_code", "person_ref", "extracted_at", "loaded_at"]
    picked = rows.select(*base, *[c for c in cols if c not in base])
    return ver.with_person_key(distinct_rows(picked))


def person_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every person, numbered oldest first."""
    keyed = _keyed(spark, tables_dir).select(
        "org_code", "person_key", "row_id", "extracted_at", "loaded_at"
    )
    return ver.numbered_versions(keyed).select(
        "org_code", "person_key", "row_id", "extracted_at", "version", "is_latest"
    )


def latest_person_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of each person and how many versions it has."""
    keyed = _keyed(spark, tables_dir, "batch_id")
    latest = ver.latest_versions(keyed, ["row_id", "batch_id", "extracted_at"])
    return latest.select("org_code", "person_key", "row_id", "batch_id", "extracted_at", "versions")


def person_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized fields that changed between successive versions of a person."""
    keyed = _keyed(spark, tables_dir, *std.REQUIRED_INPUTS)
    lookup = std.prepared_lookup(read_table(spark, tables_dir, NAME_GROUPS))
    clean = std.standardize(keyed, lookup).select(
        "org_code", "person_key", "row_id", "extracted_at", "loaded_at", *COMPARED_FIELDS
    )
    numbered = ver.numbered_versions(clean)
    old = numbered.select(
        "org_code",
        "person_key",
        (F.col("version") + 1).alias("version"),
        F.col("row_id").alias("row_id_old"),
        *[F.col(c).alias(f"old_{c}") for c in COMPARED_FIELDS],
    )
    new = numbered.where(F.col("version") > 1).select(
        "org_code",
        "person_key",
        "version",
        F.col("row_id").alias("row_id_new"),
        *[F.col(c).alias(f"new_{c}") for c in COMPARED_FIELDS],
    )
    # Joining on the version number too keeps every join key unique, so a
    # person with many versions does not skew the join.
    pairs = new.join(old, ["org_code", "person_key", "version"])
    changed = F.filter(
        F.array(
            *[
                F.when(F.col(f"old_{c}") != F.col(f"new_{c}"), F.lit(c))
                for c in COMPARED_FIELDS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return pairs.select("org_code", "person_key", "row_id_old", "row_id_new", changed.alias("changed"))


# Reference SQL (DuckDB) for the version numbering and the current row.
_KEYED_ROWS_SQL = """
SELECT DISTINCT row_id, batch_id, org_code, trim(person_ref) AS person_key,
       extracted_at, loaded_at
FROM person_rows WHERE trim(person_ref) <> ''
"""

PERSON_VERSIONS_SQL = f"""
WITH d AS ({_KEYED_ROWS_SQL}),
v AS (
  SELECT *, row_number() OVER (PARTITION BY org_code, person_key
                               ORDER BY extracted_at, loaded_at, row_id) AS version,
         count(*) OVER (PARTITION BY org_code, person_key) AS n
  FROM d)
SELECT org_code, person_key, row_id, extracted_at, CAST(version AS INTEGER) AS version,
       version = n AS is_latest
FROM v
"""

LATEST_PERSON_VERSION_SQL = f"""
WITH d AS ({_KEYED_ROWS_SQL}),
v AS (
  SELECT *, row_number() OVER (PARTITION BY org_code, person_key
                               ORDER BY extracted_at DESC, loaded_at DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY org_code, person_key) AS versions
  FROM d)
SELECT org_code, person_key, row_id, batch_id, extracted_at, versions FROM v WHERE rn = 1
"""
