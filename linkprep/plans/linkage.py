"""Linkage queries over standardized rows: exact groups, blocks, pairs, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.operators import linkage
from linkprep.plans import cleaning
from linkprep.operators import standardize as std
from linkprep.plans.intake import person_key
from linkprep.session import materialize
from linkprep.sources.tables import NAME_GROUPS, PERSON_ROWS, distinct_rows, read_table

# Standardized fields whose agreement weights are learned.
WEIGHTED_FIELDS = ["given", "family", "month", "year", "complete", "given_nickname", "given_first_word"]

# What the two match rules look at.
MATCHED_FIELDS = ["complete", "year", "given_nickname", "family", "month"]


def standardized_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One standardized row per row_id, with ``person_key`` (NULL when blank)."""
    rows = read_table(spark, tables_dir, PERSON_ROWS).select(
        "row_id", "org_code", "person_ref", *std.REQUIRED_INPUTS
    )
    lookup = std.prepared_lookup(read_table(spark, tables_dir, NAME_GROUPS))
    clean = std.standardize(distinct_rows(rows), lookup)
    return clean.withColumn("person_key", person_key("person_ref"))


def exact_match_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic linkage: keys agreeing exactly across organisations."""
    return linkage.exact_match_groups(standardized_distinct(spark, tables_dir))


def blocking_block_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block's size and pair counts, to expose skew before pairing."""
    return linkage.block_sizes(standardized_distinct(spark, tables_dir))


def cross_org_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs across organisations within a block."""
    return linkage.cross_org_pairs(standardized_distinct(spark, tables_dir))


def within_org_duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids of one organisation that share name and birth date."""
    return linkage.within_org_duplicates(standardized_distinct(spark, tables_dir)).select(
        "org_code", "complete", "month", "year", "persons", "person_keys"
    )


def person_match_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitive clusters of rows linked by either exact match rule."""
    # Standardize once: nodes and memberships both come from this narrow table.
    clean = standardized_distinct(spark, tables_dir).where((F.col("complete") != "") & (F.col("year") != ""))
    return match_clusters(materialize(clean.select("row_id", *MATCHED_FIELDS), "match-fields"))


def match_clusters(rows: DataFrame) -> DataFrame:
    """The clusters of standardized ``rows``, a written table with one row per row_id."""
    clean = rows.where((F.col("complete") != "") & (F.col("year") != ""))
    labels = linkage.connected_components(clean.select("row_id"), linkage.match_keys(clean))
    return linkage.cluster_sizes(labels)


def field_match_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """m and u probabilities and weights per standardized field."""
    return linkage.agreement_probabilities(standardized_distinct(spark, tables_dir), WEIGHTED_FIELDS)


def person_match_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clusters of each size the two match rules produce.

    Large clusters usually mean a match rule is too loose for some common
    name; the distribution is the first thing to check before linking.
    """
    clusters = person_match_clusters(spark, tables_dir)
    per_cluster = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return per_cluster.groupBy("cluster_size").agg(
        F.count(F.lit(1)).alias("clusters"),
        (F.count(F.lit(1)) * F.col("cluster_size")).alias("rows"),
    )


_STANDARDIZED_DISTINCT_SQL = (
    "SELECT *, CASE WHEN trim(person_ref) <> '' THEN trim(person_ref) END AS person_key FROM ("
    + cleaning.standardized_rows_sql("(SELECT DISTINCT * FROM person_rows)")
    + ")"
)

EXACT_MATCH_GROUPS_SQL = f"""
WITH s AS ({_STANDARDIZED_DISTINCT_SQL})
SELECT complete, month, year, count(*) AS rows, count(DISTINCT org_code) AS orgs,
       count(DISTINCT CASE WHEN person_key IS NOT NULL THEN (org_code, person_key) END) AS persons
FROM s WHERE complete <> '' AND year <> ''
GROUP BY 1, 2, 3 HAVING count(DISTINCT org_code) >= 2
"""

BLOCK_SIZES_SQL = f"""
WITH s AS ({_STANDARDIZED_DISTINCT_SQL}),
o AS (SELECT given_nickname, family, year, org_code, count(*) AS n FROM s
      WHERE given_nickname <> '' AND family <> '' AND year <> '' GROUP BY 1, 2, 3, 4)
SELECT given_nickname, family, year, sum(n)::BIGINT AS rows, count(*) AS orgs,
       (sum(n) * (sum(n) - 1) / 2)::BIGINT AS pairs,
       ((sum(n) * sum(n) - sum(n * n)) / 2)::BIGINT AS cross_org_pairs
FROM o GROUP BY 1, 2, 3
"""

WITHIN_ORG_DUPLICATES_SQL = f"""
WITH s AS ({_STANDARDIZED_DISTINCT_SQL}),
k AS (SELECT DISTINCT org_code, complete, month, year, person_key FROM s
      WHERE complete <> '' AND month <> '' AND year <> '' AND person_key IS NOT NULL)
SELECT org_code, complete, month, year, count(*) AS persons, list_sort(list(person_key)) AS person_keys
FROM k GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""
