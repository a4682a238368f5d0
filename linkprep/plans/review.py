"""Jobs that show how well match rules work and which organisations' data can be linked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.operators import linkage, review
from linkprep.operators import standardize as std
from linkprep.operators import versions as ver
from linkprep.plans.linkage import person_match_clusters, standardized_distinct
from linkprep.plans.matching import standardized_versions
from linkprep.session import materialize
from linkprep.sources.tables import PERSON_ROWS, read_table


def match_key_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible match key with the repeats it finds and the people it confuses."""
    rows = standardized_versions(spark, tables_dir).filter("person_key IS NOT NULL")
    # Numbering reads its rows twice.
    clean = materialize(rows.select(*ver.PERSON, *ver.VERSION_ORDER, *review.KEY_FIELDS), "standardized-people")
    numbered = ver.numbered_versions(clean)
    return review.key_ratings(materialize(numbered, "versions"))


def review_pairs(spark: SparkSession, tables_dir: str, number: int = 50, seed: int = 0) -> DataFrame:
    """Candidate pairs for people to judge, ``number`` of each pattern of agreement, with the fields as sent."""
    fields = ["row_id", "org_code", *{*linkage.BLOCK, *review.PATTERN.values()}]
    clean = materialize(standardized_distinct(spark, tables_dir).select(*fields), "match-fields")
    drawn = materialize(review.drawn_pairs(linkage.cross_org_pairs(clean, review.PATTERN), number, seed), "review-pairs")
    sent = read_table(spark, tables_dir, PERSON_ROWS).select("row_id", *std.REQUIRED_INPUTS)
    found = drawn
    for side in ("a", "b"):
        # At most ``number`` pairs of each of 16 patterns; copies of a row go once they are joined.
        found = sent.toDF(*[f"{name}_{side}" for name in sent.columns]).join(F.broadcast(found), f"row_id_{side}").distinct()
    columns = [f"{name}_{side}" for side in ("a", "b") for name in ("name_first_middle", "name_last", "mob", "yob")]
    return found.select(*drawn.columns, *columns)


def organisation_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people each two organisations have in common."""
    rows = read_table(spark, tables_dir, PERSON_ROWS).select("row_id", "org_code")
    clusters = person_match_clusters(spark, tables_dir).select("row_id", "cluster_id")
    return review.organisation_overlaps(clusters.join(rows, "row_id"))
