"""One master record for all persons that are the same, whichever organisation sent them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.operators.components import components_of_groups
from linkprep.operators.versions import PERSON, VERSION_ORDER

FIELDS = ("given", "family", "month", "year")


def master_of_rows(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """``row_id`` and ``master_id`` for every row that belongs to a person.

    ``rows`` has one row per ``row_id`` with its person, if any, and ``clusters``
    names a ``cluster_id``, itself a row, for rows that match.  Each row belongs to
    its person, named by the person's first row, and to its cluster; what hangs
    together is one master person, named by its smallest row that belongs to a person.
    """
    persons = rows.filter("person_key IS NOT NULL")
    heads = persons.groupBy(*PERSON).agg(F.min("row_id").alias("head"))
    own = persons.join(heads, PERSON).select(F.col("row_id").alias("node"), "head")
    members = own.unionByName(clusters.select(F.col("row_id").alias("node"), F.col("cluster_id").alias("head")))
    found = persons.select("row_id").join(components_of_groups(members).withColumnRenamed("node", "row_id"), "row_id")
    named = found.groupBy("component").agg(F.min("row_id").alias("master_id"))
    return found.join(named, "component").select("row_id", "master_id")


def master_records(rows: DataFrame) -> DataFrame:
    """Merge rows that share a ``master_id``: each field has its latest value that is not ''.

    Rows are merged by person first, so that persons need only be counted.
    """
    latest = [F.max(F.when(F.col(name) != "", F.struct(*VERSION_ORDER, name))).alias(name) for name in FIELDS]
    persons = rows.groupBy("master_id", *PERSON).agg(F.count("*").alias("rows"), *latest)
    merged = persons.groupBy("master_id").agg(
        F.count("*").alias("persons"), F.countDistinct("org_code").alias("orgs"), F.sum("rows").alias("rows"), *[F.max(name).alias(name) for name in FIELDS])
    return merged.select("master_id", "persons", "orgs", "rows", *[F.coalesce(F.col(f"{name}.{name}"), F.lit("")).alias(name) for name in FIELDS])
