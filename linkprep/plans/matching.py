"""Jobs that link people across organisations and look for names that keep them apart."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions.scripts import letters_by_script
from linkprep.functions.text import clean_name
from linkprep.operators import masters, matching, probability
from linkprep.operators import standardize as std
from linkprep.operators import versions as ver
from linkprep.plans.intake import person_key
from linkprep.plans.linkage import MATCHED_FIELDS, match_clusters, standardized_distinct
from linkprep.session import materialize, scratch_path
from linkprep.sources.tables import NAME_GROUPS, PERSON_ROWS, distinct_rows, read_table

#: The last delivery to the hashing party, if the caller names no other.
LAST_DELIVERY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def standardized_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One standardized row per row_id with its times and ``person_key``, null if blank."""
    rows = read_table(spark, tables_dir, PERSON_ROWS).select("row_id", "org_code", "person_ref", "extracted_at", "loaded_at", *std.REQUIRED_INPUTS)
    lookup = std.prepared_lookup(read_table(spark, tables_dir, NAME_GROUPS))
    return std.standardize(distinct_rows(rows), lookup).withColumn("person_key", person_key("person_ref"))


def misspelled_family_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family names that look like slips of a more common one."""
    rows = distinct_rows(read_table(spark, tables_dir, PERSON_ROWS).select("row_id", "name_last"))
    names = rows.groupBy(clean_name("name_last", keep_spaces=False).alias("family")).agg(F.count("*").alias("rows"))
    return matching.misspelled_names(materialize(names, "family-names"))


def link_people_in_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every other organisation's people linked to the largest organisation's register."""
    fields = sorted({name for fields in matching.PASSES for name in fields})
    rows = standardized_versions(spark, tables_dir).filter("person_key IS NOT NULL")
    return matching.links_in_passes(materialize(ver.latest_versions(rows, fields), "current-people"))


def suggest_nickname_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First names that may be forms of one name, since people who bear them agree otherwise."""
    rows = standardized_distinct(spark, tables_dir).select("given_first_word", "given_nickname", *matching.CONTEXT)
    return matching.first_name_pairs(materialize(rows, "first-names"))


def export_people_changes_job(spark: SparkSession, tables_dir: str, since: datetime, output_path: str) -> None:
    """Write the people who are new or changed since the delivery at ``since``."""
    rows = standardized_versions(spark, tables_dir).filter("person_key IS NOT NULL")
    matching.changed_people(rows, F.lit(since), ver.VERSION_ORDER, list(std.OUTPUT_COLUMNS)).write.mode("overwrite").parquet(output_path)


def people_changes(spark: SparkSession, tables_dir: str, since: datetime = LAST_DELIVERY) -> DataFrame:
    """Run the export and read what it wrote."""
    target = scratch_path(spark, "people-changes")
    export_people_changes_job(spark, tables_dir, since, target)
    return spark.read.parquet(target)


def build_master_people_job(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write ``masters``, a record for each master person, and ``crosswalk``, each person's master."""
    columns = dict.fromkeys([*ver.PERSON, *ver.VERSION_ORDER, *masters.FIELDS, *MATCHED_FIELDS])
    rows = materialize(standardized_versions(spark, tables_dir).select(*columns), "standardized-people")
    named = rows.join(materialize(masters.master_of_rows(rows, match_clusters(rows)), "masters-of-rows"), "row_id")
    masters.master_records(named).write.mode("overwrite").parquet(os.path.join(output_path, "masters"))
    named.select(*ver.PERSON, "master_id").distinct().write.mode("overwrite").parquet(os.path.join(output_path, "crosswalk"))


def master_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all master records and read them."""
    target = scratch_path(spark, "master-people")
    build_master_people_job(spark, tables_dir, target)
    return spark.read.parquet(os.path.join(target, "masters"))


def names_lost_by_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each writing system the people who use it, and those with a name that cleaning wipes out."""
    rows = distinct_rows(read_table(spark, tables_dir, PERSON_ROWS).select("row_id", "name_first_middle", "name_last"))
    words = rows.select("row_id", F.explode(F.split(F.concat_ws(" ", "name_first_middle", "name_last"), " ")).alias("word"))
    letters = F.explode(F.regexp_extract_all("word", F.lit(r"\p{L}"), F.lit(0)))
    distinct = words.filter(F.col("word").rlike(r"\p{L}")).groupBy("word").agg(F.count("*"))  # each word is looked at once
    scripts = spark.createDataFrame(letters_by_script(), "letter string, script string")  # as many as Unicode has
    found = distinct.select("word", (clean_name("word", keep_spaces=False) == "").alias("wiped"), letters.alias("letter")).join(F.broadcast(scripts), "letter")
    per_word = found.groupBy("word", "script").agg((F.max("wiped") & (F.count("*") > 1)).alias("lost"))
    per_row = words.join(per_word, "word").groupBy("row_id", "script").agg(F.max("lost").alias("lost"))
    return per_row.groupBy("script").agg(F.count("*").alias("rows"), F.count_if("lost").alias("lost"))


def link_people_by_probability(spark: SparkSession, tables_dir: str, least: float = 0.9) -> DataFrame:
    """Pairs of people of different organisations who are probably the same person.

    People of an organisation with equal fields are listed as one, by their smallest
    ``person_key`` and their number.
    """
    rows = standardized_versions(spark, tables_dir).filter("person_key IS NOT NULL")
    people = materialize(ver.latest_versions(rows, list(probability.FIELDS)).select(*ver.PERSON, *probability.FIELDS), "current-people")
    return probability.probable_links(people, materialize(probability.compared_pairs(people), "compared-pairs"), least)
