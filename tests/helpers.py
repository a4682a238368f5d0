"""Small made-up inputs shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

PEOPLE_SCHEMA = (
    "row_id bigint, batch_id bigint, org_code string, person_ref string, name_first_middle string, "
    "name_last string, mob string, yob string, note string, extracted_at timestamp, loaded_at timestamp"
)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def people(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Person rows from (row_id, org, ref, given, family, mob, yob[, extracted day, loaded day, batch])."""
    full = []
    for r in rows:
        row_id, org, ref, given, family, mob, yob = r[:7]
        ext = r[7] if len(r) > 7 else 0
        load = r[8] if len(r) > 8 else ext
        batch = r[9] if len(r) > 9 else 1
        full.append((row_id, batch, org, ref, given, family, mob, yob, None, ts(ext, 1), ts(load, 2)))
    return spark.createDataFrame(full, PEOPLE_SCHEMA)


def lookup(spark: SparkSession, pairs: list[tuple[str | None, str | None]]) -> DataFrame:
    """Lookup entries numbered in list order."""
    return spark.createDataFrame(
        [(i + 1, k, g) for i, (k, g) in enumerate(pairs)],
        "entry_no bigint, raw_name string, name_group string",
    )


# A made-up, well-formed lookup.
GOOD_LOOKUP = [
    ("kit", "christopher"),
    ("chris", "christopher"),
    ("bob", "robert"),
    ("bobby", "robert"),
    ("liz", "elizabeth"),
    ("beth", "elizabeth"),
]

# The same with planted defects: a chain, a self mapping, a repeated key
# (conflicting and not), a capitalized name, a blank key and a padded group.
BAD_LOOKUP = GOOD_LOOKUP + [
    ("robbie", "bob"),
    ("ann", "ann"),
    ("liz", "lisa"),
    ("beth", "elizabeth"),
    ("Sue", "susan"),
    ("", "nobody"),
    ("jim", " james"),
]
