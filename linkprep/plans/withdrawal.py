"""Take recalled batches back out of the clean table of current people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.operators import standardize as std
from linkprep.operators import versions as ver
from linkprep.session import materialize
from linkprep.sources.tables import distinct_rows
from linkprep.sources.versioned import publish, read_current


def withdraw_batches(spark: SparkSession, clean_path: str, people: DataFrame, name_groups: DataFrame, batches: DataFrame) -> DataFrame:
    """Restore what each person's other rows say, as if ``batches`` had never been sent.

    The clean table at ``clean_path`` has one standardized row per ``org_code`` and
    ``person_key`` with its ``row_id`` and ``batch_id``; ``people`` are all landed rows
    and ``batches`` lists each withdrawn ``batch_id``.  A person without other rows
    leaves the table.  Only people whose current row is withdrawn are looked up and
    cleaned again.

    Returns a row for each of them, with the fields of the row that takes the place of
    ``withdrawn_row_id``.  The table is replaced as a whole, and not at all if no
    current row is withdrawn, so a stopped job can simply be run again.
    """
    clean = read_current(spark, clean_path)
    gone = batches.select("batch_id").distinct()
    current = clean.join(gone, "batch_id", "left_semi").select(*ver.PERSON, F.col("row_id").alias("withdrawn_row_id"))
    withdrawn = materialize(current, "withdrawn-people")
    passed = [name for name in clean.columns if name not in (*std.OUTPUT_COLUMNS, *ver.PERSON)]
    needed = {*passed, "org_code", "batch_id", "person_ref", *ver.VERSION_ORDER, *std.REQUIRED_INPUTS}
    left = people.select(*sorted(needed)).join(gone, "batch_id", "left_anti")
    theirs = ver.with_person_key(left).join(withdrawn, ver.PERSON, "left_semi")
    latest = ver.latest_versions(distinct_rows(theirs), [*passed, *std.REQUIRED_INPUTS]).drop("versions")
    restored = materialize(std.standardize(latest, std.prepared_lookup(name_groups)), "restored-people")
    if not withdrawn.isEmpty():
        kept = clean.join(withdrawn, ver.PERSON, "left_anti")
        publish(kept.select(clean.columns).unionByName(restored.select(clean.columns)), clean_path)
    return withdrawn.join(restored, ver.PERSON, "left").select(*ver.PERSON, "withdrawn_row_id", "row_id", *std.OUTPUT_COLUMNS)
