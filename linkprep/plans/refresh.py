"""Bring an existing clean table up to date after the nickname lookup was replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.operators import standardize as std
from linkprep.session import materialize
from linkprep.sources.versioned import publish, read_current


def refresh_nickname_groups(spark: SparkSession, clean_path: str, name_groups: DataFrame) -> DataFrame:
    """Assign the groups of ``name_groups`` in the clean table at ``clean_path``.

    Names are not cleaned again, as only ``given_nickname`` can change.  Returns a row
    for each ``row_id`` whose group changed, the rows to send again.  The table is
    replaced as a whole (see ``linkprep.sources.versioned``), and not at all if
    nothing changed.
    """
    clean = read_current(spark, clean_path)
    before = clean.withColumnRenamed("given_nickname", "old_nickname")
    after = std.assign_nicknames(before, std.prepared_lookup(name_groups))
    changed = after.filter("given_nickname != old_nickname")
    columns = ["row_id", "org_code", "given_first_word", "old_nickname", F.col("given_nickname").alias("new_nickname")]
    changes = materialize(changed.select(*columns).distinct(), "nickname-changes")
    if not changes.isEmpty():
        publish(after.select(clean.columns), clean_path)
    return changes
