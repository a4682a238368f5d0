"""The nickname lookup: loading, reducing to one group per name, broadcasting.

A lookup arrives as ``(entry_no, raw_name, name_group)`` rows, where
``entry_no`` gives entry order.  Reduced, it holds one ``name_group`` per
exact ``raw_name`` text: the entry with the greatest ``entry_no`` wins.
Values are never cleaned here; NULL counts as ''.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.session import materialize

# Above this many bytes of key and group text the lookup is joined with a
# shuffle instead of being broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def lookup_entries(name_groups: DataFrame) -> DataFrame:
    """Entries with NULL names read as '': ``entry_no, raw_name, name_group``."""
    return name_groups.select(
        F.col("entry_no"),
        F.coalesce(F.col("raw_name"), F.lit("")).alias("raw_name"),
        F.coalesce(F.col("name_group"), F.lit("")).alias("name_group"),
    )


def read_nicknames(name_groups: DataFrame) -> DataFrame:
    """One ``(raw_name, name_group)`` per distinct raw_name; last entry wins."""
    return (
        lookup_entries(name_groups)
        .groupBy("raw_name")
        .agg(F.max_by("name_group", "entry_no").alias("name_group"))
    )


def read_nicknames_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a headed ``raw_name,name_group`` CSV file as lookup entries.

    Line order gives entry order.  Each file is read whole by one task
    (``multiLine``), so ``monotonically_increasing_id`` follows the lines.
    Extra columns are ignored; a BOM is dropped by the reader.
    """
    raw = spark.read.csv(
        path,
        header=True,
        multiLine=True,
        escape='"',
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        encoding="UTF-8",
    )
    return raw.select(
        F.monotonically_increasing_id().alias("entry_no"),
        F.col("raw_name"),
        F.col("name_group"),
    )


@dataclass(frozen=True)
class LookupPlan:
    """A reduced lookup and whether it was proven small enough to broadcast."""

    table: DataFrame
    broadcast: bool
    rows: int
    text_bytes: int


def plan_lookup(name_groups: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> LookupPlan:
    """Reduce the lookup and measure it, so a broadcast is only used when safe.

    The size check is one small aggregate over the lookup itself, never over
    the person table.
    """
    reduced = read_nicknames(name_groups)
    stats = reduced.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(
            F.sum(F.octet_length("raw_name") + F.octet_length("name_group")), F.lit(0)
        ).alias("bytes"),
    ).first()
    rows, text_bytes = int(stats["rows"]), int(stats["bytes"])
    # Allow for per-row overhead of the hashed relation.
    fits = text_bytes + 64 * rows <= max_broadcast_bytes
    return LookupPlan(table=reduced, broadcast=fits, rows=rows, text_bytes=text_bytes)


def hold_lookup(lookup: LookupPlan | DataFrame) -> LookupPlan | DataFrame:
    """The lookup as it is now, reduced and written once, for jobs that use it again and again."""
    if isinstance(lookup, LookupPlan):
        return replace(lookup, table=materialize(lookup.table, "lookup"))
    return materialize(lookup, "lookup")
