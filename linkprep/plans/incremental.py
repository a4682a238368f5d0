"""Keep one current standardized row per person, merging batches as they come.

The target folder holds:

* ``people/step=N/``: the latest rows of the persons in the batches of step N,
  or of all persons if the step was a compaction;
* ``log/``: one row per merged batch with the merge step that took it, and one
  row without a batch for each compaction;
* ``set_aside/``: rows that name no person (blank ``person_ref``).

A merge step takes pending extract batches in ``received_at`` order,
standardizes their rows, keeps each person's latest version (greatest
``extracted_at``, then ``loaded_at``, then ``row_id``) and writes them to a new
folder.  The log entry, written last, publishes it.  No step changes a folder
that the log names, so one that stopped at any point is redone from the log
and nothing is lost.  Readers take the latest version over the last compaction
and the steps after it; every ``COMPACT_AFTER`` steps these are merged into one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.operators import standardize as std
from linkprep.operators import versions as ver
from linkprep.session import materialize, path_exists, scratch_path
from linkprep.sources.nicknames import LookupPlan
from linkprep.sources.tables import NAME_GROUPS, PERSON_ROWS, SUBMISSIONS, distinct_rows, read_table

# Columns of the current-person table, as published.
CURRENT_COLUMNS = [
    "org_code",
    "person_key",
    "row_id",
    "batch_id",
    "extracted_at",
    "given",
    "family",
    "month",
    "year",
    "complete",
    "given_nickname",
    "given_first_word",
    "given_middle_initial",
    "given_all_but_first",
    "given_all_but_final",
    "given_final_initial",
    "given_final_word",
]
_STORED = [*CURRENT_COLUMNS, "loaded_at"]
LOG_SCHEMA = "batch_id bigint, received_at timestamp, step int"
# Steps that are read together before they are merged into one.
COMPACT_AFTER = 10


@dataclass(frozen=True)
class MergeStep:
    """What one merge step did."""

    step: int
    batches: int
    table_path: str


def _read_log(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The merge log, or None before the first step; an unreadable log is an error."""
    path = os.path.join(target_dir, "log")
    return spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else None


def _log(rows: DataFrame, target_dir: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(os.path.join(target_dir, "log"))


def _stored_people(spark: SparkSession, target_dir: str) -> tuple[DataFrame, int, int]:
    """Latest rows of the published steps, how many were read, and the last step."""
    steps = _read_log(spark, target_dir).groupBy("step").agg(F.count("batch_id").alias("batches"))
    listed = sorted((row["step"], row["batches"]) for row in steps.collect())
    base = max((step for step, batches in listed if not batches), default=0)
    paths = [os.path.join(target_dir, "people", f"step={step}") for step, _ in listed if step >= base]
    people = ver.latest_versions(spark.read.parquet(*paths), _STORED[2:]).select(*_STORED)
    return people, len(paths), listed[-1][0]


def compact(spark: SparkSession, target_dir: str) -> None:
    """Merge the published steps into one that later readers start from."""
    people, _, last = _stored_people(spark, target_dir)
    people.write.mode("overwrite").parquet(os.path.join(target_dir, "people", f"step={last + 1}"))
    _log(spark.createDataFrame([(None, None, last + 1)], LOG_SCHEMA), target_dir)


def pending_batches(spark: SparkSession, submissions: DataFrame, target_dir: str) -> DataFrame:
    """Extract batches not yet logged as merged: ``batch_id, received_at``."""
    extracts = submissions.where(F.col("kind") == "extract").select("batch_id", "received_at")
    log = _read_log(spark, target_dir)
    if log is None:
        return extracts
    return extracts.join(log.select("batch_id"), "batch_id", "left_anti")


def merge_step(
    spark: SparkSession,
    person_rows: DataFrame,
    lookup: LookupPlan | DataFrame,
    submissions: DataFrame,
    target_dir: str,
    max_batches: int | None = None,
    batches: DataFrame | None = None,
) -> MergeStep | None:
    """Merge the oldest pending batches (or the given ``batches``) into the target.

    Returns ``None`` when nothing is pending.  ``max_batches`` bounds how many
    batches one step takes; by default all pending batches are taken at once,
    which gives the same table as merging them one by one.
    """
    if batches is None:
        chosen = pending_batches(spark, submissions, target_dir)
        if max_batches is not None:
            chosen = chosen.orderBy("received_at", "batch_id").limit(max_batches)
    else:
        chosen = batches.select("batch_id", "received_at")
    chosen = materialize(chosen, "merge-batches")
    chosen_batches = chosen.count()
    if chosen_batches == 0:
        return None
    log = _read_log(spark, target_dir)
    step = 1 if log is None else int(log.agg(F.max("step")).first()[0] or 0) + 1

    rows = distinct_rows(person_rows.join(chosen.select("batch_id"), "batch_id", "left_semi"))
    rows.where(F.trim(F.coalesce(F.col("person_ref"), F.lit(""))) == "").write.mode(
        "overwrite"
    ).parquet(os.path.join(target_dir, "set_aside", f"step={step}"))
    clean = std.standardize(ver.with_person_key(rows), lookup).select(*_STORED)
    path = os.path.join(target_dir, "people", f"step={step}")
    ver.latest_versions(clean, _STORED[2:]).select(*_STORED).write.mode("overwrite").parquet(path)
    _log(chosen.select("batch_id", "received_at", F.lit(step).alias("step")), target_dir)
    if _stored_people(spark, target_dir)[1] > COMPACT_AFTER:
        compact(spark, target_dir)
    return MergeStep(step=step, batches=int(chosen_batches), table_path=path)


def merge_all_pending(
    spark: SparkSession,
    person_rows: DataFrame,
    lookup: LookupPlan | DataFrame,
    submissions: DataFrame,
    target_dir: str,
    max_batches_per_step: int | None = None,
) -> list[MergeStep]:
    """Run merge steps until no batch is pending; resumes from the log."""
    steps = []
    while True:
        done = merge_step(
            spark, person_rows, lookup, submissions, target_dir, max_batches_per_step
        )
        if done is None:
            return steps
        steps.append(done)


def current_people(spark: SparkSession, target_dir: str) -> DataFrame:
    """The merged table: one current row per person."""
    return _stored_people(spark, target_dir)[0].select(*CURRENT_COLUMNS)


def standardize_people_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every extract batch into a fresh target, in two steps, and return it."""
    rows = read_table(spark, tables_dir, PERSON_ROWS)
    subs = read_table(spark, tables_dir, SUBMISSIONS)
    lookup = std.prepared_lookup(read_table(spark, tables_dir, NAME_GROUPS))
    target = scratch_path(spark, "current-people")
    total = subs.where(F.col("kind") == "extract").count()
    merge_all_pending(spark, rows, lookup, subs, target, max_batches_per_step=max(1, (total + 1) // 2))
    return current_people(spark, target)
