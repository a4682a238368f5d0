"""Streaming queries over the landed person table, run to completion.

Each function streams the landed ``person_rows`` files through its
streaming job with an ``availableNow`` trigger, using fresh output and
checkpoint folders under the session's shared folder, and returns what the
job wrote.  The same jobs run continuously with ``available_now=False``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkprep.operators import standardize as std
from linkprep.session import scratch_path
from linkprep.sources.tables import NAME_GROUPS, PERSON_ROWS, read_table, table_path
from linkprep.streaming import people_stream


def landing_source(tables_dir: str, name: str = PERSON_ROWS) -> str:
    """A stream source path for a table: its folder, or a glob naming its one file."""
    path = table_path(tables_dir, name)
    if os.path.isdir(path):
        return path
    # A file stream source needs a folder or a glob; "[x]" matches the one file.
    return f"{path[:-1]}[{path[-1]}]"


def _rows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = read_table(spark, tables_dir, PERSON_ROWS).schema
    return people_stream.landing_stream(spark, landing_source(tables_dir), schema)


def standardize_people_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standardized table produced by the streaming job."""
    lookup = std.prepared_lookup(read_table(spark, tables_dir, NAME_GROUPS))
    work = scratch_path(spark, "standardize-stream")
    out = os.path.join(work, "out")
    query = people_stream.standardize_stream(
        _rows_stream(spark, tables_dir), lookup, out, os.path.join(work, "checkpoint")
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_dedupe_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with replays dropped on the fly."""
    work = scratch_path(spark, "dedupe-stream")
    out = os.path.join(work, "out")
    query = people_stream.dedupe_stream(
        _rows_stream(spark, tables_dir), out, os.path.join(work, "checkpoint")
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_intake_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running intake counts per organisation and extraction day."""
    work = scratch_path(spark, "intake-stream")
    queries = people_stream.intake_counts_stream(
        _rows_stream(spark, tables_dir), os.path.join(work, "out"), os.path.join(work, "checkpoint")
    )
    queries.await_termination()
    return people_stream.read_intake_counts(spark, queries)
