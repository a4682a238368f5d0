"""Continuous standardization and intake monitoring of landing person rows.

Every query here reads landed Parquet files as a file stream (files are
taken in modification order, each once) and keeps its progress in a
checkpoint folder, so a stopped query restarts where it left off without
losing or repeating output:

* ``standardize_stream`` is stateless: a stream-static join with the lookup
  (broadcast when proven small) and the same projections as the batch job,
  appended to a Parquet file sink whose commit log makes output exactly-once.
* ``dedupe_stream`` drops replayed rows with streaming ``dropDuplicates`` on
  ``row_id``.  Replays may arrive arbitrarily late, so the seen-id state is
  not bounded by a watermark; it is spread over the shuffle partitions and
  is best kept in the RocksDB state store for large intakes.
* ``intake_counts_stream`` runs two aggregations (all rows, and distinct
  row ids after de-duplication), each rewritten in full per micro-batch,
  which makes their foreachBatch writes idempotent on replay.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkprep.operators import standardize as std
from linkprep.sources.nicknames import LookupPlan, hold_lookup


def utc_day(ts: str = "extracted_at"):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def landing_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed Parquet files under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def standardize_stream(
    rows: DataFrame,
    lookup: LookupPlan | DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Standardize landing rows continuously and append them to ``output_path``."""
    clean = std.standardize(rows, hold_lookup(lookup))
    writer = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, interval).start()


def dedupe_stream(
    rows: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append each landed row once, however late its replays arrive."""
    unique = rows.dropDuplicates(["row_id"])
    writer = (
        unique.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, interval).start()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Complete mode hands over the whole result, so rewriting it makes a
        # replayed micro-batch harmless.
        batch.write.mode("overwrite").parquet(path)

    return write


@dataclass(frozen=True)
class IntakeCountQueries:
    """The two running aggregations behind the intake counts."""

    all_rows: StreamingQuery
    distinct_rows: StreamingQuery
    all_rows_path: str
    distinct_rows_path: str

    def await_termination(self) -> None:
        self.all_rows.awaitTermination()
        self.distinct_rows.awaitTermination()


def intake_counts_stream(
    rows: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> IntakeCountQueries:
    """Running row and distinct-row counts per organisation and extraction day.

    Late rows count toward their extraction day; nothing is dropped for
    lateness, so the (organisation, day) state is kept for the whole run.
    """
    keyed = rows.select("org_code", utc_day().alias("day"), "row_id")
    all_rows = keyed.groupBy("org_code", "day").agg(F.count(F.lit(1)).alias("rows"))
    distinct = (
        keyed.dropDuplicates(["row_id"])
        .groupBy("org_code", "day")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    all_path = os.path.join(output_dir, "rows")
    distinct_path = os.path.join(output_dir, "distinct_rows")
    q1 = _trigger(
        all_rows.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(all_path))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "rows")),
        available_now,
        interval,
    ).start()
    q2 = _trigger(
        distinct.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(distinct_path))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "distinct_rows")),
        available_now,
        interval,
    ).start()
    return IntakeCountQueries(q1, q2, all_path, distinct_path)


def read_intake_counts(spark: SparkSession, queries: IntakeCountQueries) -> DataFrame:
    """Join the two running aggregates into ``org_code, day, rows, distinct_rows``."""
    all_rows = spark.read.parquet(queries.all_rows_path)
    distinct = spark.read.parquet(queries.distinct_rows_path)
    return all_rows.join(distinct, ["org_code", "day"], "left").select(
        "org_code",
        "day",
        "rows",
        F.coalesce(F.col("distinct_rows"), F.lit(0)).alias("distinct_rows"),
    )
