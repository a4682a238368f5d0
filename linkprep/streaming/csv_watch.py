"""Standardize CSV submissions continuously as files arrive in a folder.

The incoming folder is read with the ``binaryFile`` stream source: each new
file is taken once, in modification order, and the checkpoint records which
files were processed, so a restart neither skips nor repeats a file.  A file
is parsed and checked as a whole inside one micro-batch; every micro-batch
writes its accepted records and its rejected files into folders named by
the batch id, overwriting them, so a replayed micro-batch is idempotent.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linkprep.plans import submissions
from linkprep.sources import csv_text
from linkprep.sources.nicknames import LookupPlan, hold_lookup

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)

# Submission files are named after their batch id, e.g. ``.../50500000.csv``.
BATCH_ID_FROM_NAME = r"([0-9]+)\.csv$"


def _without_scheme(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(c, "^[A-Za-z][A-Za-z0-9+.-]*:", "")


def relative_path(path: Column, root: str) -> Column:
    """``path`` relative to the folder ``root`` (scheme ignored)."""
    prefix = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    prefix = prefix.rstrip("/") + "/"
    bare = _without_scheme(path)
    return F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(bare)


@dataclass(frozen=True)
class CsvWatch:
    """A running folder watch and where it writes."""

    query: StreamingQuery
    records_path: str
    rejected_path: str


def watch_csv_files(
    spark: SparkSession,
    incoming_dir: str,
    paths_relative_to: str,
    lookup: LookupPlan | DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int = 1000,
) -> CsvWatch:
    """Start standardizing every ``*.csv`` file that lands under ``incoming_dir``.

    ``paths_relative_to`` is the folder against which file paths are
    reported.  Output: ``<output_dir>/records`` (standardized records of
    accepted files) and ``<output_dir>/rejected`` (files failing the header
    check, with their missing columns).  The lookup is read once, at the start.
    """
    lookup = hold_lookup(lookup)
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(incoming_dir)
    )
    named = files.select(
        F.regexp_extract("path", BATCH_ID_FROM_NAME, 1).try_cast("bigint").alias("batch_id"),
        relative_path(F.col("path"), paths_relative_to).alias("path"),
        F.col("content"),
    )
    records_path = os.path.join(output_dir, "records")
    rejected_path = os.path.join(output_dir, "rejected")

    def process(batch: DataFrame, epoch_id: int) -> None:
        parsed = csv_text.file_records(batch)
        named_ok = F.col("ok") & F.col("batch_id").isNotNull()
        checked = csv_text.header_check(parsed).withColumn("ok", named_ok)
        checked.where(~F.col("ok")).select("batch_id", "path", "missing").write.mode(
            "overwrite"
        ).parquet(os.path.join(rejected_path, f"epoch={epoch_id}"))
        accepted = parsed.join(checked.where(F.col("ok")).select("path"), "path", "left_semi")
        records = csv_text.named_values(csv_text.data_records(accepted))
        submissions.standardize_records(records, lookup).write.mode("overwrite").parquet(
            os.path.join(records_path, f"epoch={epoch_id}")
        )

    writer = named.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return CsvWatch(writer.start(), records_path, rejected_path)


def read_watched_records(spark: SparkSession, watch: CsvWatch) -> DataFrame:
    """All standardized records written so far, without the batch folders."""
    return spark.read.parquet(watch.records_path).select(*submissions.SUBMISSION_COLUMNS)
