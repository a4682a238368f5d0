"""CSV submission jobs: header checks, parsing, quarantine and standardization.

Files are parsed from their bytes by ``linkprep.sources.csv_text``; a file
whose header lacks a required input yields no rows and is listed as
rejected.  Accepted records are standardized exactly like landed rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.operators import column_names
from linkprep.operators import standardize as std
from linkprep.session import materialize, scratch_path
from linkprep.sources import csv_io, csv_text
from linkprep.sources.nicknames import LookupPlan
from linkprep.sources.tables import CSV_FILES, NAME_GROUPS, read_table

# Column order of the standardized submission records.
SUBMISSION_COLUMNS = [
    "batch_id",
    "path",
    "record_no",
    "extra",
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

_DERIVED = SUBMISSION_COLUMNS[4:]

# Prefix for a passthrough column whose name clashes with a derived column
# when a clean file is written.
CLASH_PREFIX = "source_"


def parse_submissions(files: DataFrame) -> DataFrame:
    """Records of every file by its own header (accepted or not)."""
    return csv_text.named_values(csv_text.data_records(csv_text.file_records(files)))


def _accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size(csv_text.missing_inputs(F.col("header"))) == 0)


def standardize_records(records: DataFrame, lookup: LookupPlan | DataFrame) -> DataFrame:
    """The 12 derived columns for parsed records, beside batch, path, number and extra."""
    clean = std.standardize(records, lookup)
    return clean.select(*SUBMISSION_COLUMNS)


def file_row_counts(files: DataFrame) -> DataFrame:
    """Per file: BOM, CRLF header, records, acceptance and rows written."""
    return _row_counts(csv_text.file_records(files))


def _row_counts(parsed: DataFrame) -> DataFrame:
    records = F.size("records").cast("bigint")
    accepted = F.size(csv_text.missing_inputs(F.col("header"))) == 0
    return parsed.select(
        "batch_id",
        "path",
        "has_bom",
        F.col("header_line").endswith(F.lit("\r\n")).alias("crlf"),
        records.alias("records"),
        accepted.alias("accepted"),
        F.when(accepted, records).otherwise(F.lit(0)).cast("bigint").alias("rows_out"),
    )


def _file_column_names(extra_names: Column) -> tuple[Column, Column]:
    """A clean file's column names: renamed extras plus derived, sorted."""
    outputs = F.array(*[F.lit(c) for c in _DERIVED])
    # One prefix more than any name of the file has, so that a new name is never taken.
    had = F.transform(extra_names, lambda k: F.length(F.regexp_extract(k, f"^((?:{CLASH_PREFIX})*)", 1)))
    times = F.coalesce(F.array_max(had), F.lit(0)) / len(CLASH_PREFIX) + 1
    prefix = F.repeat(F.lit(CLASH_PREFIX), times.cast("int"))
    renamed = F.transform(
        extra_names,
        lambda k: F.when(F.array_contains(outputs, F.lower(k)), F.concat(prefix, k)).otherwise(k),
    )
    return renamed, F.array_sort(F.array_distinct(F.concat(renamed, outputs)))


def clean_file_lines(accepted_files: DataFrame, clean: DataFrame) -> DataFrame:
    """Render each accepted file's clean CSV as ``batch_id, line_no, line``.

    Every file keeps its own passthrough columns: the header is its other
    names plus the 12 derived names, in code point order (a name that clashes
    with a derived one gets ``CLASH_PREFIX``).  Line 0 is the header, so a
    header-only file still gets its headed, empty clean file.
    """
    required = F.array(*[F.lit(c) for c in std.REQUIRED_INPUTS])
    _, header_names = _file_column_names(
        F.filter("header", lambda h: ~F.array_contains(required, h))
    )
    header = accepted_files.select(
        "batch_id",
        F.lit(0).cast("bigint").alias("line_no"),
        F.array_join(F.transform(header_names, csv_io.csv_field), ",").alias("line"),
    )
    renamed, names = _file_column_names(F.map_keys("extra"))
    values = F.map_concat(
        F.map_from_arrays(renamed, F.map_values("extra")),
        F.create_map(*[x for c in _DERIVED for x in (F.lit(c), F.col(c))]),
    )
    data = clean.select(
        "batch_id",
        F.col("record_no").alias("line_no"),
        F.array_join(F.transform(names, lambda n: csv_io.csv_field(F.element_at(values, n))), ",").alias(
            "line"
        ),
    )
    return header.unionByName(data)


@dataclass(frozen=True)
class SubmissionReport:
    """Outcome of one run over a set of CSV submissions."""

    accepted_files: int
    rejected_files: int
    output_path: str
    rejected_path: str
    quarantine_path: str
    counts_path: str
    records_path: str


def standardize_csv_submissions_job(
    spark: SparkSession,
    files: DataFrame,
    lookup: LookupPlan | DataFrame,
    output_path: str,
) -> SubmissionReport:
    """Validate, parse, standardize and write one clean CSV per accepted file.

    Writes ``<output_path>/clean/batch_id=<id>/`` (one headed CSV file per
    submission, CRLF line ends), ``<output_path>/quarantine`` (malformed
    records), ``<output_path>/rejected`` (files failing the header check with
    their missing columns), ``<output_path>/counts`` (records in and rows
    out per file) and ``<output_path>/records`` (the standardized records of all
    files in one table).  Earlier output under these folders is replaced.
    Each file is split into records once.
    """
    parsed = materialize(csv_text.file_records(files), "csv-records")
    checked = csv_text.header_check(parsed)
    rejected = checked.where(~F.col("ok")).select("batch_id", "path", "missing")
    rejected.write.mode("overwrite").parquet(os.path.join(output_path, "rejected"))
    csv_text.malformed_records(csv_text.data_records(parsed)).write.mode("overwrite").parquet(
        os.path.join(output_path, "quarantine")
    )
    _row_counts(parsed).write.mode("overwrite").parquet(os.path.join(output_path, "counts"))
    accepted = _accepted(parsed)
    records_path = os.path.join(output_path, "records")
    records = csv_text.named_values(csv_text.data_records(accepted))
    standardize_records(records, lookup).write.mode("overwrite").parquet(records_path)
    lines = clean_file_lines(accepted, spark.read.parquet(records_path))
    # Hash on an expression of batch_id so the shuffle is planned even when
    # both union inputs already happen to be partitioned by batch_id: every
    # line of one file must reach the same task to form one file.
    (
        lines.repartition(F.xxhash64("batch_id"))
        .sortWithinPartitions("batch_id", "line_no")
        .select("batch_id", "line")
        .write.mode("overwrite")
        .partitionBy("batch_id")
        .option("lineSep", "\r\n")
        .text(os.path.join(output_path, "clean"))
    )
    counts = spark.read.parquet(os.path.join(output_path, "counts")).agg(
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    ).first()
    return SubmissionReport(
        accepted_files=int(counts["accepted"]),
        rejected_files=int(counts["rejected"]),
        output_path=os.path.join(output_path, "clean"),
        rejected_path=os.path.join(output_path, "rejected"),
        quarantine_path=os.path.join(output_path, "quarantine"),
        counts_path=os.path.join(output_path, "counts"),
        records_path=records_path,
    )


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_FILES)


def people_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of every submitted file, by its own header."""
    return parse_submissions(_files(spark, tables_dir))


def input_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header checked for the four required inputs."""
    return csv_text.header_check(csv_text.file_records(_files(spark, tables_dir)))


def malformed_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records whose field count differs from their file's header to a quarantine folder and read it."""
    parsed = csv_text.file_records(_files(spark, tables_dir))
    return materialize(csv_text.malformed_records(csv_text.data_records(parsed)), "quarantine")


def csv_file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received and rows written per submitted file."""
    return file_row_counts(_files(spark, tables_dir))


def standardized_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job over every submitted file and read the standardized records."""
    lookup = std.prepared_lookup(read_table(spark, tables_dir, NAME_GROUPS))
    report = standardize_csv_submissions_job(spark, _files(spark, tables_dir), lookup, scratch_path(spark, "submissions"))
    return spark.read.parquet(report.records_path)


def rejected_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted files refused by the header check, with the inputs they lack."""
    checked = csv_text.header_check(csv_text.file_records(_files(spark, tables_dir)))
    return checked.where(~F.col("ok")).select("batch_id", "path", "missing")


def suggested_column_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each input that a refused file lacks, the column that seems to be it under another name."""
    return column_names.suggested_names(csv_text.file_records(_files(spark, tables_dir)))
