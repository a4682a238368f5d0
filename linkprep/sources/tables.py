"""Reading the landed tables.

Tables are Parquet, one folder or file per table under a common base path.
Reading is lazy: column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PERSON_ROWS = "person_rows"
NAME_GROUPS = "name_groups"
NAME_GROUPS_PRIOR = "name_groups_prior"
SUBMISSIONS = "submissions"
CSV_FILES = "csv_files"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


# Tables whose rows carry per-row cleaning work worth spreading over cores.
_ROW_WORK_TABLES = (PERSON_ROWS, CSV_FILES)


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a scan that yields fewer partitions than the cluster has cores.

    Large inputs split into many file splits and are left alone; a small or
    unsplittable file (one row group) would otherwise run all per-row
    cleaning in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from ``base_dir``.

    Person rows and CSV files are spread over all cores when the scan alone
    would not use them (see ``spread``).
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return spread(df) if name in _ROW_WORK_TABLES else df


def distinct_rows(person_rows: DataFrame) -> DataFrame:
    """One row per ``row_id``.

    A replayed landing repeats the whole row under the same ``row_id``, so
    removing exact copies leaves one row per id.  Callers project the
    columns they need first; the de-duplication then groups on those columns
    only and plans as a hash aggregate with a map-side partial step, so even
    a row replayed very often is combined before the shuffle and no sort is
    needed.
    """
    return person_rows.distinct()
