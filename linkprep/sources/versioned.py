"""Whole tables that are replaced at once.

Each version of a table is a folder of its own under the table's path.  Spark marks
a folder as complete when all its tasks have ended, and only complete versions count.
A job that stops midway therefore leaves the version before it in place.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from linkprep.session import folder_names, path_exists


def _complete(spark: SparkSession, path: str) -> list[int]:
    found = [name for name in folder_names(spark, path) if name.startswith("version=")]
    return sorted(int(name[8:]) for name in found if path_exists(spark, posixpath.join(path, name, "_SUCCESS")))


def publish(table: DataFrame, path: str) -> None:
    """Write ``table`` as the next version of the table at ``path``.

    The folders of versions that were never completed are passed over.
    """
    taken = [int(name[8:]) for name in folder_names(table.sparkSession, path) if name.startswith("version=")]
    table.write.parquet(posixpath.join(path, f"version={max(taken, default=0) + 1}"))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table at ``path``."""
    versions = _complete(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(posixpath.join(path, f"version={versions[-1]}"))
