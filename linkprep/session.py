"""Session settings and the shared work folder.

Jobs that must cut lineage or keep streaming checkpoints write under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
with no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "linkprep", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.ui.retainedExecutions": "20",  # Spark keeps their plans as text, up to 11 MB each
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session is local, a fresh temporary folder
    is created and registered; a cluster session without the setting is an
    error, since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    existing = sc.getCheckpointDir()
    if configured:
        if not existing:
            sc.setCheckpointDir(configured)
        return configured
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="linkprep-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    shared_dir(spark)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, but computes the plan
    a single time (an eager checkpoint runs it once to count and once more
    to save), and the written table survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _folder(spark: SparkSession, path: str):
    """A path with the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage Spark reads."""
    folder, store = _folder(spark, path)
    return store.exists(folder)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in the folder at ``path``, none if there is no such folder."""
    folder, store = _folder(spark, path)
    return [each.getPath().getName() for each in store.listStatus(folder)] if store.exists(folder) else []


def first_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """The lines of the file at ``path``, or of the first file in that folder, read one at a time."""
    folder, store = _folder(spark, path)
    found = store.getFileStatus(folder)
    if found.isDirectory():
        files = [each for each in store.listStatus(folder) if each.isFile() and each.getLen() and each.getPath().getName()[0] not in "._"]
        if not files:
            return
        found = files[0]
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(store.open(found.getPath()), "UTF-8"))
    try:
        while (line := reader.readLine()) is not None:
            yield line
    finally:
        reader.close()


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Remove a table that this run wrote to a ``scratch_path`` and needs no more."""
    folder, store = _folder(spark, path)
    store.delete(folder, True)
