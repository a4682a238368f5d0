"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import posixpath
import re
import sys
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under new names: ``pick(df, key="doc_id")``.

    Columns are found by position of their exact name, so other columns of
    the table never clash with them, not even ones that differ in case only.
    """
    plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return plain.select(*[F.col(f"c{df.columns.index(old)}").alias(new) for new, old in columns.items()])


def frugal(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, after which the worker keeps only memory in use.

    Spark's Python workers outlive their tasks.  Memory that their allocators hold
    for later would be missing where the executor sorts and joins next.
    """

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
            trim(0)  # what Python and numpy have freed; not every C library has it

    return run


def _located(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create_file(uri: str) -> Any:
    """A writable stream for a new file on local, S3, GCS or HDFS storage."""
    store, path = _located(uri)
    if isinstance(store, pafs.LocalFileSystem):
        store.create_dir(posixpath.dirname(path), recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str) -> Any:
    """A file on shared storage, opened for reading at any position."""
    store, path = _located(uri)
    return store.open_input_file(path)
