"""Streaming queries over the landed tables end equal to their batch versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkprep.plans import intake, streams
from linkprep.sources.tables import PERSON_ROWS, read_table
from linkprep.streaming.people_stream import utc_day


def _same(a, b):
    cols = sorted(a.columns)
    assert sorted(b.columns) == cols
    rows_a = sorted((tuple(r) for r in a.select(*cols).collect()), key=repr)
    rows_b = sorted((tuple(r) for r in b.select(*cols).collect()), key=repr)
    assert rows_a == rows_b


def test_dedupe_stream_equals_batch(spark, small_tables):
    _same(streams.stream_dedupe_replays(spark, small_tables), intake.deduplicated_rows(spark, small_tables))


def test_intake_counts_equal_batch(spark, small_tables):
    rows = read_table(spark, small_tables, PERSON_ROWS)
    want = rows.groupBy("org_code", utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("row_id").alias("distinct_rows")
    )
    _same(streams.stream_intake_counts(spark, small_tables), want)
