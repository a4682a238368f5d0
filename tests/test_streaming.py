"""Streaming jobs: same result as batch, and restarts neither lose nor repeat."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkprep.operators import standardize as std
from linkprep.plans import incremental
from linkprep.sources.nicknames import plan_lookup
from linkprep.sources.tables import read_table
from linkprep.streaming import csv_watch, people_stream

from helpers import GOOD_LOOKUP, lookup, people, ts

FIRST = [
    (1, "A", "p1", "Kit", "Lee", "1", "1980", 0, 0, 1),
    (2, "A", "p2", "Bob Ray", "Ng", "2", "1990", 0, 3, 1),
]
SECOND = [
    (3, "B", "q1", "Liz", "Lee", "3", "1970", 1, 1, 2),
    (1, "A", "p1", "Kit", "Lee", "1", "1980", 0, 0, 1),
]
THIRD = [
    (4, "B", "q2", "Beth Ann", "Lee", "", "1975", 2, 9, 3),
    (2, "A", "p2", "Bob Ray", "Ng", "2", "1990", 0, 3, 1),
    (5, "A", "p1", "Kit", "Leigh", "1", "1980", 4, 4, 4),
]


def _land(spark, folder, name, rows):
    people(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _schema(spark):
    return people(spark, FIRST).schema


def test_standardize_stream_restart_equals_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    lk = plan_lookup(lookup(spark, GOOD_LOOKUP))
    _land(spark, landing, "f1", FIRST)
    _land(spark, landing, "f2", SECOND)
    source = os.path.join(landing, "*")
    people_stream.standardize_stream(people_stream.landing_stream(spark, source, _schema(spark)), lk, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == 4
    _land(spark, landing, "f3", THIRD)
    people_stream.standardize_stream(people_stream.landing_stream(spark, source, _schema(spark)), lk, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = std.standardize(people(spark, FIRST + SECOND + THIRD), lk)
    assert got.count() == 7
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_dedupe_and_intake_counts_survive_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    source = os.path.join(landing, "*")
    _land(spark, landing, "f1", FIRST)
    _land(spark, landing, "f2", SECOND)
    dedupe_out = os.path.join(scratch, "dedupe")
    counts_out = os.path.join(scratch, "counts")
    for files in (None, THIRD):
        if files:
            _land(spark, landing, "f3", files)
        stream = people_stream.landing_stream(spark, source, _schema(spark))
        people_stream.dedupe_stream(stream, dedupe_out, os.path.join(scratch, "ck1")).awaitTermination()
        stream = people_stream.landing_stream(spark, source, _schema(spark))
        queries = people_stream.intake_counts_stream(stream, counts_out, os.path.join(scratch, "ck2"))
        queries.await_termination()
    assert sorted(r.row_id for r in spark.read.parquet(dedupe_out).collect()) == [1, 2, 3, 4, 5]
    counts = {(r.org_code, str(r.day)): (r.rows, r.distinct_rows) for r in people_stream.read_intake_counts(spark, queries).collect()}
    assert counts == {
        ("A", "2024-01-01"): (4, 2),
        ("B", "2024-01-02"): (1, 1),
        ("B", "2024-01-03"): (1, 1),
        ("A", "2024-01-05"): (1, 1),
    }


def test_csv_watch_takes_each_file_once(spark, scratch):
    root = os.path.join(scratch, "root")
    incoming = os.path.join(root, "incoming")
    os.makedirs(os.path.join(incoming, "o"))
    # Made-up submissions.
    files = {
        "o/10.csv": "name_first_middle,name_last,mob,yob,ref\nKit,Lee,1,1980,a\n",
        "o/11.csv": "name_first_middle,name_last,mob\nBob,Ray,2\n",
        "o/12.csv": "name_first_middle,name_last,mob,yob,ref\r\n\"Liz, Ann\",Ng,3,1970,b\r\nZed,Ray,4,1960,c\r\n",
    }
    lk = plan_lookup(lookup(spark, GOOD_LOOKUP))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for step, names in enumerate((["o/10.csv", "o/11.csv"], ["o/12.csv"])):
        for n in names:
            with open(os.path.join(incoming, n), "w", newline="") as fh:
                fh.write(files[n])
            os.utime(os.path.join(incoming, n), (1_700_000_000 + step, 1_700_000_000 + step))
        watch = csv_watch.watch_csv_files(spark, incoming, root, lk, out, ckpt)
        watch.query.awaitTermination()
    rows = csv_watch.read_watched_records(spark, watch).collect()
    got = sorted((r.batch_id, r.path, r.record_no, r.given, r.given_nickname) for r in rows)
    assert got == [
        (10, "incoming/o/10.csv", 1, "kit", "christopher"),
        (12, "incoming/o/12.csv", 1, "lizann", "elizabeth"),
        (12, "incoming/o/12.csv", 2, "zed", "zed"),
    ]
    rejected = spark.read.parquet(watch.rejected_path).collect()
    assert [(r.batch_id, r.missing) for r in rejected] == [(11, ["yob"])]


def test_incremental_merge_resumes_and_is_idempotent(spark, scratch):
    rows = people(spark, FIRST + SECOND + THIRD)
    subs = spark.createDataFrame(
        [(b, "A", "extract", None, ts(b)) for b in (1, 2, 3, 4)],
        "batch_id bigint, org_code string, kind string, file_name string, received_at timestamp",
    )
    lk = plan_lookup(lookup(spark, GOOD_LOOKUP))
    target = os.path.join(scratch, "target")
    first = incremental.merge_step(spark, rows, lk, subs, target, max_batches=2)
    assert first.step == 1 and first.batches == 2
    incremental.merge_all_pending(spark, rows, lk, subs, target)
    before = sorted(incremental.current_people(spark, target).collect())
    again = incremental.merge_step(spark, rows, lk, subs, target, batches=subs.where(F.col("batch_id") == 1))
    assert again.step == 3
    after = sorted(incremental.current_people(spark, target).collect())
    assert before == after
    latest = {(r.org_code, r.person_key): r.row_id for r in after}
    assert latest == {("A", "p1"): 5, ("A", "p2"): 2, ("B", "q1"): 3, ("B", "q2"): 4}
    assert incremental.merge_step(spark, rows, lk, subs, target) is None


def test_a_stopped_merge_step_is_redone_without_loss(spark, small_tables, scratch, monkeypatch):
    rows, subs, names = (read_table(spark, small_tables, name) for name in ("person_rows", "submissions", "name_groups"))
    names = std.prepared_lookup(names)
    whole, broken = (os.path.join(scratch, name) for name in ("whole", "broken"))
    incremental.merge_all_pending(spark, rows, names, subs, whole)
    incremental.merge_step(spark, rows, names, subs, broken, max_batches=2)

    def stop(*_):
        raise RuntimeError("stopped before the log entry")

    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "_log", stop)
        with pytest.raises(RuntimeError):
            incremental.merge_step(spark, rows, names, subs, broken)
    incremental.merge_all_pending(spark, rows, names, subs, broken)
    incremental.compact(spark, broken)
    people = [sorted(map(tuple, incremental.current_people(spark, each).collect()), key=str) for each in (whole, broken)]
    assert people[0] == people[1]
