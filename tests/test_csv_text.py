"""CSV submissions parsed from bytes agree with Python's csv module."""

from __future__ import annotations

import csv
import io
import os

from hypothesis import given
from hypothesis import strategies as st
from linkprep.plans import submissions as sub

# Made-up submissions covering the dirt a sender may produce.
FILES = {
    1: "﻿person_ref,name_first_middle,name_last,mob,yob\r\nP1,Ann,Lee,1,1990\r\nP2,\"Bo, \"\"Bob\"\"\",\"Van\r\nDyke\",2,1980\r\n",
    2: "yob,mob,name_last,name_first_middle,note\nx,1,a,b\n\n1975,3,Ng, Kim ,ok,surplus\n,,,,\n",
    3: "name_first_middle,name_last,mob,yob\n",
    4: "person_ref,Year,name_first_middle,name_last,mob\nP9,1990,A,B,1",
    5: "name_first_middle,name_last,mob,yob,given\r\n\"Zoë\",Ünal,01,2001,x\r\n\"\",\"\",\"\",\"\",\"\"",
    6: "name_first_middle,name_last,mob,yob\nA b\"c\"d,\"Ng\" x,1,2\nEve,\"open, never\nclosed,1,2",
}


def _files_df(spark):
    rows = [(b, f"incoming/o/{b}.csv", bytearray(t.encode("utf-8"))) for b, t in FILES.items()]
    return spark.createDataFrame(rows, "batch_id bigint, path string, content binary")


def _expected(text):
    if text.startswith("﻿"):
        text = text[1:]
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    return recs[0], recs[1:]


def test_records_match_python_csv(spark):
    got = {(r.batch_id, r.record_no): r for r in sub.parse_submissions(_files_df(spark)).collect()}
    required = ("name_first_middle", "name_last", "mob", "yob")
    count = 0
    for batch, text in FILES.items():
        header, data = _expected(text)
        for i, rec in enumerate(data, 1):
            row = got[(batch, i)]
            values = {h: (rec[j] if j < len(rec) else None) for j, h in enumerate(header)}
            assert [getattr(row, c) for c in required] == [values.get(c) for c in required]
            assert dict(row.extra) == {k: v for k, v in values.items() if k not in required}
            count += 1
    assert count == len(got)


def test_submission_job_writes_one_clean_file_per_accepted_file(spark, scratch):
    from linkprep.sources.nicknames import plan_lookup

    from helpers import GOOD_LOOKUP, lookup

    report = sub.standardize_csv_submissions_job(spark, _files_df(spark), plan_lookup(lookup(spark, GOOD_LOOKUP)), scratch)
    assert (report.accepted_files, report.rejected_files) == (5, 1)
    records = spark.read.parquet(report.records_path)
    assert records.columns == sub.SUBMISSION_COLUMNS and "ann" in [row.given for row in records.filter("batch_id = 1").collect()]
    folders = sorted(d for d in os.listdir(report.output_path) if d.startswith("batch_id="))
    assert folders == ["batch_id=1", "batch_id=2", "batch_id=3", "batch_id=5", "batch_id=6"]
    part = [f for f in os.listdir(os.path.join(report.output_path, "batch_id=1")) if f.startswith("part")]
    assert len(part) == 1
    text = open(os.path.join(report.output_path, "batch_id=1", part[0]), "rb").read().decode("utf-8")
    lines = text.split("\r\n")
    assert lines[0].split(",") == sorted(lines[0].split(","))
    assert "person_ref" in lines[0]
    reread = list(csv.DictReader(io.StringIO(text, newline="")))
    assert [r["given"] for r in reread] == ["ann", "bobob"]
    assert reread[1]["family"] == "vandyke"
    header_only = [f for f in os.listdir(os.path.join(report.output_path, "batch_id=3")) if f.startswith("part")]
    assert open(os.path.join(report.output_path, "batch_id=3", header_only[0]), "rb").read().startswith(b"complete,")


def test_rejected_files_are_the_failed_header_checks(spark, small_tables):
    rejected = {r.batch_id: r.missing for r in sub.rejected_csv_files(spark, small_tables).collect()}
    checks = sub.input_contract(spark, small_tables).collect()
    assert rejected == {r.batch_id: r.missing for r in checks if not r.ok}


# Field text mixing the characters that need quoting with plain ones.
FIELD_TEXT = st.text(st.sampled_from(list('ab ,"\r\n\tZé')), max_size=8)
