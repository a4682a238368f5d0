"""File-to-file jobs: the standardization job and the CSV path readers."""

from __future__ import annotations

import csv
import io
import os

from linkprep.operators import standardize as std
from linkprep.plans import submissions as sub
from linkprep.sources.nicknames import read_nicknames, read_nicknames_csv

from helpers import GOOD_LOOKUP, lookup, people


def _inputs(spark, scratch):
    rows = people(
        spark,
        [
            (1, "A", "1", "Kit", "Lee", "1", "1980"),
            (2, "A", "2", "Ann, Marie", 'O"Neil', "13", "1850"),
            (2, "A", "2", "Ann, Marie", 'O"Neil', "13", "1850"),
            (3, "B", None, None, None, None, None),
        ],
    )
    people_path = os.path.join(scratch, "people")
    lookup_path = os.path.join(scratch, "lookup")
    rows.write.parquet(people_path)
    lookup(spark, GOOD_LOOKUP).write.parquet(lookup_path)
    return people_path, lookup_path


def test_lookup_from_csv_keeps_entry_order(spark, scratch):
    path = os.path.join(scratch, "nick.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        fh.write("raw_name,name_group,comment\r\nkit,christopher,x\r\nliz,elizabeth,\r\nkit,kitty,later wins\r\n")
    got = {r.raw_name: r.name_group for r in read_nicknames(read_nicknames_csv(spark, path)).collect()}
    assert got == {"kit": "kitty", "liz": "elizabeth"}


def test_clashing_names_stay_apart_in_a_clean_file(spark, scratch):
    text = "name_first_middle,name_last,mob,yob,given,source_given\nKit,Lee,1,1980,a,b\n"  # a made-up submission
    files = spark.createDataFrame([(1, "x.csv", bytearray(text.encode()))], "batch_id bigint, path string, content binary")
    sub.standardize_csv_submissions_job(spark, files, std.prepared_lookup(lookup(spark, GOOD_LOOKUP)), scratch)
    (row,) = spark.read.csv(os.path.join(scratch, "clean", "batch_id=1"), header=True).collect()
    assert (row["given"], row["source_given"], row["source_source_given"]) == ("kit", "b", "a")


def test_distinct_rows_keep_one_row_per_row_id(spark, data_root):
    from pyspark.sql import functions as F

    from linkprep.sources.tables import PERSON_ROWS, distinct_rows, read_table

    for folder in ("odd", "sf0.01"):
        rows = read_table(spark, os.path.join(data_root, folder), PERSON_ROWS)
        unique = distinct_rows(rows)
        assert unique.count() == rows.select("row_id").distinct().count()
        assert unique.groupBy("row_id").count().where(F.col("count") > 1).count() == 0
