"""Hashed people and the changes between two lookups, on made-up rows."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from linkprep.plans import lookup as lookup_plans

from helpers import lookup, people


def _tables(spark, scratch, rows, new, old):
    people(spark, rows).write.parquet(os.path.join(scratch, "person_rows.parquet"))
    lookup(spark, new).write.parquet(os.path.join(scratch, "name_groups.parquet"))
    lookup(spark, old).write.parquet(os.path.join(scratch, "name_groups_prior.parquet"))
    return scratch


def test_lookup_drift_counts_moved_people(spark, scratch):
    rows = [(i, "A", str(i), name, "Lee", "1", "1980") for i, name in enumerate(["Kit", "Kit B", "Bob", "Ann", "Liz", "", "Sam"])]
    rows.append(rows[0])
    old = [("kit", "christopher"), ("bob", "robert"), ("liz", "elizabeth"), ("gone", "went"), ("sam", "samuel")]
    new = [("kit", "katherine"), ("bob", " robert"), ("liz", "x"), ("liz", "elizabeth"), ("ann", "ann"), ("", "nobody")]
    found = lookup_plans.lookup_drift(spark, _tables(spark, scratch, rows, new, old)).collect()
    assert {tuple(row) for row in found} == {
        ("kit", "regrouped", "christopher", "katherine", 2),
        ("bob", "regrouped", "robert", " robert", 0),
        ("gone", "removed", "went", None, 0),
        ("sam", "removed", "samuel", None, 1),
        ("ann", "added", None, "ann", 0),
        ("", "added", None, "nobody", 1),
    }
