"""The standardization job: examples, laws, layout and plan shape."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linkprep.operators import standardize as std
from linkprep.sources.nicknames import plan_lookup

from helpers import GOOD_LOOKUP, lookup, people


@pytest.fixture()
def good(spark):
    return plan_lookup(lookup(spark, GOOD_LOOKUP))


def _by_id(df):
    return {r.row_id: r for r in df.collect()}


@pytest.mark.parametrize("words", [[], ["bob"], ["liz", "oru"], ["tamo", "bel", "kide", "u"]])
def test_variants_follow_from_the_words(spark, good, words):
    row = std.standardize(people(spark, [(1, "O", "1", "  ".join(words).upper(), "Du Vekri", " 4", "1931.0")]), good).first()
    several = len(words) > 1
    want = {
        "given": "".join(words),
        "given_first_word": words[0] if words else "",
        "given_nickname": {"bob": "robert", "liz": "elizabeth"}.get(words[0], words[0]) if words else "",
        "given_all_but_first": "".join(words[1:]),
        "given_all_but_final": "".join(words[:-1]),
        "given_final_word": words[-1] if several else "",
        "given_middle_initial": words[1][0] if several else "",
        "given_final_initial": words[-1][0] if several else "",
        "family": "duvekri",
        "complete": "".join(words) + "duvekri",
        "month": "4",
    }
    assert {name: row[name] for name in want} == want


def test_edge_rows(spark, good):
    rows = people(
        spark,
        [
            (1, "O", None, None, None, None, None),
            (2, "O", " 5", "Vekri Dûmo", None, "1", "2011"),
            (3, "O", "x", "  Bob   Lee  ", " Van Dyke ", "12", "1902"),
            (4, "O", "x", "Dr. Bob", "O'Neil-Smith", "0", "2010"),
        ],
    )
    out = _by_id(std.standardize(rows, good))
    assert all(getattr(out[1], c) == "" for c in std.OUTPUT_COLUMNS)
    assert (out[2].given, out[2].family, out[2].complete, out[2].year) == ("vekridumo", "", "vekridumo", "")
    assert out[2].person_ref == " 5"
    assert (out[3].given, out[3].given_first_word, out[3].given_final_word, out[3].given_nickname) == (
        "boblee", "bob", "lee", "robert")
    assert (out[3].family, out[3].year, out[3].month) == ("vandyke", "1902", "12")
    assert (out[4].given_first_word, out[4].family, out[4].year, out[4].month) == ("dr", "oneilsmith", "2010", "")


def test_missing_and_clashing_inputs_fail_before_work(spark, good):
    rows = people(spark, [(1, "O", "1", "a", "b", "1", "1990")])
    with pytest.raises(std.InputContractError, match="yob"):
        std.standardize(rows.drop("yob"), good)
    with pytest.raises(std.InputContractError, match="Given"):
        std.standardize(rows.withColumn("Given", F.lit("x")), good)


def test_lookup_duplicates_never_add_rows(spark):
    rows = people(spark, [(1, "O", "1", "kit", "b", "1", "1990"), (2, "O", "2", "bob", "b", "1", "1990")])
    dup = plan_lookup(lookup(spark, [("kit", "a"), ("kit", "b"), ("kit", "c")]))
    out = _by_id(std.standardize(rows, dup))
    assert len(out) == 2
    assert out[1].given_nickname == "c"
