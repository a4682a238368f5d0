"""Laws of the standardized table over generated dirty person rows."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from linkprep.operators import standardize as std
from linkprep.sources.nicknames import plan_lookup

from helpers import GOOD_LOOKUP, lookup, people

# Characters people type into name fields, clean and dirty.
NAME_CHARS = st.sampled_from(list("abcXYZ éÑßøł-'\".\t ́😀Жλ12"))
NAMES = st.one_of(st.none(), st.text(NAME_CHARS, max_size=25), st.sampled_from(["kit", "Bob Lee", "liz  beth", "N/A"]))
NUMBERS = st.one_of(st.none(), st.sampled_from(["1", " 12 ", "013", "+5", "1_0", "5.0", "x", "", "1986", "2011", "١٩٨٦"]))
ROW = st.tuples(NAMES, NAMES, NUMBERS, NUMBERS)
WORD = re.compile(r"[a-z]*\Z")


@settings(max_examples=6, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_standardize_laws(spark, rows):
    df = people(spark, [(i, "O", str(i), g, f, m, y) for i, (g, f, m, y) in enumerate(rows)])
    out = std.standardize(df, plan_lookup(lookup(spark, GOOD_LOOKUP))).collect()
    assert len(out) == len(rows)
    for r in out:
        assert all(getattr(r, c) is not None for c in std.OUTPUT_COLUMNS)
        assert r.given == r.given_first_word + r.given_all_but_first
        assert r.complete == r.given + r.family
        if r.given_final_word:
            assert r.given == r.given_all_but_final + r.given_final_word
            assert r.given_final_initial == r.given_final_word[0]
        assert r.given_middle_initial == r.given_all_but_first[:1]
        for c in ("given", "family", "complete", "given_first_word", "given_nickname"):
            assert WORD.match(getattr(r, c)), (c, getattr(r, c))
        assert r.month == "" or 1 <= int(r.month) <= 12
        assert r.year == "" or 1902 <= int(r.year) <= 2010
