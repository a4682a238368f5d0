"""Lookup loading and audits find exactly the planted defects."""

from __future__ import annotations

from linkprep.operators import lookup_audit as audit
from linkprep.sources.nicknames import read_nicknames

from helpers import BAD_LOOKUP, GOOD_LOOKUP, lookup


def test_good_lookup_passes_every_audit(spark):
    entries = lookup(spark, GOOD_LOOKUP)
    reduced = read_nicknames(entries)
    assert audit.findings(entries, reduced).count() == 0


def test_last_entry_wins_and_values_are_kept(spark):
    entries = lookup(spark, [("liz", "elizabeth"), (" Liz", "x"), ("liz", "lisa"), (None, "y")])
    got = {r.raw_name: r.name_group for r in read_nicknames(entries).collect()}
    assert got == {"liz": "lisa", " Liz": "x", "": "y"}


def test_bad_lookup_findings(spark):
    entries = lookup(spark, BAD_LOOKUP)
    reduced = read_nicknames(entries)
    chain = {(r.name, r.mapped_to) for r in audit.chain_audit(reduced).collect()}
    assert chain == {("bob", "robert"), ("ann", "ann")}
    fmt = {(r.name, r.role) for r in audit.format_audit(reduced).collect()}
    assert fmt == {("Sue", "key"), ("", "key"), (" james", "group")}
    dup = {r.raw_name: (r.entries, tuple(r.groups), r.winner, r.conflicting) for r in audit.duplicate_keys(entries).collect()}
    assert dup == {
        "liz": (2, ("elizabeth", "lisa"), "lisa", True),
        "beth": (2, ("elizabeth", "elizabeth"), "elizabeth", False),
    }
    rules = {(r.rule, r.name) for r in audit.findings(entries, reduced).collect()}
    assert rules == {("chain", "bob"), ("chain", "ann"), ("format", "Sue"), ("format", ""),
                     ("format", " james"), ("duplicate_key", "liz"), ("duplicate_key", "beth")}


def test_chain_resolution_with_cycles(spark):
    entries = lookup(spark, [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "x"),
                             ("s", "s"), ("p", "q"), ("q", "r"), ("r", "q")])
    got = {r.raw_name: (r.final_group, r.hops, r.cyclic) for r in audit.chain_resolution(read_nicknames(entries)).collect()}
    assert got == {
        "a": ("d", 3, False), "b": ("d", 2, False), "c": ("d", 1, False),
        "x": ("x", 2, True), "y": ("x", 2, True),
        "s": ("s", 1, False),
        "p": ("q", 3, True), "q": ("q", 2, True), "r": ("q", 2, True),
    }


def test_group_members_sorted(spark):
    members = {r.name_group: (r.members, r.n_members) for r in audit.group_members(read_nicknames(lookup(spark, GOOD_LOOKUP))).collect()}
    assert members["robert"] == (["bob", "bobby"], 2)
    assert members["elizabeth"] == (["beth", "liz"], 2)
