"""Audits of a nickname lookup, each returning the offending rows.

A lookup passes when every audit is empty.  All audits work on the lookup
only (a small, fixed-size table), so they never touch the person table;
the person-facing impact report joins findings to per-word counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.session import materialize
from linkprep.sources.nicknames import lookup_entries

# A well-formed lookup name: one or more of the letters a to z, nothing else.
WELL_FORMED_NAME = r"\A[a-z]+\z"


def chain_audit(reduced: DataFrame) -> DataFrame:
    """Names that are both a raw_name and some entry's group: ``name, mapped_to``.

    Self mappings count.  Empty when a single lookup hop is always enough.
    """
    groups = reduced.select(F.col("name_group").alias("__g")).distinct()
    return reduced.join(groups, F.col("raw_name") == F.col("__g"), "left_semi").select(
        F.col("raw_name").alias("name"), F.col("name_group").alias("mapped_to")
    )


def format_audit(reduced: DataFrame) -> DataFrame:
    """Names that are not purely ``[a-z]+``: ``name, role`` (key, group or both)."""
    roles = reduced.select(
        F.col("raw_name").alias("name"), F.lit(True).alias("k"), F.lit(False).alias("g")
    ).unionByName(
        reduced.select(
            F.col("name_group").alias("name"), F.lit(False).alias("k"), F.lit(True).alias("g")
        )
    )
    by_name = roles.groupBy("name").agg(F.max("k").alias("k"), F.max("g").alias("g"))
    role = (
        F.when(F.col("k") & F.col("g"), "both").when(F.col("k"), "key").otherwise("group")
    )
    return by_name.where(~F.col("name").rlike(WELL_FORMED_NAME)).select(
        "name", role.alias("role")
    )


def duplicate_keys(name_groups: DataFrame) -> DataFrame:
    """Keys entered more than once, with all their groups and the winner."""
    entries = lookup_entries(name_groups)
    grouped = entries.groupBy("raw_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sort_array(F.collect_list(F.struct("entry_no", "name_group"))).alias("__ordered"),
        F.max_by("name_group", "entry_no").alias("winner"),
    )
    return grouped.where(F.col("entries") > 1).select(
        "raw_name",
        "entries",
        F.transform("__ordered", lambda e: e["name_group"]).alias("groups"),
        "winner",
        (F.size(F.array_distinct(F.transform("__ordered", lambda e: e["name_group"]))) > 1).alias(
            "conflicting"
        ),
    )


def group_members(reduced: DataFrame) -> DataFrame:
    """Each group with the sorted raw names that map into it."""
    return reduced.groupBy("name_group").agg(
        F.sort_array(F.collect_list("raw_name")).alias("members"),
        F.count(F.lit(1)).alias("n_members"),
    )


def findings(name_groups: DataFrame, reduced: DataFrame) -> DataFrame:
    """All audit findings as ``rule, name, detail``."""
    chain = chain_audit(reduced).select(
        F.lit("chain").alias("rule"), "name", F.col("mapped_to").alias("detail")
    )
    fmt = format_audit(reduced).select(
        F.lit("format").alias("rule"), "name", F.col("role").alias("detail")
    )
    dup = duplicate_keys(name_groups).select(
        F.lit("duplicate_key").alias("rule"),
        F.col("raw_name").alias("name"),
        F.col("winner").alias("detail"),
    )
    return chain.unionByName(fmt).unionByName(dup)


def chain_resolution(
    reduced: DataFrame, checkpoint_every: int = 8, broadcast_lookup: bool = False
) -> DataFrame:
    """Follow every key through chained entries to its final group.

    Each round is one join of the still-walking rows with the lookup
    (broadcast when the caller has proven it small), so the number of
    rounds is the longest chain, not the lookup size.  A walk stops at a
    name that is not a key, at a self mapping, or when it reaches a name it
    has already visited (a cycle; the final group is then the smallest name
    of the cycle).
    """
    lookup = reduced.select(F.col("raw_name").alias("__k"), F.col("name_group").alias("__g"))
    if broadcast_lookup:
        lookup = F.broadcast(lookup)
    walks = reduced.select(
        F.col("raw_name"),
        F.col("name_group").alias("n"),
        F.lit(1).alias("hops"),
        F.array(F.col("raw_name")).alias("visited"),
        F.lit(False).alias("done"),
        F.lit(False).alias("cyclic"),
    )
    rounds = 0
    while True:
        active = walks.where(~F.col("done"))
        if active.isEmpty():
            break
        finished = walks.where(F.col("done"))
        step = active.join(lookup, F.col("n") == F.col("__k"), "left")
        not_key = F.col("__k").isNull()
        self_map = F.col("__g") == F.col("n")
        seen = F.array_contains("visited", F.col("n"))
        stop = not_key | self_map | seen
        cycle = F.slice(
            "visited",
            F.array_position("visited", F.col("n")).cast("int"),
            F.size("visited"),
        )
        advanced = step.select(
            "raw_name",
            F.when(stop & ~not_key & ~self_map, F.array_min(cycle))
            .when(stop, F.col("n"))
            .otherwise(F.col("__g"))
            .alias("n"),
            F.when(stop, F.col("hops")).otherwise(F.col("hops") + 1).alias("hops"),
            F.when(stop, F.col("visited"))
            .otherwise(F.concat("visited", F.array(F.col("n"))))
            .alias("visited"),
            stop.alias("done"),
            (stop & ~not_key & ~self_map).alias("cyclic"),
        )
        walks = finished.unionByName(advanced)
        rounds += 1
        if rounds % checkpoint_every == 0:
            walks = materialize(walks, "chain-walks")
    return walks.select(
        "raw_name",
        F.col("n").alias("final_group"),
        F.col("hops").cast("int").alias("hops"),
        "cyclic",
    )
