"""Record-linkage building blocks over standardized rows.

Nothing here enumerates all pairs of a group: group statistics are computed
with aggregates (pair counts follow from group sizes), clusters are found by
label propagation over row-to-key memberships, and the only pair output is
the cross-organisation candidate list itself, produced by an equi-join on
(block, organisation pair) that never forms a same-organisation pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkprep.operators import components
from linkprep.session import materialize

BLOCK = ["given_nickname", "family", "year"]
# What candidate pairs are compared on within their block.
COMPARED = {"same_month": "month", "same_complete": "complete"}


def _filled(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != "")
    return cond


def block_sizes(clean: DataFrame) -> DataFrame:
    """Per block: rows, organisations, all pairs and cross-organisation pairs.

    ``clean`` holds one row per row_id.  Cross-organisation pairs are
    ``(n^2 - sum of per-organisation n^2) / 2``, so no pair is materialized.
    """
    per_org = (
        clean.where(_filled(*BLOCK))
        .groupBy(*BLOCK, "org_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_block = per_org.groupBy(*BLOCK).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("orgs"),
        F.sum(F.col("n") * F.col("n")).alias("sq"),
    )
    return per_block.select(
        *BLOCK,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("orgs").cast("bigint").alias("orgs"),
        (F.col("rows") * (F.col("rows") - 1) / 2).cast("bigint").alias("pairs"),
        ((F.col("rows") * F.col("rows") - F.col("sq")) / 2).cast("bigint").alias("cross_org_pairs"),
    )


def cross_org_pairs(clean: DataFrame, compared: dict[str, str] = COMPARED) -> DataFrame:
    """Unordered pairs of rows from different organisations sharing a block.

    The join never forms a pair of two rows of the same organisation: each
    row is copied once per other organisation present in its block, keyed
    by ``(block, lower org, higher org)``, and rows of the lower
    organisation meet rows of the higher one only.  A row gets one copy per
    other organisation and takes part in at least that many pairs, so the
    work is bounded by the size of the result even when one organisation
    dominates a block.  The per-block organisation lists are bounded by the
    number of senders.  Each column named in ``compared`` tells whether both
    rows agree on that field and have it filled.
    """
    fields = list(compared.values())
    rows = clean.where(_filled(*BLOCK)).select(*BLOCK, "row_id", "org_code", *fields)
    block_orgs = (
        rows.groupBy(*BLOCK)
        .agg(F.collect_set("org_code").alias("__orgs"))
        .where(F.size("__orgs") > 1)
    )
    spread_out = rows.join(block_orgs, BLOCK).select(
        *BLOCK,
        "row_id",
        "org_code",
        *fields,
        F.explode(F.array_remove("__orgs", F.col("org_code"))).alias("__other"),
    )
    keyed = spread_out.select(
        *BLOCK,
        F.least("org_code", "__other").alias("__lo"),
        F.greatest("org_code", "__other").alias("__hi"),
        (F.col("org_code") < F.col("__other")).alias("__is_lo"),
        "row_id",
        *fields,
    )
    key = [*BLOCK, "__lo", "__hi"]
    lo = keyed.where(F.col("__is_lo")).select(
        *key,
        F.col("row_id").alias("__id_l"),
        *[F.col(f).alias(f"__{f}_l") for f in fields],
    )
    hi = keyed.where(~F.col("__is_lo")).select(
        *key,
        F.col("row_id").alias("__id_h"),
        *[F.col(f).alias(f"__{f}_h") for f in fields],
    )
    pairs = lo.join(hi, key)
    return pairs.select(
        F.least("__id_l", "__id_h").alias("row_id_a"),
        F.greatest("__id_l", "__id_h").alias("row_id_b"),
        *BLOCK,
        *[
            ((F.col(f"__{f}_l") != "") & (F.col(f"__{f}_l") == F.col(f"__{f}_h"))).alias(name)
            for name, f in compared.items()
        ],
    )


def exact_match_groups(clean: DataFrame) -> DataFrame:
    """Keys (complete, month, year) shared by rows of two or more organisations."""
    keyed = clean.where(_filled("complete", "year"))
    groups = keyed.groupBy("complete", "month", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("org_code").alias("orgs"),
        F.countDistinct("org_code", "person_key").alias("persons"),
    )
    return groups.where(F.col("orgs") >= 2)


def within_org_duplicates(clean: DataFrame) -> DataFrame:
    """Name and birth keys held by two or more person ids of one organisation."""
    keyed = clean.where(_filled("complete", "month", "year") & F.col("person_key").isNotNull())
    key = ["org_code", "complete", "month", "year"]
    distinct_keys = keyed.select(*key, "person_key").distinct()
    grouped = distinct_keys.groupBy(*key).agg(
        F.count(F.lit(1)).alias("persons"),
        F.sort_array(F.collect_list("person_key")).alias("person_keys"),
    )
    return grouped.where(F.col("persons") >= 2)


def match_keys(clean: DataFrame) -> DataFrame:
    """``row_id, key`` memberships for the two exact match rules.

    Rule 1 links rows agreeing on complete and year; rule 2 links rows
    agreeing on nickname group, family, month and year (all filled).  Keys
    held by a single row link nothing and are dropped.
    """
    nodes = clean.where(_filled("complete", "year"))
    rule1 = nodes.select("row_id", F.concat_ws("|", F.lit("c"), "complete", "year").alias("key"))
    rule2 = nodes.where(_filled("given_nickname", "family", "month")).select(
        "row_id",
        F.concat_ws("|", F.lit("n"), "given_nickname", "family", "month", "year").alias("key"),
    )
    members = rule1.unionByName(rule2)
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return members.join(shared.select("key"), "key", "left_semi")


def connected_components(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Label each node with the smallest row_id of its connected component.

    ``nodes`` holds ``row_id``; ``members`` holds ``row_id, key``.  Rows that
    share a key form a group named by the least of them, so a hot key gives one
    membership per row and never pairs.
    """
    members = materialize(members, "match-keys")
    heads = members.groupBy("key").agg(F.min("row_id").alias("head"))
    grouped = members.join(heads, "key").select(F.col("row_id").alias("node"), "head")
    labels = components.components_of_groups(grouped).withColumnRenamed("node", "row_id")
    return nodes.join(labels, "row_id", "left").select(
        "row_id", F.coalesce(F.col("component"), F.col("row_id")).alias("label")
    )


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """``row_id, cluster_id, cluster_size`` from component labels."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "row_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


def _pairs(n: Column) -> Column:
    n = n.cast("double")  # squares of row counts outgrow BIGINT
    return n * (n - 1) / 2


def agreement_probabilities(
    clean: DataFrame, fields: list[str], person: list[str] = ("org_code", "person_key")
) -> DataFrame:
    """Fellegi-Sunter m and u probabilities per field, without building pairs.

    u (chance agreement) is the share of pairs of distinct rows, both
    filled, that agree on the field: sum over values of C(n_v, 2) divided by
    C(n, 2).  m (agreement among true matches) uses the versions a sender
    re-sent for the same person as labelled matches: the same ratio taken
    within each person and summed.  Weights are log2(m/u) for agreement and
    log2((1-m)/(1-u)) for disagreement.  What has no pairs to learn from, or
    would be infinite, is null.

    All fields are handled in one pass: rows are unpivoted to
    ``(field, value)`` and counted per value and per person and value, with
    partial aggregation before each shuffle.
    """
    person = list(person)
    pairs_of = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields]
    )
    long = (
        clean.select(*person, F.explode(pairs_of).alias("fv"))
        .select(*person, "fv.field", "fv.value")
        .where(F.col("value") != "")
    )
    per_value = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    u_stats = per_value.groupBy("field").agg(
        F.sum(_pairs(F.col("n"))).alias("u_agree"), _pairs(F.sum("n")).alias("u_pairs")
    )
    per_person_value = (
        long.where(F.col("person_key").isNotNull())
        .groupBy("field", *person, "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    m_stats = (
        per_person_value.groupBy("field", *person)
        .agg(F.sum(_pairs(F.col("n"))).alias("agree"), F.sum("n").alias("n"))
        .groupBy("field")
        .agg(F.sum("agree").alias("m_agree"), F.sum(_pairs(F.col("n"))).alias("m_pairs"))
    )
    names = clean.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    stats = names.join(u_stats, "field", "left").join(m_stats, "field", "left")
    ln2 = math.log(2.0)
    m_prob = F.try_divide("m_agree", "m_pairs")
    u_prob = F.try_divide("u_agree", "u_pairs")
    return stats.select(
        "field",
        m_prob.alias("m_prob"),
        u_prob.alias("u_prob"),
        (F.log(F.try_divide(m_prob, u_prob)) / ln2).alias("agree_weight"),
        (F.log(F.try_divide(1 - m_prob, 1 - u_prob)) / ln2).alias("disagree_weight"),
        F.coalesce(F.col("m_pairs"), F.lit(0)).cast("bigint").alias("match_pairs"),
        F.coalesce(F.col("u_pairs"), F.lit(0)).cast("bigint").alias("random_pairs"),
    )
