"""Versions, linkage and clustering agree with brute-force versions."""

from __future__ import annotations

import itertools
from collections import defaultdict

from pyspark.sql import functions as F

from linkprep.operators import linkage
from linkprep.operators.grouping import positions_within_groups, top_k_per_group
from linkprep.operators import standardize as std
from linkprep.plans.intake import person_key
from linkprep.sources.nicknames import plan_lookup

from helpers import GOOD_LOOKUP, lookup, people


def test_positions_within_groups_match_sorting(spark):
    # One hot group holding most rows, spread over several range partitions.
    rows = [("hot", i % 7, i) for i in range(400)] + [(f"g{i % 13}", i % 3, 1000 + i) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, t int, id bigint").repartition(5)
    got = {r.id: (r.position, r.is_last) for r in positions_within_groups(df, ["g"], ["t", "id"]).collect()}
    by_group = defaultdict(list)
    for g, t, i in rows:
        by_group[g].append((t, i))
    for g, items in by_group.items():
        items.sort()
        for pos, (_, i) in enumerate(items, 1):
            assert got[i] == (pos, pos == len(items))


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", w, n) for w, n in [("x", 5), ("y", 5), ("z", 1), ("w", 9)]], "g string, w string, n int")
    got = [(r.w, r.rank) for r in top_k_per_group(df, ["g"], [F.desc("n"), F.asc("w")], 3).orderBy("rank").collect()]
    assert got == [("w", 1), ("x", 2), ("y", 3)]


def _landed(spark):
    # (row_id, org, ref, given, family, mob, yob, extracted day, loaded day, batch)
    return people(
        spark,
        [
            (1, "A", "p1", "Kit", "Lee", "1", "1980", 0, 0, 1),
            (2, "A", " p1", "Kit", "Leigh", "1", "1980", 5, 6, 2),
            (3, "A", "p1 ", "Kit", "Lee", "2", "1980", 3, 40, 3),
            (4, "B", "q", "Chris", "Lee", "1", "1980", 1, 1, 4),
            (5, "C", "r", "Kit", "Lee", "1", "1980", 1, 1, 5),
            (6, "C", "s", "Kit", "Lee", "", "1980", 1, 1, 5),
            (7, "B", "", "Bob", "Ray", "3", "1970", 1, 1, 4),
            (8, "D", "t", "Bobby", "Ray", "3", "1970", 1, 1, 6),
            (9, "D", "u", "Zed", "Ray", "3", "1970", 1, 1, 6),
        ],
    )


def _clean(spark):
    rows = _landed(spark)
    out = std.standardize(rows, plan_lookup(lookup(spark, GOOD_LOOKUP)))
    return out.withColumn("person_key", person_key("person_ref"))


def test_block_sizes_and_pairs_match_enumeration(spark):
    clean = _clean(spark)
    rows = clean.collect()
    blocks = defaultdict(list)
    for r in rows:
        if r.given_nickname and r.family and r.year:
            blocks[(r.given_nickname, r.family, r.year)].append(r)
    expected_pairs = set()
    sizes = {}
    for key, members in blocks.items():
        cross = 0
        for a, b in itertools.combinations(members, 2):
            if a.org_code != b.org_code:
                cross += 1
                lo, hi = sorted((a, b), key=lambda r: r.row_id)
                expected_pairs.add((lo.row_id, hi.row_id, lo.month != "" and lo.month == hi.month, lo.complete == hi.complete))
        n = len(members)
        sizes[key] = (n, len({m.org_code for m in members}), n * (n - 1) // 2, cross)
    got_sizes = {(r.given_nickname, r.family, r.year): (r.rows, r.orgs, r.pairs, r.cross_org_pairs) for r in linkage.block_sizes(clean).collect()}
    assert got_sizes == sizes
    got_pairs = {(r.row_id_a, r.row_id_b, r.same_month, r.same_complete) for r in linkage.cross_org_pairs(clean).collect()}
    assert got_pairs == expected_pairs


def test_clusters_match_union_find(spark):
    clean = _clean(spark)
    rows = [r for r in clean.collect() if r.complete and r.year]
    parent = {r.row_id: r.row_id for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        rule1 = a.complete == b.complete and a.year == b.year
        rule2 = all(getattr(a, c) and getattr(a, c) == getattr(b, c) for c in ("given_nickname", "family", "month", "year"))
        if rule1 or rule2:
            ra, rb = find(a.row_id), find(b.row_id)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {r.row_id: find(r.row_id) for r in rows}
    nodes = clean.where((F.col("complete") != "") & (F.col("year") != "")).select("row_id")
    labels = linkage.connected_components(nodes, linkage.match_keys(clean))
    got = {r.row_id: (r.cluster_id, r.cluster_size) for r in linkage.cluster_sizes(labels).collect()}
    sizes = defaultdict(int)
    for v in expected.values():
        sizes[v] += 1
    assert got == {k: (v, sizes[v]) for k, v in expected.items()}


def test_exact_groups_and_within_org_duplicates(spark):
    clean = _clean(spark)
    groups = {(r.complete, r.month, r.year): (r.rows, r.orgs, r.persons) for r in linkage.exact_match_groups(clean).collect()}
    assert groups == {("kitlee", "1", "1980"): (2, 2, 2)}
    dups = linkage.within_org_duplicates(clean).collect()
    assert dups == []


def test_match_weights_are_probabilities(spark):
    weights = linkage.agreement_probabilities(_clean(spark), ["family", "year"]).collect()
    for w in weights:
        assert w.m_prob is None or 0 <= w.m_prob <= 1
        assert 0 <= w.u_prob <= 1


def test_cluster_sizes_sum_to_nodes(spark, small_tables):
    from linkprep.plans import linkage as plans

    sizes = plans.person_match_cluster_sizes(spark, small_tables).collect()
    clusters = plans.person_match_clusters(spark, small_tables)
    assert sum(r.rows for r in sizes) == clusters.count()
    assert all(r.rows == r.clusters * r.cluster_size for r in sizes)
    want = {}
    for r in clusters.select("cluster_id", "cluster_size").distinct().collect():
        want[r.cluster_size] = want.get(r.cluster_size, 0) + 1
    assert {r.cluster_size: r.clusters for r in sizes} == want


def test_pairs_in_a_block_dominated_by_one_organisation(spark):
    # One block: 200 rows from organisation A, 2 from B and 1 from C.
    rows = [(i, "A", f"a{i}", "Kit", "Lee", "1", "1980") for i in range(200)]
    rows += [(1000, "B", "b0", "Kit", "Lee", "1", "1980"), (1001, "B", "b1", "Chris", "Lee", "", "1980")]
    rows += [(2000, "C", "c0", "Kit", "Lee", "2", "1980")]
    clean = std.standardize(people(spark, rows), plan_lookup(lookup(spark, GOOD_LOOKUP)))
    pairs = linkage.cross_org_pairs(clean).collect()
    assert len(pairs) == 200 * 2 + 200 * 1 + 2 * 1
    assert len({(p.row_id_a, p.row_id_b) for p in pairs}) == len(pairs)
    assert all(p.row_id_a < p.row_id_b for p in pairs)
    sizes = linkage.block_sizes(clean).collect()
    assert [(s.rows, s.orgs, s.cross_org_pairs) for s in sizes] == [(203, 3, 602)]


def test_weights_without_evidence_are_null(spark):
    rows = [("A", "p1", "kit", "1980"), ("A", "p2", "bob", "1980"), ("B", "q1", "liz", "1980")]
    clean = spark.createDataFrame(rows, "org_code string, person_key string, given string, year string")
    found = {row.field: row for row in linkage.agreement_probabilities(clean, ["given", "year"]).collect()}
    assert (found["given"].m_prob, found["given"].u_prob, found["given"].agree_weight) == (None, 0.0, None)
    assert (found["year"].u_prob, found["year"].random_pairs, found["year"].disagree_weight) == (1.0, 3, None)
