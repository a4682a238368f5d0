"""Jobs that link people and look for names that keep them apart, against plain versions.

All people are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from linkprep.operators import standardize as std
from linkprep.plans import matching, refresh
from linkprep.sources.versioned import publish, read_current

from helpers import GOOD_LOOKUP, lookup, people

WORDS = ["Ann", "Anne", "Bob", "bobby", "Róbert", "Kit", "", "Ann Kit", "Anne Kit", "Bob K", "Liz Ann", "Beth Ann"]
FAMILIES = ["Orso", "Orsa", "Osro", "Orson", "Or so", "Tarn", "Tran", "Tarnn", "T", "", None]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    chosen, folder = random.Random(8), str(tmp_path_factory.mktemp("people"))
    rows = []
    for i in range(400):
        org = chosen.choice("AAABC")
        rows.append((i, org, chosen.choice([None, " ", *map(str, range(60))]), chosen.choice(WORDS), chosen.choice(FAMILIES),
                     chosen.choice(["1", "2", "x"]), chosen.choice(["1980", "1981", ""]), chosen.randrange(60) - 30, chosen.randrange(60) - 30))
    people(spark, rows + rows[:20]).write.parquet(os.path.join(folder, "person_rows.parquet"))
    lookup(spark, GOOD_LOOKUP).write.parquet(os.path.join(folder, "name_groups.parquet"))
    return folder


def person(row) -> tuple | None:
    key = (row.person_ref or "").strip()
    return (row.org_code, key) if key else None


def current(rows: list) -> dict:
    return {person(row): row for row in rows if person(row)}


def one_slip(a: str, b: str) -> bool:
    letters = "abcdefghijklmnopqrstuvwxyz"
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    near = {x + y[1:] for x, y in cuts if y} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}
    near |= {x + c + y for x, y in cuts for c in letters} | {x + c + y[1:] for x, y in cuts if y for c in letters}
    return a != b and b in near


def test_texts_listed_from_names_are_not_broadcast(spark, capsys):
    from linkprep.operators.matching import misspelled_names

    misspelled_names(spark.createDataFrame([("orso", 2), ("orsa", 1)], "family string, rows bigint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_that_share_nodes_hang_together(spark):
    from linkprep.operators.components import components_of_groups

    chosen = random.Random(4)
    groups = [sorted(chosen.sample(range(300), chosen.choice([1, 2, 3, 4]))) for _ in range(110)]
    want: list[set] = []
    for group in groups:
        touching = [other for other in want if other & set(group)]
        want = [other for other in want if not other & set(group)] + [set(group).union(*touching)]
    members = spark.createDataFrame([(node, group[0]) for group in groups for node in group], "node bigint, head bigint")
    found = components_of_groups(members).collect()
    assert sorted(map(tuple, found)) == sorted((node, min(group)) for group in want for node in group)


def test_probable_links_find_the_same_people(spark, scratch):
    chosen = random.Random(6)
    name = lambda size: "".join(chosen.choices("abdegiklmnorstu", k=size))
    given, families = [name(5) for _ in range(40)], [name(6) for _ in range(60)]
    rows = []
    for i in range(600):
        first, middle, family, month, year = chosen.choice(given), chosen.choice(["", *given]), chosen.choice(families), chosen.randrange(1, 13), chosen.randrange(1930, 2000)
        rows.append((len(rows), "A", str(i), f"{first} {middle}", family, str(month), str(year)))
        if i % 2:  # the other organisation has half of them, one in four with a field that differs
            slip = chosen.randrange(12)
            rows.append((len(rows), "B", str(i), f"{first} {'' if slip == 0 else middle}", name(6) if slip == 1 else family, str(month % 12 + 1 if slip == 2 else month), str(year)))
        else:
            rows.append((len(rows), "B", f"other {i}", f"{chosen.choice(given)} {chosen.choice(given)}", chosen.choice(families), str(chosen.randrange(1, 13)), str(chosen.randrange(1930, 2000))))
    people(spark, rows).write.parquet(os.path.join(scratch, "person_rows.parquet"))
    lookup(spark, GOOD_LOOKUP).write.parquet(os.path.join(scratch, "name_groups.parquet"))
    links = matching.link_people_by_probability(spark, scratch).collect()
    right = {row.person_key_a for row in links if row.person_key_a == row.person_key_b}
    assert len(right) >= 0.95 * 300 and len(right) >= 0.97 * len(links)
    assert all(0.9 <= row.probability <= 1 for row in links)


def test_names_lost_by_script(spark, scratch):
    names = ["Ann Ж.", "Мария", "דוד כהן", "محمد", "김민준", "王小明", "さくら", "カタカナ", "สมชาย", "रमेश", "გიორგი", "Արամ", "Νίκος", "𒀀𒀁 Ann", "12", None]
    people(spark, [(i, "A", "1", name, "é", "1", "1980") for i, name in enumerate([*names, "é"])]).write.parquet(os.path.join(scratch, "person_rows.parquet"))
    found = {row.script: (row.rows, row.lost) for row in matching.names_lost_by_script(spark, scratch).collect()}
    assert found.pop("Latin") == (17, 0) and found.pop("Cyrillic") == (2, 0) and found.pop("Cuneiform") == (1, 1)
    assert found == {name: (1, 0) for name in ("Hebrew", "Arabic", "Hangul", "Han", "Hiragana", "Katakana", "Thai", "Devanagari", "Georgian", "Armenian", "Greek")}


def test_refresh_equals_a_new_run(spark, tables, scratch):
    rows = spark.read.parquet(os.path.join(tables, "person_rows.parquet"))
    new = lookup(spark, [("ann", "anna"), ("anne", "anna"), ("bob", "robert"), ("", "nobody"), ("liz", "liz")])
    path = os.path.join(scratch, "clean")
    old = std.standardize(rows, std.prepared_lookup(lookup(spark, GOOD_LOOKUP)))
    publish(old, path)
    os.makedirs(os.path.join(path, "version=2"))  # left behind by a job that stopped midway
    changes = refresh.refresh_nickname_groups(spark, path, new)
    want = std.standardize(rows, std.prepared_lookup(new))
    assert Counter(map(tuple, read_current(spark, path).select(want.columns).collect())) == Counter(map(tuple, want.collect()))
    before, after = ({row.row_id: row.given_nickname for row in table.collect()} for table in (old, want))
    assert {row.row_id: (row.old_nickname, row.new_nickname) for row in changes.collect()} == {i: (before[i], after[i]) for i in before if before[i] != after[i]}
    assert refresh.refresh_nickname_groups(spark, path, new).count() == 0
    assert sorted(name for name in os.listdir(path)) == ["version=1", "version=2", "version=3"]


def test_keys_with_a_name_are_counted_where_its_rows_are(spark, capsys):
    from linkprep.operators.review import KEY_FIELDS, key_ratings

    one = ", ".join(f"'1' AS {name}" for name in KEY_FIELDS)
    key_ratings(spark.sql(f"SELECT 'A' AS org_code, '1' AS person_key, 1 AS version, true AS is_latest, {one}")).explain()
    dealt_by_key = re.findall(r"hashpartitioning\(org_code#\w+, (?:\w+#\w+, )?key#", capsys.readouterr().out)
    assert len(dealt_by_key) == 1  # keys without a name, which have few values


def test_every_pair_is_as_likely_to_be_drawn(spark):
    from linkprep.operators.review import PATTERN, drawn_pairs

    pairs = spark.range(20).selectExpr("id AS row_id_a", "id + 20 AS row_id_b", *[f"true AS {name}" for name in PATTERN])
    drawn = Counter(row.row_id_a for seed in range(60) for row in drawn_pairs(pairs, 5, seed).collect())
    assert sum(drawn.values()) == 300 and len(drawn) == 20 and max(drawn.values()) < 32  # 15 each on average
