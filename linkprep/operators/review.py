"""Judging match rules: what each match key finds and confuses, and pairs for people to look at."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkprep.operators.grouping import top_k_per_group
from linkprep.operators.versions import PERSON
from linkprep.session import materialize

#: Fields that match keys are made of, in code point order.
KEY_FIELDS = ("complete", "family", "given_middle_initial", "given_nickname", "month", "year")
#: Those with very many values, the most telling first.
NAMES = ("complete", "family", "given_nickname")
#: What a reviewed pair agrees on, and the field that tells.
PATTERN = {"same_month": "month", "same_complete": "complete", "same_first_word": "given_first_word", "same_middle_initial": "given_middle_initial"}


def _keys_within(spark: SparkSession) -> DataFrame:
    """Every set of fields, ``mask``, with each ``key`` in it, the empty one included; bit i stands for field i."""
    every = range(1 << len(KEY_FIELDS))
    return F.broadcast(spark.createDataFrame([(mask, key) for mask in every for key in every if key & mask == key], "mask int, key int"))


def _mask(holds: list[tuple[str, Column]]) -> Column:
    return sum((F.when(held, 1 << KEY_FIELDS.index(name)).otherwise(0) for name, held in holds), F.lit(0)).alias("mask")


def _confused(people: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs of people of one organisation who agree on a ``key``, counted from the sizes of groups.

    ``people`` is a written table with a row for each ``org_code`` and ``KEY_FIELDS``, which
    ``n`` people share.  A key with a name in it is counted among people who share that
    name.  Rows are therefore dealt out by the name, once for all such keys, and those
    who share it with nobody are left out before the keys are formed.
    """
    counted, rest = [], list(KEY_FIELDS)
    for name in (*NAMES, None):
        if name:
            rest.remove(name)
        dealt = ["org_code", name] if name else ["org_code"]
        rows = people.filter(F.col(name) != "") if name else people.groupBy("org_code", *rest).agg(F.sum("n").alias("n"))
        sharing = rows.select(*dealt, *rest, "n", F.sum("n").over(Window.partitionBy(*dealt)).alias("sharing")).filter("sharing > 1") if name else rows
        keyed = sharing.withColumn("mask", _mask([(field, F.col(field) != "") for field in rest])).join(keys, "mask")
        values = F.concat_ws("|", *[F.when(F.col("key").bitwiseAND(F.lit(1 << KEY_FIELDS.index(field))) != 0, F.col(field)) for field in rest])
        groups = keyed.groupBy(*dealt, "key", values.alias("value")).agg(F.sum("n").alias("n"))
        whole = F.col("key") + (1 << KEY_FIELDS.index(name) if name else 0)
        counted.append(groups.groupBy(whole.alias("key")).agg(F.sum(F.shiftright(F.col("n") * (F.col("n") - 1), 1)).alias("confused")))
    return reduce(DataFrame.unionByName, counted)


def key_ratings(versions: DataFrame) -> DataFrame:
    """Rate every match key by the repeats it finds and the people it confuses.

    ``versions`` has ``version``, ``is_latest`` and the ``KEY_FIELDS`` of each person's
    rows.  Successive rows of a person are known repeats.  People of one organisation
    are known to differ, and those with equal fields are counted as one row.
    """
    fields, keys = list(KEY_FIELDS), _keys_within(versions.sparkSession)
    people = materialize(versions.filter("is_latest").groupBy("org_code", *fields).agg(F.count("*").alias("n")), "distinct-people")
    masks = people.groupBy(_mask([(name, F.col(name) != "") for name in fields])).agg(F.sum("n").alias("n"))
    filled = masks.join(keys, "mask").groupBy("key").agg(F.sum("n").alias("filled"))

    old = versions.filter("NOT is_latest").select(*PERSON, (F.col("version") + 1).alias("version"), *[F.col(name).alias(f"old_{name}") for name in fields])
    pairs = versions.filter("version > 1").join(old, [*PERSON, "version"])  # one row at most on each side
    agreed = _mask([(name, (F.col(name) != "") & (F.col(name) == F.col(f"old_{name}"))) for name in fields])
    patterns = pairs.groupBy(agreed).agg(F.count("*").alias("n"))
    found = patterns.join(keys, "mask").groupBy("key").agg(F.sum("n").alias("found"))

    chosen = [set_ for size in range(len(fields) + 1) for set_ in combinations(range(len(fields)), size)]
    names = [(sum(1 << i for i in set_), "+".join(fields[i] for i in set_)) for set_ in chosen]
    named = versions.sparkSession.createDataFrame(names, "key int, match_key string")
    rated = named.join(filled, "key", "left").join(_confused(people, keys), "key", "left").join(found, "key", "left").na.fill(0, ["filled", "found", "confused"])
    # The empty key agrees on all pairs.
    repeats = F.max("found").over(Window.partitionBy(F.lit(0))).alias("repeats")
    return rated.select("match_key", "filled", repeats, "found", "confused").filter("match_key != ''")


def drawn_pairs(pairs: DataFrame, number: int, seed: int) -> DataFrame:
    """``number`` random pairs of each pattern of agreement, or all if it has fewer.

    Pairs are drawn by a hash of the seed and their ids, so the order of rows doesn't
    matter.  The least hashes win.  Counting pairs by the leading bits of the hash
    first shows how far to look, so that no more than a few are ever sorted.
    ``pattern_pairs`` counts all pairs of the pattern.
    """
    pattern = list(PATTERN)
    hashed = pairs.select("row_id_a", "row_id_b", *pattern, F.xxhash64(F.lit(seed), "row_id_a", "row_id_b").alias("draw"))
    hashed = hashed.withColumn("slot", F.shiftright("draw", 48))
    slots = hashed.groupBy(*pattern, "slot").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*pattern)  # 65,536 slots at most
    before = F.sum("n").over(whole.orderBy("slot")) - F.col("n")
    reached = slots.select(*pattern, "slot", before.alias("before"), F.sum("n").over(whole).alias("pattern_pairs"))
    last = reached.filter(F.col("before") < number).groupBy(*pattern).agg(F.max("slot").alias("last"), F.max("pattern_pairs").alias("pattern_pairs"))
    near = hashed.join(F.broadcast(last), pattern).filter("slot <= last")  # one row for each of 16 patterns
    drawn = top_k_per_group(near, pattern, [F.col("draw"), F.col("row_id_a"), F.col("row_id_b")], number)
    return drawn.select("row_id_a", "row_id_b", *pattern, "pattern_pairs")


def organisation_overlaps(members: DataFrame) -> DataFrame:
    """How many people each two organisations have in common.

    ``members`` has a ``cluster_id`` and ``org_code`` for each row of a person.
    Clusters are first counted by the set of organisations that know them, as far
    fewer sets than clusters exist.
    """
    known = members.groupBy("cluster_id").agg(F.array_sort(F.collect_set("org_code")).alias("orgs"))
    sets = known.groupBy("orgs").agg(F.count("*").alias("n"))
    pairs = sets.select("orgs", "n", F.explode("orgs").alias("org_a")).select("org_a", "n", F.explode("orgs").alias("org_b"))
    counts = pairs.filter("org_a <= org_b").groupBy("org_a", "org_b").agg(F.sum("n").alias("shared"))
    people = counts.filter("org_a = org_b")
    found = counts.filter("org_a < org_b")
    for side in ("a", "b"):
        found = found.join(people.select(F.col("org_a").alias(f"org_{side}"), F.col("shared").alias(f"people_{side}")), f"org_{side}")
    return found.select("org_a", "org_b", "shared", "people_a", "people_b")
