"""Nickname lookup queries: loading, auditing and measuring its use.

The lookup is small and fixed in size; it is reduced to one group per key
and joined to person rows by broadcast only after its size was measured.
Person-side reports first reduce rows to one per ``row_id`` and to the few
columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkprep.functions import text, variants
from linkprep.plans import cleaning
from linkprep.operators import lookup_audit as audit
from linkprep.operators import standardize as std
from linkprep.sources.nicknames import plan_lookup, read_nicknames
from linkprep.sources.tables import NAME_GROUPS, NAME_GROUPS_PRIOR, PERSON_ROWS, distinct_rows, read_table


def _name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NAME_GROUPS)


def _first_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, org_code, given_first_word`` for each distinct row."""
    rows = distinct_rows(
        read_table(spark, tables_dir, PERSON_ROWS).select("row_id", "org_code", "name_first_middle")
    )
    words = variants.given_words(text.clean_name("name_first_middle"))
    return rows.select("row_id", "org_code", variants.first_word(words).alias("given_first_word"))


def _keys_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = plan_lookup(_name_groups(spark, tables_dir))
    keys = plan.table.select(F.col("raw_name").alias("__key"), F.col("name_group").alias("__grp"))
    return F.broadcast(keys) if plan.broadcast else keys


def nicknames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup reduced to one group per exact raw_name, last entry winning."""
    return read_nicknames(_name_groups(spark, tables_dir))


def nickname_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row's first given word and its nickname group."""
    lookup = plan_lookup(_name_groups(spark, tables_dir))
    return std.assign_nicknames(_first_words(spark, tables_dir), lookup).select(
        "row_id", "given_first_word", "given_nickname"
    )


def lookup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names whose group differs from the earlier lookup's, and the people each change moves."""
    old = read_nicknames(read_table(spark, tables_dir, NAME_GROUPS_PRIOR)).withColumnRenamed("name_group", "old_group")
    new = nicknames(spark, tables_dir).withColumnRenamed("name_group", "new_group")
    changed = old.join(new, "raw_name", "full").where(~F.col("old_group").eqNullSafe(F.col("new_group")))
    bearers = _first_words(spark, tables_dir).groupBy(F.col("given_first_word").alias("raw_name")).agg(F.count(F.lit(1)).alias("bearers"))
    before, after = (text.strip_spaces(F.coalesce(group, "raw_name")) for group in ("old_group", "new_group"))
    change = F.when(F.col("old_group").isNull(), "added").when(F.col("new_group").isNull(), "removed").otherwise("regrouped")
    return changed.join(bearers, "raw_name", "left").select(
        "raw_name",
        change.alias("change"),
        "old_group",
        "new_group",
        F.when(before != after, F.coalesce("bearers", F.lit(0))).otherwise(0).cast("bigint").alias("rows_moved"),
    )


def chain_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup names that are both a key and a group."""
    return audit.chain_audit(nicknames(spark, tables_dir))


def format_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup names that are not purely lower-case a-z."""
    return audit.format_audit(nicknames(spark, tables_dir))


def duplicate_key_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys entered more than once, with every group and the winner."""
    return audit.duplicate_keys(_name_groups(spark, tables_dir))


def all_lookup_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain, format and duplicate-key findings in one table."""
    groups = _name_groups(spark, tables_dir)
    return audit.findings(groups, read_nicknames(groups))


def resolved_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key walked through chained entries to its final group."""
    plan = plan_lookup(_name_groups(spark, tables_dir))
    return audit.chain_resolution(plan.table, broadcast_lookup=plan.broadcast)


def members_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group with the names that map into it."""
    return audit.group_members(nicknames(spark, tables_dir))


def hit_rate_per_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation, the share of first given words found in the lookup."""
    words = _first_words(spark, tables_dir)
    keys = _keys_side(spark, tables_dir)
    joined = words.join(keys, F.col("given_first_word") == F.col("__key"), "left")
    has_word = F.col("given_first_word") != ""
    hit = has_word & F.col("__key").isNotNull()
    agg = joined.groupBy("org_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(has_word, True)).alias("with_first_word"),
        F.count(F.when(hit, True)).alias("hits"),
    )
    return agg.select(
        "org_code",
        "rows",
        "with_first_word",
        "hits",
        F.when(F.col("with_first_word") > 0, F.col("hits") / F.col("with_first_word")).alias(
            "hit_share"
        ),
    )


def group_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People gathered by each nickname group through lookup hits."""
    words = _first_words(spark, tables_dir).where(F.col("given_first_word") != "")
    keys = _keys_side(spark, tables_dir)
    hits = words.join(keys, F.col("given_first_word") == F.col("__key"), "inner")
    return hits.groupBy(text.strip_spaces(F.col("__grp")).alias("given_nickname")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("given_first_word").alias("first_words"),
    )


def top_unmatched_first_words(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The most frequent first given words that the lookup does not know."""
    words = _first_words(spark, tables_dir).where(F.col("given_first_word") != "")
    keys = _keys_side(spark, tables_dir)
    missing = words.join(keys, F.col("given_first_word") == F.col("__key"), "left_anti")
    counts = missing.groupBy(F.col("given_first_word").alias("word")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    best = counts.orderBy(F.desc("rows"), F.asc("word")).limit(top)
    # At most ``top`` rows remain, so a global window is cheap here.
    order = Window.orderBy(F.desc("rows"), F.asc("word"))
    return best.select("word", "rows", F.row_number().over(order).cast("int").alias("rank"))


def findings_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people and organisations each lookup finding touches."""
    groups = _name_groups(spark, tables_dir)
    plan = plan_lookup(groups)
    found = audit.findings(groups, plan.table)
    # Findings are names of the lookup, so they are no larger than it.
    names = found.select(F.col("name").alias("__name")).distinct()
    names = F.broadcast(names) if plan.broadcast else names
    words = _first_words(spark, tables_dir)
    touched = words.join(names, F.col("given_first_word") == F.col("__name"), "left_semi")
    per_word = touched.groupBy("given_first_word").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("org_code").alias("orgs")
    )
    joined = found.join(per_word, F.col("name") == F.col("given_first_word"), "left")
    return joined.select(
        "rule",
        "name",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("orgs"), F.lit(0)).alias("orgs"),
    )


# Reference SQL (DuckDB) for the lookup reduction and its audits.
NICKNAMES_SQL = """
SELECT coalesce(raw_name, '') AS raw_name,
       arg_max(coalesce(name_group, ''), entry_no) AS name_group
FROM name_groups GROUP BY 1
"""

DUPLICATE_KEYS_SQL = """
SELECT coalesce(raw_name, '') AS raw_name, count(*) AS entries,
       list(coalesce(name_group, '') ORDER BY entry_no) AS groups,
       arg_max(coalesce(name_group, ''), entry_no) AS winner,
       count(DISTINCT coalesce(name_group, '')) > 1 AS conflicting
FROM name_groups GROUP BY 1 HAVING count(*) > 1
"""

CHAIN_FINDINGS_SQL = f"""
WITH l AS ({NICKNAMES_SQL})
SELECT raw_name AS name, name_group AS mapped_to FROM l
WHERE raw_name IN (SELECT name_group FROM l)
"""

FORMAT_FINDINGS_SQL = f"""
WITH l AS ({NICKNAMES_SQL}),
n AS (SELECT raw_name AS name, true AS k, false AS g FROM l
      UNION ALL SELECT name_group, false, true FROM l)
SELECT name, CASE WHEN bool_or(k) AND bool_or(g) THEN 'both'
                  WHEN bool_or(k) THEN 'key' ELSE 'group' END AS role
FROM n GROUP BY name HAVING NOT regexp_full_match(name, '[a-z]+')
"""

GROUP_MEMBERS_SQL = f"""
WITH l AS ({NICKNAMES_SQL})
SELECT name_group, list_sort(list(raw_name)) AS members, count(*) AS n_members
FROM l GROUP BY name_group
"""

LOOKUP_FINDINGS_SQL = f"""
SELECT 'chain' AS rule, name, mapped_to AS detail FROM ({CHAIN_FINDINGS_SQL})
UNION ALL SELECT 'format', name, role FROM ({FORMAT_FINDINGS_SQL})
UNION ALL SELECT 'duplicate_key', raw_name, winner FROM ({DUPLICATE_KEYS_SQL})
"""

_FIRST_WORDS_SQL = f"""
SELECT DISTINCT row_id, org_code,
       coalesce({cleaning._words_sql('name_first_middle')}[1], '') AS given_first_word
FROM person_rows
"""

NICKNAME_ASSIGNMENTS_SQL = f"""
WITH f AS ({_FIRST_WORDS_SQL}), l AS ({NICKNAMES_SQL})
SELECT f.row_id, f.given_first_word,
       replace(coalesce(l.name_group, f.given_first_word), ' ', '') AS given_nickname
FROM f LEFT JOIN l ON f.given_first_word = l.raw_name
"""

HIT_RATE_SQL = f"""
WITH f AS ({_FIRST_WORDS_SQL}), l AS ({NICKNAMES_SQL}),
j AS (SELECT f.org_code, f.given_first_word <> '' AS has_word,
             f.given_first_word <> '' AND l.raw_name IS NOT NULL AS hit
      FROM f LEFT JOIN l ON f.given_first_word = l.raw_name)
SELECT org_code, count(*) AS rows, count(*) FILTER (WHERE has_word) AS with_first_word,
       count(*) FILTER (WHERE hit) AS hits,
       CASE WHEN count(*) FILTER (WHERE has_word) > 0
            THEN (count(*) FILTER (WHERE hit)) / (count(*) FILTER (WHERE has_word)) END AS hit_share
FROM j GROUP BY org_code
"""

UNMATCHED_FIRST_WORDS_SQL = f"""
WITH f AS ({_FIRST_WORDS_SQL}), l AS ({NICKNAMES_SQL}),
c AS (SELECT given_first_word AS word, count(*) AS rows FROM f
      WHERE given_first_word <> '' AND given_first_word NOT IN (SELECT raw_name FROM l)
      GROUP BY 1)
SELECT word, rows, CAST(row_number() OVER (ORDER BY rows DESC, word) AS INTEGER) AS rank
FROM c ORDER BY rows DESC, word LIMIT 100
"""

LOOKUP_DRIFT_SQL = f"""
WITH n AS ({NICKNAMES_SQL}), o AS ({NICKNAMES_SQL.replace("name_groups", "name_groups_prior")}),
f AS (SELECT given_first_word, count(*) AS bearers FROM ({_FIRST_WORDS_SQL}) GROUP BY 1),
d AS (SELECT coalesce(o.raw_name, n.raw_name) AS raw_name, o.name_group AS old_group, n.name_group AS new_group
      FROM o FULL JOIN n ON o.raw_name = n.raw_name WHERE o.name_group IS DISTINCT FROM n.name_group)
SELECT raw_name, CASE WHEN old_group IS NULL THEN 'added' WHEN new_group IS NULL THEN 'removed' ELSE 'regrouped' END AS change,
       old_group, new_group,
       CASE WHEN replace(coalesce(old_group, raw_name), ' ', '') <> replace(coalesce(new_group, raw_name), ' ', '')
            THEN coalesce(bearers, 0) ELSE 0 END AS rows_moved
FROM d LEFT JOIN f ON given_first_word = raw_name
"""
