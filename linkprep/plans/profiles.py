"""Data-quality profiles of landed and standardized person rows.

All profiles count distinct ``row_id`` values.  Rows are de-duplicated on
the few columns a profile needs, and every aggregate is partial before its
shuffle, so a dominant organisation or value does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions import numbers, text, variants
from linkprep.plans import cleaning
from linkprep.operators import standardize as std
from linkprep.operators.grouping import top_k_per_group
from linkprep.sources.tables import NAME_GROUPS, PERSON_ROWS, distinct_rows, read_table


def _distinct(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return distinct_rows(read_table(spark, tables_dir, PERSON_ROWS).select("row_id", *cols))


def blank_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation and derived column: rows, blank values and their share."""
    rows = _distinct(spark, tables_dir, "org_code", *std.REQUIRED_INPUTS)
    lookup = std.prepared_lookup(read_table(spark, tables_dir, NAME_GROUPS))
    clean = std.standardize(rows, lookup)
    per_org = clean.groupBy("org_code").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c) == "").alias(c) for c in std.OUTPUT_COLUMNS],
    )
    # Unpivot the small per-organisation result: 12 rows per organisation.
    long = per_org.unpivot(
        ["org_code", "rows"], list(std.OUTPUT_COLUMNS), "column", "blank"
    )
    return long.select(
        "org_code",
        "column",
        "rows",
        F.col("blank").cast("bigint").alias("blank"),
        (F.col("blank") / F.col("rows")).alias("blank_share"),
    )


def month_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw month texts that clean to '' and how many rows carry each."""
    rows = _distinct(spark, tables_dir, "mob")
    return (
        rows.where(numbers.clean_month("mob") == "")
        .groupBy("mob")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def year_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw year texts that clean to '', split into unparseable and out of range."""
    rows = _distinct(spark, tables_dir, "yob")
    parsed = numbers.parse_integer("yob")
    reason = F.when(parsed.isNull(), "not_integer").otherwise("out_of_range")
    return (
        rows.where(numbers.clean_year("yob") == "")
        .groupBy("yob")
        .agg(F.first(reason).alias("reason"), F.count(F.lit(1)).alias("rows"))
    )


def birth_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of cleaned months and years, '' for missing."""
    rows = _distinct(spark, tables_dir, "mob", "yob").select(
        numbers.clean_month("mob").alias("month"), numbers.clean_year("yob").alias("year")
    )
    # Both branches read the same de-duplication exchange, which Spark reuses.
    months = rows.groupBy(F.col("month").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    years = rows.groupBy(F.col("year").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return months.select(F.lit("month").alias("field"), "value", "rows").unionByName(
        years.select(F.lit("year").alias("field"), "value", "rows")
    )


def non_ascii_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-ASCII character in the name fields with counts and its fold."""
    rows = _distinct(spark, tables_dir, "name_first_middle", "name_last")
    chars = F.concat(
        F.regexp_extract_all(
            F.coalesce(F.col("name_first_middle"), F.lit("")), F.lit(r"[^\x00-\x7F]"), 0
        ),
        F.regexp_extract_all(F.coalesce(F.col("name_last"), F.lit("")), F.lit(r"[^\x00-\x7F]"), 0),
    )
    exploded = rows.select("row_id", F.explode(chars).alias("ch"))
    counted = exploded.groupBy("ch").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("row_id").alias("rows")
    )
    return counted.select(
        F.ascii("ch").cast("int").alias("code_point"),
        "ch",
        "occurrences",
        "rows",
        text.ascii_fold("ch").alias("folds_to"),
    )


def _words(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    rows = _distinct(spark, tables_dir, "name_first_middle", *cols)
    return rows.select(
        "row_id",
        *cols,
        variants.given_words(text.clean_name("name_first_middle")).alias("words"),
    )


def given_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned given word: rows holding it, rows starting with it, occurrences."""
    words = _words(spark, tables_dir).select("row_id", F.posexplode("words").alias("pos", "word"))
    return words.groupBy("word").agg(
        F.countDistinct("row_id").alias("rows"),
        F.count_if(F.col("pos") == 0).alias("as_first"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def given_word_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation, how many rows have 0, 1, 2... given words."""
    words = _words(spark, tables_dir, "org_code")
    return words.groupBy("org_code", F.size("words").cast("int").alias("n_words")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def top_family_names(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most common cleaned family names of each organisation."""
    rows = _distinct(spark, tables_dir, "org_code", "name_last")
    family = text.clean_name("name_last", keep_spaces=False)
    counts = (
        rows.select("org_code", family.alias("family"))
        .where(F.col("family") != "")
        .groupBy("org_code", "family")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    best = top_k_per_group(counts, ["org_code"], [F.desc("rows"), F.asc("family")], top)
    return best.select("org_code", "rank", "family", "rows")


# Reference SQL (DuckDB) for the birth-field reject lists and distribution.
MONTH_REJECTS_SQL = f"""
SELECT mob, count(*) AS rows
FROM (SELECT DISTINCT row_id, mob FROM person_rows)
WHERE ({cleaning._range_sql('mob', 1, 12)}) = ''
GROUP BY mob
"""

YEAR_REJECTS_SQL = f"""
SELECT yob, CASE WHEN {cleaning._parse_sql('yob')} IS NULL THEN 'not_integer' ELSE 'out_of_range' END AS reason,
       count(*) AS rows
FROM (SELECT DISTINCT row_id, yob FROM person_rows)
WHERE ({cleaning._range_sql('yob', 1902, 2010)}) = ''
GROUP BY yob, reason
"""

BIRTH_VALUE_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT row_id, {cleaning._range_sql('mob', 1, 12)} AS month,
                  {cleaning._range_sql('yob', 1902, 2010)} AS year FROM person_rows)
SELECT 'month' AS field, month AS value, count(*) AS rows FROM d GROUP BY month
UNION ALL
SELECT 'year', year, count(*) FROM d GROUP BY year
"""

GIVEN_WORD_COUNT_PROFILE_SQL = f"""
WITH w AS (SELECT DISTINCT row_id, org_code, {cleaning._words_sql('name_first_middle')} AS words
           FROM person_rows)
SELECT org_code, CAST(len(words) AS INTEGER) AS n_words, count(*) AS rows FROM w GROUP BY 1, 2
"""

TOP_FAMILY_NAMES_SQL = f"""
WITH d AS (SELECT DISTINCT row_id, org_code,
                  replace({cleaning._clean_sql('name_last')}, ' ', '') AS family FROM person_rows),
c AS (SELECT org_code, family, count(*) AS rows FROM d WHERE family <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY org_code ORDER BY rows DESC, family) AS INTEGER) AS rank
      FROM c)
SELECT org_code, rank, family, rows FROM r WHERE rank <= 10
"""

BLANK_PROFILE_SQL = (
    "WITH s AS (" + cleaning.standardized_rows_sql("(SELECT DISTINCT * FROM person_rows)") + ")\n"
    + "\nUNION ALL\n".join(
        f'SELECT org_code, \'{c}\' AS "column", count(*) AS rows,'
        f" count(*) FILTER (WHERE {c} = '') AS blank,"
        f" (count(*) FILTER (WHERE {c} = '')) / count(*) AS blank_share FROM s GROUP BY org_code"
        for c in std.OUTPUT_COLUMNS
    )
)
