"""Column-level cleaning reports over landed person rows.

Each function reads the tables under ``tables_dir`` and returns one row per
distinct ``row_id`` with the named cleaning step applied.  Only the columns
a report needs are projected before the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions import numbers, text, variants
from linkprep.operators import standardize as std
from linkprep.sources.tables import NAME_GROUPS, PERSON_ROWS, distinct_rows, read_table


def _people(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    rows = read_table(spark, tables_dir, PERSON_ROWS)
    return distinct_rows(rows.select("row_id", *cols))


def ascii_fold_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both name fields transliterated to ASCII (case and punctuation kept)."""
    p = _people(spark, tables_dir, "name_first_middle", "name_last")
    return p.select(
        "row_id",
        text.ascii_fold("name_first_middle").alias("given_ascii"),
        text.ascii_fold("name_last").alias("family_ascii"),
    )


def keep_letters_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both name fields lower-cased with all but a-z and space deleted."""
    p = _people(spark, tables_dir, "name_first_middle", "name_last")
    return p.select(
        "row_id",
        text.keep_letters("name_first_middle").alias("given_letters"),
        text.keep_letters("name_last").alias("family_letters"),
    )


def clean_name_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both name fields cleaned: folded, lower-cased, letters and spaces only."""
    p = _people(spark, tables_dir, "name_first_middle", "name_last")
    return p.select(
        "row_id",
        text.clean_name("name_first_middle").alias("given_clean"),
        text.clean_name("name_last").alias("family_clean"),
    )


def normalized_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four inputs cleaned and renamed; names keep their spaces."""
    p = _people(spark, tables_dir, *std.REQUIRED_INPUTS)
    return std.normalize_fields(p)


def stripped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned names with spaces removed, passthrough text left untouched."""
    p = _people(spark, tables_dir, "person_ref", "note", "name_first_middle", "name_last")
    return p.select(
        "row_id",
        "person_ref",
        "note",
        text.strip_spaces(text.clean_name("name_first_middle")).alias("given"),
        text.strip_spaces(text.clean_name("name_last")).alias("family"),
    )


def passthrough_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-input column, unchanged, one row per row_id."""
    rows = read_table(spark, tables_dir, PERSON_ROWS)
    keep = std.passthrough_columns(rows)
    return distinct_rows(rows.select(*keep))


def standardized_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standardized table restricted to one row per row_id."""
    rows = distinct_rows(read_table(spark, tables_dir, PERSON_ROWS))
    lookup = std.prepared_lookup(read_table(spark, tables_dir, NAME_GROUPS))
    return std.standardize(rows, lookup)


def parsed_birth_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and year of birth parsed under the lenient integer grammar."""
    p = _people(spark, tables_dir, "mob", "yob")
    return p.select(
        "row_id",
        numbers.parse_integer("mob").alias("mob_int"),
        numbers.parse_integer("yob").alias("yob_int"),
    )


def year_in_range(
    spark: SparkSession, tables_dir: str, lo: int = 1950, hi: int = 1999
) -> DataFrame:
    """Year of birth kept only inside [lo, hi] (1950..1999 unless given)."""
    p = _people(spark, tables_dir, "yob")
    return p.select("row_id", numbers.clean_integer("yob", lo, hi).alias("value"))


def cleaned_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month of birth cleaned to 1..12 or ''."""
    p = _people(spark, tables_dir, "mob")
    return p.select("row_id", numbers.clean_month("mob").alias("month"))


def cleaned_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year of birth cleaned to 1902..2010 or ''."""
    p = _people(spark, tables_dir, "yob")
    return p.select("row_id", numbers.clean_year("yob").alias("year"))


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _people(spark, tables_dir, "name_first_middle")
    return p.select(
        "row_id", variants.given_words(text.clean_name("name_first_middle")).alias("words")
    )


def given_word_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given names split into words."""
    return _words(spark, tables_dir)


def given_first_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First given word per row."""
    return _words(spark, tables_dir).select(
        "row_id", variants.first_word("words").alias("given_first_word")
    )


def given_final_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final given word per row, only with two or more words."""
    return _words(spark, tables_dir).select(
        "row_id", variants.final_word("words").alias("given_final_word")
    )


def given_all_but_first_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given words after the first, joined."""
    return _words(spark, tables_dir).select(
        "row_id", variants.all_but_first("words").alias("given_all_but_first")
    )


def given_all_but_final_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given words before the last, joined."""
    return _words(spark, tables_dir).select(
        "row_id", variants.all_but_final("words").alias("given_all_but_final")
    )


def given_middle_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial of the second given word."""
    return _words(spark, tables_dir).select(
        "row_id", variants.initial(variants.all_but_first("words")).alias("given_middle_initial")
    )


def given_final_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial of the final given word."""
    return _words(spark, tables_dir).select(
        "row_id", variants.initial(variants.final_word("words")).alias("given_final_initial")
    )


def complete_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given then family name, spaces removed, as one matching string."""
    p = _people(spark, tables_dir, "name_first_middle", "name_last")
    return p.select(
        "row_id",
        variants.complete_name(
            text.clean_name("name_first_middle", keep_spaces=False),
            text.clean_name("name_last", keep_spaces=False),
        ).alias("complete"),
    )


# Reference SQL (DuckDB) for the birth-field reports.  The integer grammar is
# spelled out with the Unicode White_Space characters and decimal digits of
# any script translated to ASCII, exactly as ``parse_integer`` reads them.
_WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DIGITS_FROM, _DIGITS_TO = numbers._digit_map()


def _parse_sql(col: str) -> str:
    token = f"regexp_extract({col}, '^{_WHITE_SPACE}*([+-]?\\p{{Nd}}+(?:_\\p{{Nd}}+)*){_WHITE_SPACE}*$', 1)"
    ascii_digits = f"replace(translate({token}, '{_DIGITS_FROM}', '{_DIGITS_TO}'), '_', '')"
    return f"TRY_CAST(NULLIF({ascii_digits}, '') AS BIGINT)"


def _range_sql(col: str, lo: int, hi: int) -> str:
    parsed = _parse_sql(col)
    return f"CASE WHEN {parsed} BETWEEN {lo} AND {hi} THEN CAST({parsed} AS VARCHAR) ELSE '' END"


PARSED_BIRTH_INTEGERS_SQL = f"""
SELECT DISTINCT row_id, {_parse_sql('mob')} AS mob_int, {_parse_sql('yob')} AS yob_int
FROM person_rows
"""

YEAR_IN_RANGE_SQL = f"SELECT DISTINCT row_id, {_range_sql('yob', 1950, 1999)} AS value FROM person_rows"

CLEANED_MONTHS_SQL = f"SELECT DISTINCT row_id, {_range_sql('mob', 1, 12)} AS month FROM person_rows"

CLEANED_YEARS_SQL = f"SELECT DISTINCT row_id, {_range_sql('yob', 1902, 2010)} AS year FROM person_rows"

KEEP_LETTERS_SQL = """
SELECT DISTINCT row_id,
       regexp_replace(lower(coalesce(name_first_middle, '')), '[^a-z ]', '', 'g') AS given_letters,
       regexp_replace(lower(coalesce(name_last, '')), '[^a-z ]', '', 'g') AS family_letters
FROM person_rows
"""

PASSTHROUGH_SQL = """
SELECT DISTINCT row_id, batch_id, org_code, person_ref, note, extracted_at, loaded_at
FROM person_rows
"""


# Reference SQL (DuckDB) for the name cleaning.  The fold is stated with the
# same character table as ``ascii_fold``; word splitting and the variants
# use DuckDB's own regular expressions and list functions.
def _fold_sql(col: str) -> str:
    expansions, source, target, _ = text._fold_plan()
    expanded = f"coalesce({col}, '')"
    for ch, spelled in expansions:
        expanded = f"replace({expanded}, '{ch}', '{spelled}')"
    src = source.replace("'", "''")
    dst = target.replace("'", "''")
    return f"regexp_replace(translate({expanded}, '{src}', '{dst}'), '[^\\x00-\\x7F]', '', 'g')"


def _clean_sql(col: str) -> str:
    return f"regexp_replace(lower({_fold_sql(col)}), '[^a-z ]', '', 'g')"


def _words_sql(col: str) -> str:
    return f"regexp_extract_all({_clean_sql(col)}, '[a-z]+')"


ASCII_FOLD_SQL = f"""
SELECT DISTINCT row_id, {_fold_sql('name_first_middle')} AS given_ascii,
       {_fold_sql('name_last')} AS family_ascii
FROM person_rows
"""

CLEAN_NAME_SQL = f"""
SELECT DISTINCT row_id, {_clean_sql('name_first_middle')} AS given_clean,
       {_clean_sql('name_last')} AS family_clean
FROM person_rows
"""

COMPLETE_NAME_SQL = f"""
SELECT DISTINCT row_id,
       replace({_clean_sql('name_first_middle')}, ' ', '') || replace({_clean_sql('name_last')}, ' ', '') AS complete
FROM person_rows
"""

_WORDS_CTE = f"""
WITH w AS (SELECT DISTINCT row_id, {_words_sql('name_first_middle')} AS words FROM person_rows)
"""

GIVEN_WORDS_SQL = _WORDS_CTE + "SELECT row_id, words FROM w"

GIVEN_FIRST_WORD_SQL = _WORDS_CTE + "SELECT row_id, coalesce(words[1], '') AS given_first_word FROM w"

GIVEN_FINAL_WORD_SQL = (
    _WORDS_CTE
    + "SELECT row_id, CASE WHEN len(words) > 1 THEN words[len(words)] ELSE '' END AS given_final_word FROM w"
)

GIVEN_ALL_BUT_FIRST_SQL = (
    _WORDS_CTE
    + "SELECT row_id, CASE WHEN len(words) > 1 THEN array_to_string(words[2:], '') ELSE '' END"
    + " AS given_all_but_first FROM w"
)

GIVEN_ALL_BUT_FINAL_SQL = (
    _WORDS_CTE
    + "SELECT row_id, CASE WHEN len(words) > 1 THEN array_to_string(words[1:len(words) - 1], '') ELSE '' END"
    + " AS given_all_but_final FROM w"
)

GIVEN_MIDDLE_INITIAL_SQL = (
    _WORDS_CTE
    + "SELECT row_id, CASE WHEN len(words) > 1 THEN left(words[2], 1) ELSE '' END AS given_middle_initial FROM w"
)

GIVEN_FINAL_INITIAL_SQL = (
    _WORDS_CTE
    + "SELECT row_id, CASE WHEN len(words) > 1 THEN left(words[len(words)], 1) ELSE '' END"
    + " AS given_final_initial FROM w"
)


def standardized_rows_sql(source: str = "person_rows") -> str:
    """DuckDB SQL for the standardized rows of ``source`` (all columns kept)."""
    return f"""
WITH l AS (SELECT coalesce(raw_name, '') AS raw_name,
                  arg_max(coalesce(name_group, ''), entry_no) AS name_group
           FROM name_groups GROUP BY 1),
b AS (SELECT *, {_clean_sql('name_first_middle')} AS __g, {_clean_sql('name_last')} AS __f,
             {_range_sql('mob', 1, 12)} AS month, {_range_sql('yob', 1902, 2010)} AS year
      FROM {source}),
w AS (SELECT *, regexp_extract_all(__g, '[a-z]+') AS __w FROM b),
s AS (SELECT * EXCLUDE (name_first_middle, name_last, mob, yob, __g, __f, __w),
             replace(__g, ' ', '') AS given, replace(__f, ' ', '') AS family,
             replace(__g, ' ', '') || replace(__f, ' ', '') AS complete,
             coalesce(__w[1], '') AS given_first_word,
             CASE WHEN len(__w) > 1 THEN __w[len(__w)] ELSE '' END AS given_final_word,
             CASE WHEN len(__w) > 1 THEN array_to_string(__w[2:], '') ELSE '' END AS given_all_but_first,
             CASE WHEN len(__w) > 1 THEN array_to_string(__w[1:len(__w) - 1], '') ELSE '' END
               AS given_all_but_final,
             CASE WHEN len(__w) > 1 THEN left(__w[2], 1) ELSE '' END AS given_middle_initial,
             CASE WHEN len(__w) > 1 THEN left(__w[len(__w)], 1) ELSE '' END AS given_final_initial
      FROM w)
SELECT s.*, replace(coalesce(l.name_group, s.given_first_word), ' ', '') AS given_nickname
FROM s LEFT JOIN l ON s.given_first_word = l.raw_name
"""


STANDARDIZED_LAYOUT_SQL = standardized_rows_sql("(SELECT DISTINCT * FROM person_rows)")
