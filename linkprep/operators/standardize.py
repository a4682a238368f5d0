"""The standardization of person rows into the ready-to-hash table.

The whole job is ``scan -> project -> left join (lookup) -> project``: every
input row yields exactly one output row, no row is filtered, and the person
table is never shuffled when the lookup is broadcast.  Each step is a
``DataFrame -> DataFrame`` function so callers can compose them with
``DataFrame.transform``; ``standardize`` chains them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkprep.functions import numbers, text, variants
from linkprep.sources.nicknames import LookupPlan, plan_lookup

# The four raw input columns every person table must carry.
REQUIRED_INPUTS = ("name_first_middle", "name_last", "mob", "yob")

# The twelve derived output columns, in their documented order.
OUTPUT_COLUMNS = (
    "given",
    "family",
    "month",
    "year",
    "complete",
    "given_nickname",
    "given_first_word",
    "given_middle_initial",
    "given_all_but_first",
    "given_all_but_final",
    "given_final_initial",
    "given_final_word",
)

_WORDS = "__given_words"
_LOOKUP_KEY = "__nick_raw"
_LOOKUP_GROUP = "__nick_group"


class InputContractError(ValueError):
    """The input table lacks a required column or clashes with an output."""


def missing_inputs(columns: list[str]) -> list[str]:
    """Required input names absent from ``columns`` (exact, case-sensitive)."""
    present = set(columns)
    return [c for c in REQUIRED_INPUTS if c not in present]


def output_collisions(columns: list[str]) -> list[str]:
    """Input names equal, ignoring case, to one of the 12 output names."""
    outputs = {c.lower() for c in OUTPUT_COLUMNS}
    return [c for c in columns if c.lower() in outputs]


def check_input_columns(df: DataFrame) -> DataFrame:
    """Fail before any work unless the four inputs exist and no column clashes.

    Only the schema is inspected; no Spark job runs.
    """
    missing = missing_inputs(df.columns)
    if missing:
        raise InputContractError(f"missing required input columns: {', '.join(missing)}")
    clashes = output_collisions(df.columns)
    if clashes:
        raise InputContractError(
            f"input columns would be overwritten by outputs: {', '.join(clashes)}"
        )
    return df


def passthrough_columns(df: DataFrame) -> list[str]:
    """Every column other than the four raw inputs, in input order."""
    return [c for c in df.columns if c not in REQUIRED_INPUTS]


def normalize_fields(
    df: DataFrame, year_bounds: tuple[int, int] = numbers.YEAR_BOUNDS
) -> DataFrame:
    """Replace the four inputs by ``given, family, month, year``.

    Names are cleaned to lower-case ASCII letters and spaces (spaces kept at
    this stage); month and year are range-checked integers as text.
    """
    return df.select(
        *passthrough_columns(df),
        text.clean_name(F.col("name_first_middle")).alias("given"),
        text.clean_name(F.col("name_last")).alias("family"),
        numbers.clean_month(F.col("mob")).alias("month"),
        numbers.clean_year(F.col("yob"), year_bounds).alias("year"),
    )


def add_name_variants(df: DataFrame) -> DataFrame:
    """Add the given-name variants and ``complete`` from ``given``/``family``.

    The word split is computed once in its own projection and reused.
    """
    others = [c for c in df.columns if c != _WORDS]
    with_words = df.select(*others, variants.given_words(F.col("given")).alias(_WORDS))
    w = F.col(_WORDS)
    return with_words.select(
        *others,
        variants.first_word(w).alias("given_first_word"),
        variants.final_word(w).alias("given_final_word"),
        variants.all_but_first(w).alias("given_all_but_first"),
        variants.all_but_final(w).alias("given_all_but_final"),
        variants.complete_name(text.strip_spaces("given"), text.strip_spaces("family")).alias(
            "complete"
        ),
    ).select(
        "*",
        variants.initial("given_all_but_first").alias("given_middle_initial"),
        variants.initial("given_final_word").alias("given_final_initial"),
    )


def lookup_join_side(lookup: LookupPlan | DataFrame) -> DataFrame:
    """The reduced lookup renamed for joining, broadcast when proven small."""
    if isinstance(lookup, LookupPlan):
        table, small = lookup.table, lookup.broadcast
    else:
        table, small = lookup, False
    side = table.select(
        F.col("raw_name").alias(_LOOKUP_KEY), F.col("name_group").alias(_LOOKUP_GROUP)
    )
    return F.broadcast(side) if small else side


def assign_nicknames(
    df: DataFrame, lookup: LookupPlan | DataFrame, first_word_col: str = "given_first_word"
) -> DataFrame:
    """Add ``given_nickname``: the lookup group of the first word, else the word.

    The match is exact and one hop only.  ``lookup`` must already hold one
    row per raw_name (see ``read_nicknames``), so the left join never adds
    rows.  A ``LookupPlan`` that was proven small is broadcast; otherwise the
    join shuffles and adaptive execution splits skewed keys.
    """
    side = lookup_join_side(lookup)
    joined = df.join(side, F.col(first_word_col) == F.col(_LOOKUP_KEY), "left")
    nickname = text.strip_spaces(F.coalesce(F.col(_LOOKUP_GROUP), F.col(first_word_col)))
    return joined.select(*df.columns, nickname.alias("given_nickname"))


def strip_output_spaces(df: DataFrame) -> DataFrame:
    """Remove every space from the derived columns, never from passthrough ones."""
    derived = set(OUTPUT_COLUMNS)
    return df.select(
        *[text.strip_spaces(c).alias(c) if c in derived else F.col(c) for c in df.columns]
    )


def output_layout(df: DataFrame) -> DataFrame:
    """Fill derived columns with '' and order all columns by code point."""
    missing = [c for c in OUTPUT_COLUMNS if c not in df.columns]
    if missing:
        raise InputContractError(f"derived columns were not produced: {', '.join(missing)}")
    derived = set(OUTPUT_COLUMNS)
    cols: dict[str, Column] = {
        c: (F.coalesce(F.col(c), F.lit("")) if c in derived else F.col(c)) for c in df.columns
    }
    return df.select(*[cols[c].alias(c) for c in sorted(cols)])


def standardize(
    df: DataFrame,
    lookup: LookupPlan | DataFrame,
    year_bounds: tuple[int, int] = numbers.YEAR_BOUNDS,
) -> DataFrame:
    """Turn a person table into the ready-to-hash table, one row per row.

    Checks the input schema first, then normalizes, derives variants,
    assigns nickname groups, strips spaces from derived columns and lays out
    the columns in code point order with every passthrough column kept.
    """
    return (
        check_input_columns(df)
        .transform(lambda d: normalize_fields(d, year_bounds))
        .transform(add_name_variants)
        .transform(lambda d: assign_nicknames(d, lookup))
        .transform(strip_output_spaces)
        .transform(output_layout)
    )


def prepared_lookup(name_groups: DataFrame) -> LookupPlan:
    """Reduce and size a lookup table for ``standardize``."""
    return plan_lookup(name_groups)
