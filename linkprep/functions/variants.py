"""Given-name variants derived from the cleaned given name.

``given_words`` splits a cleaned given name (letters and spaces only) into
its words; the other functions take that word array.  All expressions are
safe under ANSI mode: no out-of-range ``element_at`` and no negative
``slice`` length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def given_words(clean_given: Column | str) -> Column:
    """Maximal runs of letters, in order; blank gives an empty array."""
    return F.regexp_extract_all(F.coalesce(_c(clean_given), F.lit("")), F.lit("[a-z]+"), 0)


def first_word(words: Column | str) -> Column:
    """First word, or '' when there is none."""
    return F.coalesce(F.get(_c(words), 0), F.lit(""))


def final_word(words: Column | str) -> Column:
    """Last word, only when there are two or more words; else ''."""
    w = _c(words)
    return F.when(F.size(w) > 1, F.try_element_at(w, F.lit(-1))).otherwise(F.lit(""))


def all_but_first(words: Column | str) -> Column:
    """Words 2..n joined with no separator; '' with fewer than two words."""
    w = _c(words)
    return F.when(F.size(w) > 1, F.array_join(F.slice(w, 2, F.size(w) - 1), "")).otherwise(
        F.lit("")
    )


def all_but_final(words: Column | str) -> Column:
    """Words 1..n-1 joined with no separator; '' with fewer than two words."""
    w = _c(words)
    return F.when(F.size(w) > 1, F.array_join(F.slice(w, 1, F.size(w) - 1), "")).otherwise(
        F.lit("")
    )


def initial(text: Column | str) -> Column:
    """First character of a text, or ''."""
    return F.substring(F.coalesce(_c(text), F.lit("")), 1, 1)


def complete_name(given: Column | str, family: Column | str) -> Column:
    """Given then family with no separator, NULL-safe."""
    return F.concat(F.coalesce(_c(given), F.lit("")), F.coalesce(_c(family), F.lit("")))
