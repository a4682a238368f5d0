"""Column -> Column building blocks: text cleaning, integers and name variants."""

from linkprep.functions.numbers import (
    MONTH_BOUNDS,
    YEAR_BOUNDS,
    clean_integer,
    clean_month,
    clean_year,
    parse_integer,
)
from linkprep.functions.text import (
    ascii_fold,
    clean_name,
    fold_table,
    keep_letters,
    strip_spaces,
)
from linkprep.functions.variants import (
    all_but_final,
    all_but_first,
    complete_name,
    final_word,
    first_word,
    given_words,
    initial,
)

__all__ = [
    "MONTH_BOUNDS",
    "YEAR_BOUNDS",
    "all_but_final",
    "all_but_first",
    "ascii_fold",
    "clean_integer",
    "clean_month",
    "clean_name",
    "clean_year",
    "complete_name",
    "final_word",
    "first_word",
    "fold_table",
    "given_words",
    "initial",
    "keep_letters",
    "parse_integer",
    "strip_spaces",
]
