"""Lenient integer parsing and range cleaning for month and year of birth.

The grammar accepted by ``parse_integer`` is: optional Unicode white space,
an optional ``+`` or ``-``, decimal digits of any script with single
underscores allowed between digits, optional Unicode white space.  Anything
else (words, decimals, exponents, inner spaces, thousands separators) is
NULL, as is a value outside the BIGINT range.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default inclusive bounds for the cleaned birth fields.
MONTH_BOUNDS = (1, 12)
YEAR_BOUNDS = (1902, 2010)

_INTEGER_TEXT = (
    r"\A\p{IsWhite_Space}*([+-]?\p{Nd}+(?:_\p{Nd}+)*)\p{IsWhite_Space}*\z"
)


@functools.lru_cache(maxsize=1)
def _digit_map() -> tuple[str, str]:
    """All non-ASCII decimal digits and their ASCII values, as translate args."""
    source, target = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def parse_integer(col: Column | str) -> Column:
    """Parse free text as a BIGINT under the lenient grammar, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    token = F.regexp_extract(c, _INTEGER_TEXT, 1)
    source, target = _digit_map()
    ascii_digits = F.replace(F.translate(token, source, target), F.lit("_"), F.lit(""))
    # regexp_extract yields '' for no match (and NULL for NULL input); an
    # empty string never casts, so both end up NULL.
    return ascii_digits.try_cast("bigint")


def clean_integer(col: Column | str, lo: int, hi: int) -> Column:
    """Keep a parsed integer inside the inclusive range [lo, hi] as text.

    The text is rendered from the number (no sign, no leading zeros), so
    ``'01975'`` gives ``'1975'``.  Out of range or unparseable gives ''.
    """
    n = parse_integer(col)
    return F.when(n.between(lo, hi), n.cast("string")).otherwise(F.lit(""))


def clean_month(col: Column | str, bounds: tuple[int, int] = MONTH_BOUNDS) -> Column:
    """Month of birth as an unpadded number 1..12, or ''."""
    return clean_integer(col, *bounds)


def clean_year(col: Column | str, bounds: tuple[int, int] = YEAR_BOUNDS) -> Column:
    """Year of birth inside the configured bounds (1902..2010 by default), or ''."""
    return clean_integer(col, *bounds)
