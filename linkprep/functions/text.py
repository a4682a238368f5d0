"""Name text cleaning as Spark column expressions.

Every function here maps a ``Column`` to a ``Column`` built only from Spark's
own string functions, so the whole cleaning runs inside whole-stage codegen.

The ASCII fold is a character table applied with one ``translate`` (for
characters that become a single ASCII character or nothing) and a short
``replace`` chain (for the few that become several letters, such as
``ß -> ss``).  The table is derived on the driver from Unicode decomposition
over the Latin blocks, plus the hand-written supplement below, and is shipped
to executors as literals inside the plan.
"""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkprep.functions.scripts import romanized

# Latin letters whose ASCII spelling does not follow from Unicode
# decomposition.  These are the conventional transliterations used for
# record linkage (the same spellings as the common ``unidecode`` package).
LATIN_SUPPLEMENT = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "þ": "th", "Þ": "TH",
    "ð": "d", "Ð": "D",
    "đ": "d", "Đ": "D",
    "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L",
    "ı": "i",
    "ħ": "h", "Ħ": "H",
    "ŧ": "t", "Ŧ": "T",
    "ŋ": "ng", "Ŋ": "NG",
    "ĸ": "q",
    "ƒ": "f",
    "ǝ": "e", "Ǝ": "E",
    "ə": "e", "Ə": "E",
}

# Romanization of the Greek alphabet (base letters; accented forms are
# reduced to these by decomposition first).
GREEK_LETTERS = {
    "α": "a", "β": "b", "γ": "g", "δ": "d", "ε": "e", "ζ": "z", "η": "e",
    "θ": "th", "ι": "i", "κ": "k", "λ": "l", "μ": "m", "ν": "n", "ξ": "x",
    "ο": "o", "π": "p", "ρ": "r", "σ": "s", "ς": "s", "τ": "t", "υ": "y",
    "φ": "ph", "χ": "kh", "ψ": "ps", "ω": "o",
}

# Romanization of the Russian Cyrillic alphabet, plus common Ukrainian and
# Serbian letters.
CYRILLIC_LETTERS = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "e",
    "ж": "zh", "з": "z", "и": "i", "й": "i", "к": "k", "л": "l", "м": "m",
    "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u",
    "ф": "f", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch",
    "ъ": "", "ы": "y", "ь": "", "э": "e", "ю": "iu", "я": "ia",
    "є": "ie", "і": "i", "ї": "i", "ґ": "g", "ј": "j", "љ": "lj", "њ": "nj",
    "ћ": "c", "ђ": "dj", "џ": "dz", "ў": "u",
}

# Code point ranges whose characters are folded by decomposition:
# Latin-1 Supplement, Latin Extended-A/B, phonetic letters, Latin Extended Additional,
# General Punctuation spaces and the full-width ASCII forms.
_DECOMPOSED_RANGES = (
    (0x00A0, 0x02AF),
    (0x1E00, 0x1EFF),
    (0x2000, 0x200A),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
    (0xFF01, 0xFF5E),
)
_GREEK_RANGE = (0x0370, 0x03FF)
_CYRILLIC_RANGE = (0x0400, 0x04FF)


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _latin_spelling(letter: str) -> str:
    """ASCII letters for a Latin letter without marks, from the table or its Unicode name."""
    if letter.isascii() or letter in LATIN_SUPPLEMENT:
        return LATIN_SUPPLEMENT.get(letter, letter)
    named = re.match(r"LATIN (CAPITAL|SMALL) LETTER ([A-Z]{1,2}) WITH ", unicodedata.name(letter, ""))
    if not named:
        return ""
    return named[2] if named[1] == "CAPITAL" else named[2].lower()


def _script_spelling(ch: str, letters: dict[str, str]) -> str | None:
    base = _strip_marks(ch)
    lower = base.lower()
    if lower not in letters:
        return None
    spelled = letters[lower]
    if base != lower and spelled:
        # Capital letter: capitalise the romanization ("Ж" -> "Zh").
        spelled = spelled[0].upper() + spelled[1:]
    return spelled


@functools.lru_cache(maxsize=1)
def fold_table() -> dict[str, str]:
    """Return the character -> ASCII spelling table used by ``ascii_fold``.

    Characters not in the table and not ASCII are removed by the fold.
    """
    table: dict[str, str] = {}
    for lo, hi in _DECOMPOSED_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            category = unicodedata.category(ch)
            base = _strip_marks(ch)
            if category == "Zs":
                # Every kind of space becomes a plain space.
                table[ch] = " "
            elif category.startswith("L"):
                # A letter keeps the ASCII letters of its decomposition
                # ("Ŀ" -> "L", "ǆ" -> "dz"); letters without one are in the
                # supplement below or are removed.
                letters = "".join(_latin_spelling(c) for c in base)
                if letters:
                    table[ch] = letters
            elif base.strip() and base.isascii():
                # Full-width forms and superscripts of ASCII characters.
                table[ch] = base
    for lo, hi in (_GREEK_RANGE,):
        for cp in range(lo, hi + 1):
            spelled = _script_spelling(chr(cp), GREEK_LETTERS)
            if spelled is not None:
                table[chr(cp)] = spelled
    for lo, hi in (_CYRILLIC_RANGE,):
        for cp in range(lo, hi + 1):
            spelled = _script_spelling(chr(cp), CYRILLIC_LETTERS)
            if spelled is not None:
                table[chr(cp)] = spelled
    table.update(LATIN_SUPPLEMENT)
    return table


@functools.lru_cache(maxsize=16)
def _fold_plan(
    extra: tuple[tuple[str, str], ...] = (),
    small_only: bool = False,
) -> tuple[tuple[tuple[str, str], ...], str, str, str]:
    """Split the table into multi-letter replacements and one translate map.

    ``small_only`` is for text in lower case: capitals are left out, but their
    spellings hold for small letters that have none of their own.
    """
    table = dict(fold_table())
    for ch, spelled in extra:
        if len(ch) != 1 or not spelled.isascii():
            raise ValueError(f"fold entries map one character to ASCII text: {ch!r} -> {spelled!r}")
        table[ch] = spelled
    if small_only:
        small = {ch: spelled for ch, spelled in table.items() if ch == ch.lower()}
        capitals = {ch.lower(): spelled for ch, spelled in table.items() if len(ch.lower()) == 1}
        table = capitals | small
    expansions = tuple(sorted((k, v) for k, v in table.items() if len(v) > 1))
    singles = sorted((k, v) for k, v in table.items() if len(v) == 1)
    removals = sorted(k for k, v in table.items() if len(v) == 0)
    source = "".join(k for k, _ in singles) + "".join(removals)
    target = "".join(v for _, v in singles)
    expansion_class = "[" + "".join(k for k, _ in expansions) + "]"
    return expansions, source, target, expansion_class


def ascii_fold(col: Column | str, extra: dict[str, str] | None = None) -> Column:
    """Transliterate text to ASCII, character by character.

    ASCII characters are kept as they are (case, digits and punctuation
    included); Latin letters lose their diacritics and keep their case;
    ``ß``, ``æ``, ``œ``, ``þ`` and similar become their conventional
    spellings; letters of other scripts are romanized; no-break and other
    Unicode spaces become a plain space; everything else that is not ASCII
    (combining marks, emoji) is removed.  NULL becomes ''.

    ``extra`` adds or overrides spellings (one character to ASCII text).
    """
    return _folded(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")), extra)


def _folded(c: Column, extra: dict[str, str] | None, small_only: bool = False) -> Column:
    expansions, source, target, expansion_class = _fold_plan(tuple(sorted((extra or {}).items())), small_only)
    given = c
    for k, v in (extra or {}).items():  # before the letters get their usual spelling
        c = F.replace(c, F.lit(k), F.lit(v))
    c = romanized(c)
    expanded = c
    for k, v in expansions:
        expanded = F.replace(expanded, F.lit(k), F.lit(v))
    expanded = F.when(c.rlike(expansion_class), expanded).otherwise(c)
    folded = F.regexp_replace(F.translate(expanded, source, target), r"[^\x00-\x7F]", "")
    # ASCII fast path: byte length equals character length only for ASCII.
    return F.when(F.octet_length(given) == F.length(given), given).otherwise(folded)


def keep_letters(col: Column | str, keep_spaces: bool = True) -> Column:
    """Lower-case text, then delete everything but a-z (and the space).

    No transliteration happens here, so accented letters vanish.  Spaces are
    neither trimmed nor collapsed.  NULL becomes ''.
    """
    c = F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))
    pattern = "[^a-z ]" if keep_spaces else "[^a-z]"
    return F.regexp_replace(F.lower(c), pattern, "")


def clean_name(
    col: Column | str, keep_spaces: bool = True, extra: dict[str, str] | None = None
) -> Column:
    """Fold to ASCII, lower-case and keep only a-z and spaces.

    The text is in lower case before the fold, which halves the generated
    code, unless ``extra`` spells capitals.
    """
    if any(ch != ch.lower() for ch in extra or {}):
        return keep_letters(ascii_fold(col, extra), keep_spaces=keep_spaces)
    c = F.lower(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))
    return keep_letters(_folded(c, extra, small_only=True), keep_spaces=keep_spaces)


def strip_spaces(col: Column | str) -> Column:
    """Remove every plain space from a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(" "), F.lit(""))
