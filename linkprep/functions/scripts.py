"""Writing systems: which letters belong to one, and how names in them are spelled in Latin letters.

Both come from the Unicode data in the ICU library that Spark ships with.  Spellings
are looked up character by character with Spark functions: Hangul syllables by
their number, which encodes their letters, and all others in a table with a row
for each 256 characters.  A cell holds the number of one of about a thousand
spellings.  Signs for vowels in Indic scripts replace the ``a`` that each consonant
brings along.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST, LAST = 0x0530, 0xFFFF  # below are Latin, Greek and Cyrillic letters
HANGUL, VOWELS, FINALS = 0xAC00, 21, 28
#: Characters that may need this lookup: letters and marks between these bounds.
OTHER_SCRIPTS = r"[\x{0530}-\x{1DFF}\x{2C80}-\x{2DFF}\x{3005}-\x{A66F}\x{A6A0}-\x{A71F}\x{A800}-\x{D7FF}\x{F900}-\x{FDFF}\x{FE70}-\x{FEFE}\x{FF66}-\x{FFDC}]"
REPLACES_A = "\ue000"
_KNOWN = 0x100  # cells hold characters from here on


def _icu():
    return SparkContext._active_spark_context._jvm.com.ibm.icu


@functools.lru_cache(1)
def spellings() -> dict[str, str]:
    """The ASCII spelling of every letter and mark that the table covers."""
    chosen = [chr(code) for code in range(FIRST, LAST + 1) if unicodedata.category(chr(code)) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Mn", "Mc") and not HANGUL <= code < HANGUL + 11172]
    latin = _icu().text.Transliterator.getInstance("Any-Latin; Latin-ASCII").transliterate("\n".join(chosen)).split("\n")
    found = {}
    for letter, spelled in zip(chosen, latin):
        plain = "".join(ch for ch in spelled if ch.isascii() and ch.isalpha())
        if spelled.startswith("\u0314") or "SIGN VIRAMA" in unicodedata.name(letter, ""):
            plain = REPLACES_A + plain
        if plain:
            found[letter] = plain
    return found


@functools.lru_cache(1)
def _table() -> tuple[str, str]:
    """The rows of cells, and the spellings that they number."""
    found = spellings()
    distinct = sorted(set(found.values()))
    number = {spelled: chr(_KNOWN + 1 + i) for i, spelled in enumerate(distinct)}
    cells = [number.get(found.get(chr(code), ""), chr(_KNOWN)) for code in range(LAST + 1)]
    rows = ["".join(cells[at : at + 256]) for at in range(0, len(cells), 256)]
    return "|".join("" if set(row) == {chr(_KNOWN)} else row for row in rows), "|".join(["", *distinct])


@functools.lru_cache(1)
def _hangul() -> tuple[str, str, str]:
    """The spellings of first letters, vowels and final letters, from the names of syllables."""
    name = lambda step: unicodedata.name(chr(HANGUL + step)).split()[-1].lower()
    firsts = [name(i * VOWELS * FINALS)[:-1] for i in range(19)]
    vowels = [name((11 * VOWELS + i) * FINALS) for i in range(VOWELS)]  # after the silent first letter
    return "|".join(firsts), "|".join(vowels), "|".join(name(11 * VOWELS * FINALS + i)[1:] for i in range(FINALS))


def _pick(listed: str, place: Column) -> Column:
    return F.get(F.split(F.lit(listed), r"\|"), place)


def romanized(text: Column) -> Column:
    """Spell letters beyond Latin, Greek and Cyrillic in ASCII; all else stays as it is."""
    rows, spelled = _table()
    parts = _hangul()

    def spell(letter: Column) -> Column:
        code = F.ascii(letter)
        step = code - HANGUL
        places = F.floor(step / (VOWELS * FINALS)), F.floor(step % (VOWELS * FINALS) / FINALS), step % FINALS
        syllable = F.concat(*[_pick(part, place.cast("int")) for part, place in zip(parts, places)])
        cell = F.substring(_pick(rows, F.shiftright(code, 8)), code % 256 + 1, F.lit(1))
        known = F.nullif(_pick(spelled, F.ascii(cell) - _KNOWN), F.lit(""))
        return F.when((step >= 0) & (step < 11172), syllable).when((code >= FIRST) & (code <= LAST), F.coalesce(known, letter)).otherwise(letter)

    letters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    joined = F.regexp_replace(F.array_join(F.transform(letters, spell), ""), f"a?{REPLACES_A}", "")
    return F.when(text.rlike(OTHER_SCRIPTS), joined).otherwise(text)


@functools.lru_cache(1)
def letters_by_script() -> list[tuple[str, str]]:
    """Every letter of Unicode with its script; those shared by all scripts are left out."""
    icu, found = _icu(), []
    for number in range(icu.lang.UScript.CODE_LIMIT):
        name = icu.lang.UScript.getName(number)
        if number < 2:  # common and inherited letters
            continue
        letters = icu.text.UnicodeSet().applyIntPropertyValue(icu.lang.UProperty.SCRIPT, number).retainAll(icu.text.UnicodeSet("[:L:]"))
        for i in range(letters.getRangeCount()):
            found += [(chr(code), name) for code in range(letters.getRangeStart(i), letters.getRangeEnd(i) + 1)]
    return found
