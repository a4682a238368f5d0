"""Name text cleaning: folding, letter filtering and their laws."""

from __future__ import annotations

import random
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkprep.functions import text

FOLD_CASES = [
    ("Émilia", "Emilia"),
    ("Ñandú", "Nandu"),
    ("ý", "y"),
    ("Straße", "Strasse"),
    ("Æsa œuvre", "AEsa oeuvre"),
    ("Þór ðe", "THor de"),
    ("Đorđe", "Dorde"),
    ("Øyvind søren", "Oyvind soren"),
    ("Łukasz ł", "Lukasz l"),
    ("ı", "i"),
    ("a b", "a b"),
    ("é", "e"),
    ("smile \U0001F600!", "smile !"),
    ("Dr. Bob-2\t", "Dr. Bob-2\t"),
    ("", ""),
    (None, ""),
]

#: What is left of a character between two words.
SEPARATORS = {" ": " ", "  ": "  ", "-": "", "'": "", ".": "", "\t": "", "\n": "", "7": "", "_": "", "\u00a0": " ", "\u3000": " ", "\u200d": "", "\u0301": ""}


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()
    return [r.o for r in out]


def test_fold_cases(spark):
    got = _run(spark, [v for v, _ in FOLD_CASES], text.ascii_fold)
    assert got == [e for _, e in FOLD_CASES]


def test_separators_between_words(spark):
    """Only spaces part words, in whatever case the letters are."""
    chosen = random.Random(1)
    word = lambda: "".join(chosen.choices("bdgklmnpaeiou", k=5))
    cases = [(one + separator + other, one + left + other) for separator, left in SEPARATORS.items() for one, other in [(word(), word())]]
    for change in (str.lower, str.upper, str.title):
        assert _run(spark, [change(raw) for raw, _ in cases], text.clean_name) == [clean for _, clean in cases]


def test_keep_letters_drops_accents_without_fold(spark):
    got = _run(spark, ["Zoë Ann-Lee", "A B", "x  y "], text.keep_letters)
    assert got == ["zo annlee", "ab", "x  y "]


def test_greek_and_cyrillic_romanize_to_letters(spark):
    got = _run(spark, ["Αλέξανδρος", "Иван Петров"], text.clean_name)
    assert got[0] == "alexandros"
    assert got[1] == "ivan petrov"


def test_fold_table_is_ascii_and_covers_latin_letters():
    table = text.fold_table()
    assert all(all(ord(c) < 128 for c in v) for v in table.values())
    for cp in range(0xC0, 0x180):
        ch = chr(cp)
        if unicodedata.category(ch).startswith("L"):
            assert ch in table, f"{ch!r} U+{cp:04X} has no fold"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=60))
def test_clean_laws(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select(
        "i",
        "v",
        text.ascii_fold("v").alias("f"),
        text.ascii_fold(text.ascii_fold("v")).alias("ff"),
        text.clean_name("v").alias("c"),
        text.clean_name(text.clean_name("v")).alias("cc"),
        text.clean_name(F.upper("v")).alias("cu"),
        text.clean_name(F.lower("v")).alias("cl"),
    ).collect()
    for r in out:
        assert all(ord(ch) < 128 for ch in r.f)
        assert r.ff == r.f
        assert set(r.c) <= set("abcdefghijklmnopqrstuvwxyz ")
        assert r.cc == r.c
        if r.v.isascii():
            assert r.f == r.v
            assert r.cu == r.cl == r.c


def test_spacing_accents_do_not_split_words(spark):
    got = _run(spark, ["Zo¨e", "A´na"], text.clean_name)
    assert got == ["zoe", "ana"]


def test_callers_can_extend_the_fold(spark):
    got = _run(spark, ["ש", "Ωmega"], lambda c: text.clean_name(c, extra={"ש": "sh", "Ω": "O"}))
    assert got == ["sh", "omega"]


def test_every_latin_letter_with_a_mark_keeps_its_base(spark):
    letters = [chr(code) for low, high in ((0xC0, 0x24F), (0x1E00, 0x1EFF)) for code in range(low, high + 1)]
    marked = [each for each in letters if " WITH " in unicodedata.name(each, "") and " LETTER " in unicodedata.name(each, "")]
    named = [each for each in marked if len(unicodedata.name(each).split(" LETTER ")[1].split(" WITH ")[0]) <= 2]
    rows = [(i, each, unicodedata.normalize("NFD", each)) for i, each in enumerate(named)]
    df = spark.createDataFrame(rows, "i int, composed string, decomposed string")
    for row in df.select("composed", text.clean_name("composed").alias("a"), text.clean_name("decomposed").alias("b")).collect():
        assert row.a and row.a == row.b, row
