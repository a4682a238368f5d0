"""Lenient integer parsing and month/year cleaning."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkprep.functions import numbers

# Every month, bare, padded with a zero and between spaces.
VALID_MONTHS = [(form.format(month), str(month)) for month in range(1, 13) for form in ("{}", "0{}", "  {} ")]
# One break of the number grammar or of the range in each.
INVALID_MONTHS = [None, "", "   ", "00", "-3", "27", "7.0", "7e0", "0x7", "7th", "July", "7 8", "__7", "7_", "7;"]

PARSE_CASES = [
    ("012", 12), ("\t010 ", 10), ("+5", 5), ("1_0", 10), ("5.0", None), ("1e1", None),
    ("5\b", None), ("\x005", None), (" 5", 5), ("٥", 5), ("１２", 12), ("00", 0),
    ("-0", 0), ("1__0", None), ("_1", None), ("1_", None), ("0x1A", None), ("1,975", None),
    ("12.", None), ("1 2", None), ("99999999999999999999", None), ("-9223372036854775808", -9223372036854775808),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_month_cases(spark):
    assert _apply(spark, [v for v, _ in VALID_MONTHS], numbers.clean_month) == [e for _, e in VALID_MONTHS]
    assert _apply(spark, INVALID_MONTHS, numbers.clean_month) == [""] * len(INVALID_MONTHS)


def test_parse_integer_grammar(spark):
    got = _apply(spark, [v for v, _ in PARSE_CASES], numbers.parse_integer)
    assert got == [e for _, e in PARSE_CASES]


def test_year_bounds_inclusive(spark):
    values = ["1901", "1902", "2010", "2011", "86", "01986", " 1986 ", "1975.0", "19xx", "1,975", None]
    expected = ["", "1902", "2010", "", "", "1986", "1986", "", "", "", ""]
    assert _apply(spark, values, numbers.clean_year) == expected


def test_clean_integer_custom_range(spark):
    got = _apply(spark, ["1950", "1949", "01975", "1999", "2000"], lambda c: numbers.clean_integer(c, 1950, 1999))
    assert got == ["1950", "", "1975", "1999", ""]
