"""Cleaning expressions against Python's own string rules, on rows built here."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import text as T
from ledgerloom.operators.ids import arrival
from ledgerloom.schema import FIELD_COLUMNS
from ledgerloom.sources.landing import clean_lines

# Odd values on purpose: Unicode spaces, quotes, tokens, exponents, junk.
ODD = [
    "　 가나 \xa0",
    "\x1c\x1fabc\x1e",
    '"가 ""나"" 다"',
    '""',
    '"',
    "nan",
    " NaN ",
    "-nan",
    "N/A",
    "",
    "   ",
    "1,234",
    "1234.0",
    "1e3",
    "(5)",
    "△1,000",
    "-0.00005",
    "9,007,199,254,740,993",
    "12345678901234567890123456789012345",
    None,
]


def py_clean(v):
    if v is None:
        return None
    s = v.strip()
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        s = s[1:-1].replace('""', '"')
    return None if s in T.MISSING_TOKENS else s


def py_amount(v):
    if v is None:
        return None
    plain = v.replace(",", "")
    import re

    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", plain):
        return None
    try:
        d = Decimal(plain).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if len(d.as_tuple().digits) <= 38 else None


def test_clean_field_matches_python(spark):
    df = spark.createDataFrame([(v,) for v in ODD], "v string")
    got = [r[0] for r in df.select(T.clean_field("v")).collect()]
    assert got == [py_clean(v) for v in ODD]


def test_strip_characters_are_pythons_whitespace():
    assert sorted(T.STRIP_CHARACTERS) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_parse_amount_matches_decimal(spark):
    values = [py_clean(v) for v in ODD]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(T.parse_amount("v")).collect()]
    assert got == [py_amount(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" 　\xa0\t\"a1,.e-n", max_size=8), min_size=1, max_size=20))
def test_clean_field_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(T.clean_field("v")).collect()]
    assert got == [py_clean(v) for v in values]


def test_integer_code_and_unwrap(spark):
    df = spark.createDataFrame([("011",), ("+7",), ("1.0",), ("x1",), (None,)], "v string")
    assert [r[0] for r in df.select(T.integer_code("v")).collect()] == [11, 7, None, None, None]
    codes = spark.createDataFrame([("[000123]",), ("a",), ("ab",)], "v string")
    assert [r[0] for r in codes.select(T.unwrap_stock_code("v")).collect()] == ["000123", "", ""]


def test_like_pattern_folds_ascii_only(spark):
    df = spark.createDataFrame([("K-IFRS",), ("포괄손익계산서 - 연결",), ("x_y",), ("포괄손익계산서 - 별도",)], "v string")
    assert [r[0] for r in df.where(T.like_pattern("v", "%ifrs%")).collect()] == ["K-IFRS"]
    assert [r[0] for r in df.where(T.like_pattern("v", "%포괄손익%연결%")).collect()] == ["포괄손익계산서 - 연결"]
    assert [r[0] for r in df.where(T.like_pattern("v", "x_y")).collect()] == ["x_y"]


def test_sentinel_shows_only_exact_nan(spark):
    df = spark.createDataFrame([("nan",), ("banana",), (None,), ("NaN",), (" nan",)], "v string")
    assert [r[0] for r in df.select(T.null_if_sentinel("v")).collect()] == [None, "banana", None, "NaN", " nan"]
    assert df.select(F.count("*")).first()[0] == 5


def test_cleaning_all_fields_leaves_methods_that_the_jvm_compiles(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes for good, which makes loads several times slower."""
    places = "source_file string, line_no bigint, dir_rank int, year int, batch_no bigint, file_seq bigint"
    raw = spark.createDataFrame([], ", ".join([places, *[f"{c} string" for c in FIELD_COLUMNS]]))
    staged = clean_lines(raw, keep=["file_seq"]).withColumn("arrival", arrival("file_seq", "line_no"))
    staged.withColumn("unread", F.when(T.is_unreadable_amount("amount_text"), F.col("amount_text"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_fields_of_lines_are_cleaned_like_single_texts(spark):
    """White space, quotes and missing tokens at either end, alone and together; all texts are made up."""
    white = ["", " ", "\t", "\u3000", "\u2009", "\x1f", "\x85"]
    inner = ["", "a", "nan", "NULL", '"', '""', '"a"', '"nan"', '" b "', '"say ""x"""', 'a"', '"a', "가 나", "\u3001", "!", "\x7f", "\u200b"]
    texts = [a + x + b for a in white for x in inner for b in white]
    rows = spark.createDataFrame([(x,) for x in [*texts, None]], "raw string")
    got = T.clean_columns(rows.withColumn("field", F.col("raw")), ["field"]).collect()
    assert [r["field"] for r in got] == [py_clean(r["raw"]) for r in got]
