"""Cell-level cleaning functions on edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relata.functions import (
    format_value_label,
    is_total,
    nullify_sentinels,
    normalize_locale_number,
    parse_measure,
    safe_cast_double,
    strip_footnote_markers,
    strip_whitespace,
)
from relata.functions.text import nan_to_null, parse_measures
from relata.config import NULL_TOKENS
from relata.sources.reports import split_lines

NBSP = "\u00a0"

NUMBER_CASES = [
    ("12 345", 12345.0),
    ("1 234 567,8", 1234567.8),
    ("7,25", 7.25),
    ("-3,5", -3.5),
    ("+5", 5.0),
    (".5", 0.5),
    ("5.", 5.0),
    ("1e3", 1000.0),
    ("\t9" + NBSP, 9.0),
    ("1" + NBSP + "234", None),
    ("1.234", 1.234),
    (None, None),
    ("", None),
    ("-", None),
    ("(-)", None),
    ("NaN", None),
    ("None", None),
    ("1.234,5", None),
    ("12 (3)", None),
    ("5%", None),
    ("...", None),
    ("1d", None),
    ("1f", None),
    ("0x1p3", None),
    ("nan", None),
    ("inf", None),
    ("1_000", None),
    ("١٢", None),
]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "c string")
    return df.select(expr(F.col("c")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", NUMBER_CASES)
def test_parse_measure(spark, text, expected):
    assert _one(spark, text, parse_measure) == expected


def test_parse_measure_batch(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "c string")
    got = [r["r"] for r in df.select(parse_measure("c").alias("r")).collect()]
    assert got == [e for _, e in NUMBER_CASES]


NAME_CASES = [
    ("A (4)", "A"),
    ("A" + NBSP + "(4)", "A"),
    ("A (1)(22)", "A"),
    ("A (1) B", "A B"),
    ("A (x)", "A (x)"),
    ("A (1,2)", "A (1,2)"),
    ("(7)", ""),
    (None, None),
    ("  São Paulo (3)\t", "São Paulo"),
]


@pytest.mark.parametrize("text,expected", NAME_CASES)
def test_strip_footnote_markers(spark, text, expected):
    assert _one(spark, text, strip_footnote_markers) == expected


def test_strip_whitespace_keeps_inner(spark):
    assert _one(spark, "\t a" + NBSP + " b  " + NBSP, strip_whitespace) == "a" + NBSP + " b"


def test_sentinels_and_separators(spark):
    assert _one(spark, " - ", nullify_sentinels) is None
    assert _one(spark, "...", nullify_sentinels) == "..."
    assert _one(spark, "nan", nullify_sentinels) == "nan"
    assert _one(spark, "1 234 567,8", normalize_locale_number) == "1234567.8"
    assert _one(spark, "1.234,5", normalize_locale_number) == "1.234.5"
    assert _one(spark, "1.234.5", safe_cast_double) is None


def test_labels_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.25,), (2.5,), (-2.5,), (42.5,), (19362.0,), (None,)], "v double")
    one = [r["l"] for r in df.select(format_value_label("v", 1).alias("l")).collect()]
    zero = [r["l"] for r in df.select(format_value_label("v", 0).alias("l")).collect()]
    assert one == ["0.3", "2.5", "-2.5", "42.5", "19362.0", None]
    assert zero == ["0", "3", "-3", "43", "19362", None]


def test_is_total_exact(spark):
    df = spark.createDataFrame([("Total Nacional",), ("TOTAL NACIONAL",), (None,)], "n string")
    got = [r["t"] for r in df.select(is_total("n", "Total Nacional").alias("t")).collect()]
    assert got == [True, False, False]


def test_labels_never_use_an_exponent(spark):
    df = spark.createDataFrame([(1e10,), (1e-7,), (-0.04,), (1e20,)], "v double")
    got = [tuple(r) for r in df.select(format_value_label("v", 1), format_value_label("v", 0)).collect()]
    assert got == [
        ("10000000000.0", "10000000000"),
        ("0.0", "0"),
        ("0.0", "0"),
        ("100000000000000000000.0", "100000000000000000000"),
    ]


def test_cells_of_a_line_parse_like_single_cells(spark):
    # Made up for the test: padded, missing and broken numbers.
    cells = ["1 234", "19,5", "-3,6", "", "-", "...", "(-)", "NaN", "\t7\xa0", "　 8 \t", "1\t2", "1.234,5", "5%", "1d", "1e3", "0x1p3", "Infinity", ".5", "5.", "+4", "", "\t", "999"]
    rows = spark.createDataFrame([(cells,), (cells[:3],), (["-"],), ([""],), (["", ""],)], "c array<string>")
    for tokens in (NULL_TOKENS, ("999", "19,5")):
        one = F.transform("c", lambda c: parse_measure(c, tokens))
        all_ = F.transform(parse_measures(F.col("c"), tokens), lambda v: nan_to_null(v))
        for row in rows.select(one.alias("one"), all_.alias("all")).collect():
            assert row["all"] == row["one"]


def test_lines_end_at_every_kind_of_line_end(spark):
    # Made up for the test.
    cases = {"": [], "\n": [""], "a": ["a"], "a\r\n": ["a"], "a\r\rb\r\n\nc\n\r": ["a", "", "b", "", "c", ""], "\n\n": ["", ""], None: None}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "t string, want array<string>")
    for row in rows.select("want", split_lines(F.col("t")).alias("got")).collect():
        assert row["got"] == row["want"]
