"""Property tests: the Spark cleaning expressions agree with the plain-Python model on random
cell text built from the characters that matter (digits, signs, separators, parentheses,
letters and assorted Unicode white space)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relata.functions import parse_measure, strip_footnote_markers, strip_whitespace
from tests import report_model as model

NUMBER_CHARS = "0123456789 ,.+-eEdfxnaIN()%\t  　١"
NAME_CHARS = "Ab (1)23x,\t  ٢é\n"

SETTINGS = settings(
    max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    rows = df.select("i", expr(F.col("c")).alias("r")).collect()
    return [r.r for r in sorted(rows, key=lambda r: r.i)]


@SETTINGS
@given(st.lists(st.text(alphabet=NUMBER_CHARS, max_size=12), min_size=50, max_size=200))
def test_number_parse_matches_model(spark, cells):
    cells = cells + ["-", "(-)", "NaN", "None", "", "1 234,5", "+.5e-3"]
    assert _apply(spark, cells, parse_measure) == [model.parse_number(c) for c in cells]


@SETTINGS
@given(st.lists(st.text(alphabet=NAME_CHARS, max_size=16), min_size=50, max_size=200))
def test_name_cleaning_matches_model(spark, names):
    assert _apply(spark, names, strip_footnote_markers) == [model.clean_name(n) for n in names]


@SETTINGS
@given(st.lists(st.text(alphabet=NAME_CHARS + "\x1c\x85 ​", max_size=10), min_size=50, max_size=200))
def test_strip_matches_python(spark, texts):
    assert _apply(spark, texts, strip_whitespace) == [t.strip() for t in texts]
