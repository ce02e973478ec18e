"""Column expressions that clean report text.

Every function maps a ``Column`` to a ``Column`` built only from Spark's native expressions, so
cleaning stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from relata.config import NULL_TOKENS, NUMBER_PATTERN

# The characters that count as white space when stripping a field: exactly those for which
# Python's str.isspace() is true (ASCII controls 9-13 and 28-31, space, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

# The same characters as one literal set, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A footnote marker: optional white space, then one or more digits in parentheses. Digits are
# Unicode decimal digits, as in Python's re module.
_FOOTNOTE_PATTERN = f"(?U){WHITESPACE_CLASS}*\\(\\d+\\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays.

    A character-set trim over the full white-space set: plain ``F.trim`` only removes ASCII
    spaces, which would leave tabs and no-break spaces behind.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def nullify_sentinels(
    c: Column | str, tokens: Sequence[str] = NULL_TOKENS, stripped: bool = False
) -> Column:
    """Strip the text (unless ``stripped`` says it already is) and turn the report's
    missing-value markers into null."""
    s = _col(c) if stripped else strip_whitespace(c)
    return F.when(~s.isin(*tokens), s)


def normalize_locale_number(c: Column | str) -> Column:
    """Delete ASCII spaces (thousands separators) and turn decimal commas into points."""
    return F.translate(_col(c), ", ", ".")


def safe_cast_double(c: Column | str, pattern: str = NUMBER_PATTERN) -> Column:
    """Parse text as a double when it matches the number grammar, else null; never an error.

    A bare ``try_cast`` would also accept forms such as ``1d``, ``0x1p3`` or ``NaN``.
    """
    s = _col(c)
    return F.when(s.rlike(pattern), s.try_cast("double"))


def parse_measure(
    c: Column | str, tokens: Sequence[str] = NULL_TOKENS, stripped: bool = False
) -> Column:
    """The full cell rule: strip, sentinel test, separator rewrite, guarded parse."""
    return safe_cast_double(normalize_locale_number(nullify_sentinels(c, tokens, stripped)))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def parse_measures(cells: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """:func:`parse_measure_lines` of an array of raw cells without line feeds."""
    return parse_measure_lines(F.array_join(cells, "\n", "-"), tokens)


def parse_measure_lines(cells: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """:func:`parse_measure` of every raw cell of a text with one cell a line, as an array; NaN or
    null stands for null.

    The cells are cleaned as one text, since the same rule spelled out per column makes a generated
    method too large for the JVM to compile. Markers that are no numbers need no test of their own.
    """
    odd = WHITESPACE_CLASS.replace("\\n", "")
    # Spaces go with the thousands separators; other white space needs the slower pattern.
    text = F.when(cells.rlike("[^ -~\n]"), F.regexp_replace(cells, f"(?md)^{odd}+|{odd}+$", "")).otherwise(cells)
    numeric = [re.escape(t) for t in tokens if re.match(NUMBER_PATTERN, t.replace(" ", "").replace(",", "."), re.ASCII)]
    if numeric:
        text = F.regexp_replace(text, f"(?md)^ *(?:{'|'.join(numeric)}) *$", "-")
    number = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit(","), F.lit("."))
    other = f"(?md)^(?!{NUMBER_PATTERN[1:]})[^\n]*"
    return F.split(F.regexp_replace(number, other, "NaN"), "\n", -1).try_cast("array<double>")


def strip_footnote_markers(c: Column | str) -> Column:
    """Remove every ``(digits)`` marker with the white space before it, then strip.

    ``'A (1)(22)'`` gives ``'A'``, ``'A (1) B'`` gives ``'A B'``; ``'A (x)'`` stays. Null stays
    null.
    """
    s = _col(c)
    return strip_whitespace(F.when(s.contains("("), F.regexp_replace(s, _FOOTNOTE_PATTERN, "")).otherwise(s))


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that sums skip it and descending sorts put it last."""
    s = _col(c)
    return F.when(~F.isnan(s), s)


def cast_year_label(c: Column | str) -> Column:
    """The year as plain decimal text, for use as a chart category."""
    return _col(c).cast("string")


def format_value_label(c: Column | str, decimals: int) -> Column:
    """Round half away from zero to ``decimals`` places and write it without exponent.

    Goes through a decimal cast rather than ``format_string``, which writes the text ``null``
    for missing values and rounds the binary value.
    """
    return _col(c).try_cast(f"decimal(38,{decimals})").cast("string")


def is_total(c: Column | str, total_label: str) -> Column:
    """True exactly when the name equals the total label byte for byte; never null."""
    return _col(c).eqNullSafe(F.lit(total_label))
