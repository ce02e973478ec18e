"""Column-level cleaning and formatting functions."""

from relata.functions.text import (
    cast_year_label,
    format_value_label,
    is_total,
    nan_to_null,
    normalize_locale_number,
    nullify_sentinels,
    parse_measure,
    safe_cast_double,
    strip_footnote_markers,
    strip_whitespace,
)

__all__ = [
    "cast_year_label",
    "format_value_label",
    "is_total",
    "nan_to_null",
    "normalize_locale_number",
    "nullify_sentinels",
    "parse_measure",
    "safe_cast_double",
    "strip_footnote_markers",
    "strip_whitespace",
]
