"""Bronze to silver: data-block lines to typed wide rows.

The steps follow the cleaning order of the reports: split each block line at the literal
delimiter, strip every field, drop lines without a name, bind the first fields to names by
position, then parse names and measures. Each step is a narrow projection, so the chain fuses
into the stage that decodes the bodies.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.config import DEFAULT_LAYOUT, ReportLayout
from relata.functions.text import (
    computed_once,
    nan_to_null,
    nullify_sentinels,
    parse_measure,
    parse_measure_lines,
    parse_measures,
    strip_footnote_markers,
    strip_whitespace,
)
from relata.sources.reports import block_lines, deliveries_without_layout


def raw_fields(line: Column, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """All fields of a line, split at every delimiter (quotes ignored), not yet stripped."""
    return F.split(line, re.escape(layout.delimiter), -1)


def stripped_fields(line: Column, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """All fields of a line, each stripped of Unicode white space; empty fields stay."""
    return F.transform(raw_fields(line, layout), lambda f: strip_whitespace(f))


def split_fields(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per stripped field of every line: file_id, line_no, field_no (from 0), field."""
    return lines.select(
        "file_id",
        "line_no",
        F.posexplode(stripped_fields(F.col("line"), layout)).alias("field_no", "field"),
    )


def raw_field_cells(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per raw (unstripped) field: file_id, line_no, field_no, value."""
    return lines.select(
        "file_id",
        "line_no",
        F.posexplode(raw_fields(F.col("line"), layout)).alias("field_no", "value"),
    )


def first_field(line: Column, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """The stripped text before the first delimiter, or the whole stripped line."""
    return strip_whitespace(F.substring_index(line, layout.delimiter, 1))


def filter_blank_key(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Drop lines whose first field is empty after stripping (spacers, unnamed lines)."""
    return lines.where(first_field(F.col("line"), layout) != "")


def bind_positional_schema(
    lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT, keep: list[str] | None = None
) -> DataFrame:
    """Name the first ``layout.width`` stripped fields of each line by position, as text.

    Extra fields are cut and missing ones are null (``get`` never fails on a short array).
    ``keep`` lists columns of ``lines`` carried along besides file_id and line_no.
    """
    keep = keep or []
    split = lines.select("file_id", "line_no", *keep, raw_fields(F.col("line"), layout).alias("_f"))
    return split.select(
        "file_id",
        "line_no",
        *keep,
        *[
            strip_whitespace(F.get(F.col("_f"), i)).alias(name)
            for i, name in enumerate(layout.field_names)
        ],
    )


def clean_measure_columns(
    bound: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT, keep: list[str] | None = None
) -> DataFrame:
    """Parse every measure column of bound lines as a double; failures become null."""
    keep = keep or []
    return bound.select(
        "file_id",
        "line_no",
        *keep,
        *[
            parse_measure(F.col(c), layout.null_tokens, stripped=True).alias(c)
            for c in layout.measure_columns
        ],
    )


SILVER_KEYS = ["file_id", "source_file", "line_no", "year_prev", "year_curr"]


def silver_columns(layout: ReportLayout = DEFAULT_LAYOUT) -> list[str]:
    return SILVER_KEYS + ["location"] + layout.measure_columns


def parse_block_lines(
    lines: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    keep: list[str] | None = None,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Block lines (with source_file, year_prev, year_curr) to typed silver rows.

    With ``measures`` only these measure columns are parsed and returned.
    """
    keep = keep or []
    columns = [c for c in layout.measure_columns if measures is None or c in measures]
    carried = ["file_id", "line_no", "source_file", "year_prev", "year_curr", *keep]
    line = F.col("line")
    # A line without further fields has an end of its own: nothing follows it.
    after_name = F.substr(line, F.locate(layout.delimiter, F.concat(line, F.lit(layout.delimiter))) + len(layout.delimiter))
    if measures is None:
        parsed_measures = parse_measure_lines(F.replace(after_name, F.lit(layout.delimiter), F.lit("\n")), layout.null_tokens)
    else:
        places = [layout.field_names.index(c) for c in columns]
        wanted = computed_once(raw_fields(line, layout), lambda f: F.array(*[F.get(f, F.lit(i)) for i in places]))
        parsed_measures = parse_measures(wanted, layout.null_tokens)
    parsed = filter_blank_key(lines, layout).select(
        *carried,
        strip_footnote_markers(first_field(line, layout)).alias("location"),
        parsed_measures.alias("_m"),
    )
    return parsed.select(
        *SILVER_KEYS,
        "location",
        *[nan_to_null(F.get("_m", F.lit(i))).alias(c) for i, c in enumerate(columns)],
        *keep,
    )


def report_to_silver(
    report_files: DataFrame,
    report_layouts: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    keep: list[str] | None = None,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Every delivery with a layout to typed wide rows, one per named line of its data block.

    Columns: file_id, source_file, line_no, year_prev, year_curr, location, then
    ``<metric>_prev`` / ``<metric>_curr`` per metric and the variation column. ``keep`` adds
    delivery columns such as ``agency`` or ``received_at`` at the end. ``measures`` limits the measure
    columns to those that a question needs; the others are not parsed.
    """
    keep = keep or []
    lines = block_lines(report_files, report_layouts, keep=["year_prev", "year_curr", *keep])
    return parse_block_lines(lines, layout, keep=keep, measures=measures)


def nullified_cells(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Measure fields (1..width-1) of every line after the missing-value rule, as text."""
    cells = raw_field_cells(lines, layout)
    return cells.where(
        (F.col("field_no") >= 1) & (F.col("field_no") < layout.width)
    ).select(
        "file_id",
        "line_no",
        "field_no",
        nullify_sentinels(F.col("value"), layout.null_tokens).alias("value"),
    )


__all__ = [
    "bind_positional_schema",
    "clean_measure_columns",
    "deliveries_without_layout",
    "filter_blank_key",
    "first_field",
    "nullified_cells",
    "parse_block_lines",
    "raw_field_cells",
    "report_to_silver",
    "silver_columns",
    "split_fields",
    "stripped_fields",
]
