"""Checks of delivered files before and during parsing.

They find deliveries whose layout does not fit their text, block lines with the wrong number of
fields, and measure cells that are present but are not numbers. All are per-row expressions or
one join on the delivery's path; nothing is gathered per file or per agency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.config import DEFAULT_LAYOUT, DEFAULT_STAR, ReportLayout, StarDefinition
from relata.functions.text import computed_once, parse_measure, strip_footnote_markers, strip_whitespace
from relata.sources.reports import decode_body, split_lines


def check_layouts(
    report_files: DataFrame,
    report_layouts: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """Every delivery with its layout and ``problem``: ``no_layout``, ``bad_range``, ``no_total``
    or null when the layout fits.

    ``no_total`` means the block's first line does not name the total row. The first failing
    check in that order counts.
    """
    layouts = report_layouts.select(
        "source_file", "first_line", "end_line", "year_prev", "year_curr", F.lit(True).alias("_has_layout")
    )
    joined = report_files.join(layouts, "source_file", "left")

    def problem(lines: Column) -> Column:
        first = F.get(lines, F.col("first_line"))
        name = strip_footnote_markers(F.substring_index(first, layout.delimiter, 1))
        bad_range = (F.col("first_line") >= F.col("end_line")) | (F.col("end_line") > F.size(lines))
        return F.when(bad_range, F.lit("bad_range")).when(~name.eqNullSafe(F.lit(star.total_label)), F.lit("no_total"))

    found = computed_once(split_lines(decode_body(F.col("body"))), problem)
    found = F.when(F.col("_has_layout").isNull(), F.lit("no_layout")).otherwise(found)
    return joined.withColumn("problem", found).drop("_has_layout")


def layout_validation(
    report_files: DataFrame,
    report_layouts: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """Deliveries whose layout does not fit, with the first failing check of
    :func:`check_layouts`; fitting deliveries give no row."""
    checked = check_layouts(report_files, report_layouts, layout, star)
    return checked.select("file_id", "source_file", "problem").where(F.col("problem").isNotNull())


def line_outcomes(checked: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """What became of every line of deliveries from :func:`check_layouts`: file_id, source_file,
    outcome, lines.

    Lines of a failing delivery all have its problem; it has one row even without lines. Lines of
    others are ``loaded``, ``no_name`` (in the block, but the first field is empty) or
    ``outside_block``. Everything is counted inside the delivery's own row, with no shuffle.
    """
    split = checked.select(
        "file_id", "source_file", "problem", "first_line", "end_line",
        split_lines(decode_body(F.col("body"))).alias("_lines"),
    )
    start = F.greatest("first_line", F.lit(0))
    block = F.slice("_lines", start + 1, F.greatest(F.col("end_line") - start, F.lit(0)))
    named = F.filter(block, lambda line: strip_whitespace(F.substring_index(line, layout.delimiter, 1)) != "")
    counted = split.select(
        "file_id", "source_file", "problem", F.size("_lines").alias("_all"),
        F.when(F.col("problem").isNull(), F.size(block)).alias("_block"),
        F.when(F.col("problem").isNull(), F.size(named)).alias("_named"),
    )
    row = lambda outcome, lines: F.struct(outcome.alias("outcome"), lines.cast("long").alias("lines"))
    passed = F.filter(
        F.array(
            row(F.lit("loaded"), F.col("_named")),
            row(F.lit("no_name"), F.col("_block") - F.col("_named")),
            row(F.lit("outside_block"), F.col("_all") - F.col("_block")),
        ),
        lambda r: r.lines > 0,
    )
    failed = F.array(row(F.col("problem"), F.col("_all")))
    return counted.select(
        "file_id", "source_file", F.inline(F.when(F.col("problem").isNull(), passed).otherwise(failed))
    )


def malformed_line_report(lines: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Named block lines whose field count differs from the layout's width."""
    fields = F.split(F.col("line"), "\\Q" + layout.delimiter + "\\E", -1)
    named = lines.where(strip_whitespace(F.substring_index("line", layout.delimiter, 1)) != "")
    return named.select(
        "file_id", "source_file", "line_no", F.size(fields).cast("int").alias("field_count")
    ).where(F.col("field_count") != layout.width)


def unparsed_cells(bound: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Measure cells of bound lines that are present, not a missing-value marker, and still do
    not parse as a number: file_id, line_no, column_name, raw (the stripped text)."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
            for c in layout.measure_columns
        ]
    )
    exploded = bound.select("file_id", "line_no", F.inline(cells))
    raw = F.col("raw")
    return exploded.where(
        raw.isNotNull() & ~raw.isin(*layout.null_tokens) & parse_measure(raw).isNull()
    )
