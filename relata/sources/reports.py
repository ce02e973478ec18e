"""Delivered report files as text lines.

A delivery is one row of ``report_files`` with the file's raw bytes in ``body``. Decoding and
line splitting run as native expressions on each row, so every file is handled inside the task
that holds it. The only exchange is the join that brings each body to its layout row (none
when the layouts are broadcast or both tables are bucketed by path). The data block is sliced
out before the lines are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.functions.text import computed_once


def _replace_any(text: Column, old: str, new: str) -> Column:
    """Replace ``old`` where it occurs; looking for it is far cheaper than replacing it."""
    return computed_once(text, lambda t: F.when(t.contains(old), F.replace(t, F.lit(old), F.lit(new))).otherwise(t))


def decode_body(body: Column) -> Column:
    """Bytes to text: invalid UTF-8 dropped, a leading byte-order mark removed.

    ``make_valid_utf8`` replaces each invalid sequence by U+FFFD, which is then deleted; a
    genuine U+FFFD in the file is deleted with them.
    """
    text = _replace_any(F.make_valid_utf8(body.cast("string")), "\ufffd", "")
    return computed_once(text, lambda t: F.when(t.startswith("\ufeff"), F.substr(t, F.lit(2))).otherwise(t))


def split_lines(text: Column) -> Column:
    """Text to an array of lines without their ends, which are CRLF, a lone CR or a lone LF.

    A final line end starts no further line, and empty text gives no lines. Line ends are made
    equal first: a split at one plain character needs no pattern matching.
    """
    even = _replace_any(_replace_any(text, "\r\n", "\n"), "\r", "\n")
    drop_end = lambda lines: F.slice(lines, 1, F.size(lines) - F.when(F.get(lines, F.size(lines) - 1) == "", 1).otherwise(0))
    return computed_once(F.split(even, "\n", -1), drop_end)


def scan_text_lines(report_files: DataFrame) -> DataFrame:
    """One row per line of every delivery: file_id, source_file, line_no (from 0), line."""
    return report_files.select(
        "file_id",
        "source_file",
        F.posexplode(split_lines(decode_body(F.col("body")))).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("long"))


def attach_layouts(report_files: DataFrame, report_layouts: DataFrame) -> DataFrame:
    """Deliveries that have a layout, with its block range and years.

    An inner equi-join on ``source_file``: the layout table has one row per path, so no
    delivery is repeated, and deliveries without a layout drop out (see
    :func:`deliveries_without_layout`).
    """
    layouts = report_layouts.select(
        "source_file", "first_line", "end_line", "year_prev", "year_curr"
    )
    return report_files.join(layouts, "source_file", "inner")


def deliveries_without_layout(report_files: DataFrame, report_layouts: DataFrame) -> DataFrame:
    """Deliveries skipped by block parsing because their path has no layout row."""
    return report_files.select("file_id", "source_file", "agency", "received_at").join(
        report_layouts.select("source_file"), "source_file", "left_anti"
    )


def block_lines(
    report_files: DataFrame,
    report_layouts: DataFrame,
    keep: list[str] | None = None,
) -> DataFrame:
    """The data block of every delivery that has a layout, one row per block line.

    Lines ``first_line <= n < end_line`` of each delivery. The array is sliced before it is
    exploded, so titles and notes never become rows. ``keep`` names extra delivery or layout
    columns to carry along (for example ``agency`` or ``year_curr``).
    """
    return framed_lines(attach_layouts(report_files, report_layouts), keep)


def framed_lines(framed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Block lines of deliveries that carry their own first_line and end_line (see
    :func:`block_lines`)."""
    keep = keep or []
    # Lines are computed once per body in their own projection; the slice then reads them.
    split = framed.select(
        "file_id",
        "source_file",
        "first_line",
        "end_line",
        *keep,
        split_lines(decode_body(F.col("body"))).alias("_lines"),
    )
    lines = F.col("_lines")
    start = F.greatest(F.col("first_line"), F.lit(0))
    length = F.least(F.col("end_line"), F.size(lines)) - start
    block = F.when(length > 0, F.slice(lines, start + 1, length)).otherwise(
        F.array().cast("array<string>")
    )
    exploded = split.select(
        "file_id",
        "source_file",
        *keep,
        start.alias("_start"),
        F.posexplode(block).alias("_pos", "line"),
    )
    return exploded.select(
        "file_id",
        "source_file",
        (F.col("_start") + F.col("_pos")).cast("long").alias("line_no"),
        "line",
        *keep,
    )



def read_delivered_files(
    spark,
    path: str,
    agency_pattern: str = r"/([^/]+)/[^/]+/[^/]+$",
) -> DataFrame:
    """Report files on disk (a folder or a glob) as rows shaped like ``report_files``.

    Uses Spark's ``binaryFile`` source, one row per file, so each file is read by one task and
    never split. ``source_file`` is the full path, ``received_at`` the file's modification
    time, ``agency`` the path part captured by ``agency_pattern`` (by default the folder two
    levels above the file, as in ``.../<agency>/<edition>/<name>.csv``), and ``file_id`` a
    64-bit hash of the path, stable across runs.
    """
    files = spark.read.format("binaryFile").load(path)
    agency = F.regexp_extract(F.col("path"), agency_pattern, 1)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("source_file"),
        F.when(agency != "", agency).alias("agency"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").alias("body"),
    )


def fixed_layout(
    report_files: DataFrame, first_line: int, end_line: int, year_prev: int, year_curr: int
) -> DataFrame:
    """A layout table giving every file the same data block and years, for a report family
    whose block never moves."""
    return report_files.select(
        "source_file",
        F.lit(first_line).cast("int").alias("first_line"),
        F.lit(end_line).cast("int").alias("end_line"),
        F.lit(year_prev).cast("int").alias("year_prev"),
        F.lit(year_curr).cast("int").alias("year_curr"),
    ).distinct()
