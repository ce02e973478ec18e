"""Finding a report's data block and years in its own text.

Every line is judged on its own; what was found is then brought together per delivery. All lines of
a delivery lie in one task, so a few rows each are shuffled, never the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.config import DEFAULT_LAYOUT, DEFAULT_STAR, ReportLayout, StarDefinition
from relata.functions.text import parse_measure, strip_footnote_markers, strip_whitespace
from relata.operators.ingest import raw_fields
from relata.sources.reports import decode_body, split_lines

YEAR = r"^[0-9]{4}\z"
LAYOUT_COLUMNS = ["first_line", "end_line", "year_prev", "year_curr"]


def detect_layouts(
    report_files: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """file_id, source_file, first_line, end_line, year_prev and year_curr of every delivery.

    The block starts at the first line named like the total row, in any letter case, and ends
    after the last line from there on that holds a number or ``-`` in a measure field. The years
    are the two four-digit fields after the first in the nearest line above the block. What is not
    found is null; without a total row everything is.
    """
    lines = report_files.select(
        "file_id", "source_file", F.posexplode_outer(split_lines(decode_body(F.col("body")))).alias("at", "line")
    )
    fields = lines.select("file_id", "source_file", "at", raw_fields(F.col("line"), layout).alias("fields"))
    measures = F.slice("fields", 2, layout.width - 1)
    number = F.exists(measures, lambda f: (strip_whitespace(f) == "-") | parse_measure(f, layout.null_tokens).isNotNull())
    marked = fields.select(
        "file_id", "source_file", "at",
        (F.lower(strip_footnote_markers(F.get("fields", 0))) == star.total_label.lower()).alias("total"),
        number.alias("number"),
        *[strip_footnote_markers(F.get("fields", i)).alias(name) for i, name in ((1, "prev"), (2, "curr"))],
    )
    dated = F.col("prev").rlike(YEAR) & F.col("curr").rlike(YEAR)
    found = marked.groupBy("file_id", "source_file").agg(
        F.min(F.when(F.col("total"), F.col("at"))).alias("first_line"),
        F.max(F.when(F.col("number"), F.col("at"))).alias("last_number"),
        F.collect_list(F.when(dated, F.struct("at", "prev", "curr"))).alias("dated"),
    )
    years = F.array_max(F.filter("dated", lambda d: d["at"] < F.col("first_line")))
    return found.select(
        "file_id", "source_file", "first_line",
        F.when(F.col("last_number") >= F.col("first_line"), F.col("last_number") + 1).alias("end_line"),
        years["prev"].cast("int").alias("year_prev"),
        years["curr"].cast("int").alias("year_curr"),
    )
