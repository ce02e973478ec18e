"""Jobs over a data folder's delivered report files, layouts and region lookup.

Each job takes a session and the folder holding the input tables and returns a DataFrame.
Jobs that write take an optional output root; without one they write into a new folder under
the session's checkpoint folder, which a cluster shares between executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.config import DEFAULT_LAYOUT
from relata.functions.text import (
    nullify_sentinels,
    normalize_locale_number,
    parse_measure,
    strip_footnote_markers,
    strip_whitespace,
)
from relata.operators import deliveries as dlv
from relata.operators import ingest, quality
from relata.operators.validation import malformed_line_report
from relata.plans import pipeline
from relata.plans.consolidated import load_checked_deliveries
from relata.operators.star import build_location_dim
from relata.sources.reports import block_lines, scan_text_lines
from relata.sources.scratch import materialize, scratch_path
from relata.sources.sinks import write_parquet, write_parquet_roundtrip
from relata.sources.tables import (
    PLACE_REGIONS,
    REPORT_FILES,
    REPORT_LAYOUTS,
    WIDE_STATS,
    read_table,
    table_stream_source,
)
from relata.streaming import deliveries as streaming


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORT_FILES)


def _layouts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORT_LAYOUTS)


def _regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PLACE_REGIONS)


def _blocks(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return block_lines(_files(spark, folder), _layouts(spark, folder), keep=keep)


def _silver(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return ingest.report_to_silver(_files(spark, folder), _layouts(spark, folder), keep=keep)


# ---------------------------------------------------------------------------------------------
# Reading and framing


def scan_text_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every delivery with its file and position."""
    return scan_text_lines(_files(spark, folder))


def slice_line_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Only the data-block lines of each delivery that has a layout."""
    return _blocks(spark, folder)


def split_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stripped field of every block line."""
    return ingest.split_fields(_blocks(spark, folder))


def filter_blank_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Block lines whose first field is not empty."""
    return ingest.filter_blank_key(_blocks(spark, folder)).select("file_id", "line_no", "line")


def bind_positional_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen fields of each kept block line, named by position."""
    return ingest.bind_positional_schema(ingest.filter_blank_key(_blocks(spark, folder)))


def clean_measure_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The measure fields of each kept block line parsed as doubles."""
    bound = ingest.bind_positional_schema(ingest.filter_blank_key(_blocks(spark, folder)))
    return ingest.clean_measure_columns(bound)


# ---------------------------------------------------------------------------------------------
# Cell-level cleaning, one row per field


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.raw_field_cells(_blocks(spark, folder))


def _measure_cells(spark: SparkSession, folder: str) -> DataFrame:
    cells = _cells(spark, folder)
    return cells.where((F.col("field_no") >= 1) & (F.col("field_no") < DEFAULT_LAYOUT.width))


def strip_whitespace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw block field without leading and trailing Unicode white space."""
    return _cells(spark, folder).select(
        "file_id", "line_no", "field_no", strip_whitespace("value").alias("value")
    )


def nullify_sentinels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measure fields with the report's missing-value markers turned into null."""
    return _measure_cells(spark, folder).select(
        "file_id", "line_no", "field_no", nullify_sentinels("value").alias("value")
    )


def normalize_locale_number_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measure fields with thousands spaces deleted and decimal commas made points."""
    return _measure_cells(spark, folder).select(
        "file_id",
        "line_no",
        "field_no",
        normalize_locale_number(nullify_sentinels("value")).alias("value"),
    )


def safe_cast_double_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measure fields parsed as doubles; anything unparseable is null."""
    return _measure_cells(spark, folder).select(
        "file_id", "line_no", "field_no", parse_measure("value").alias("value")
    )


def strip_footnote_markers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned name (field 0) of every block line."""
    blocks = _blocks(spark, folder)
    return blocks.select(
        "file_id",
        "line_no",
        strip_footnote_markers(F.substring_index("line", DEFAULT_LAYOUT.delimiter, 1)).alias(
            "location"
        ),
    )


# ---------------------------------------------------------------------------------------------
# Silver and the pipeline


def report_to_silver_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write silver (Parquet, CSV copy, skipped deliveries) and return it read back."""
    root = root or scratch_path(spark, "report-silver")
    path, _ = pipeline.silver_stage(_files(spark, folder), _layouts(spark, folder), root)
    return spark.read.parquet(path)


def sink_parquet_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write silver as Parquet, replacing any earlier copy under ``root``, and read it back."""
    root = root or scratch_path(spark, "silver-parquet")
    return write_parquet_roundtrip(_silver(spark, folder), f"{root}/silver")


def run_report_to_star_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run both stages into ``root`` and return the facts read back."""
    root = root or scratch_path(spark, "report-star")
    result = pipeline.run_report_to_star(
        _files(spark, folder), _layouts(spark, folder), _regions(spark, folder), root
    )
    return pipeline.read_report_facts(spark, result.root)


def layer_row_counts_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run both stages and report the row count of every written layer table."""
    root = root or scratch_path(spark, "report-star")
    pipeline.run_report_to_star(
        _files(spark, folder), _layouts(spark, folder), _regions(spark, folder), root
    )
    return pipeline.layer_row_counts(spark, root)


def location_dim_upsert_job(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store the dimension of the supplied rows, then merge the report deliveries' new names
    into it (twice: the second merge changes nothing)."""
    root = root or scratch_path(spark, "location-dim")
    store = f"{root}/dim_location"
    wide = read_table(spark, folder, WIDE_STATS)
    write_parquet(build_location_dim(wide, _regions(spark, folder)), store)
    silver = _silver(spark, folder)
    pipeline.merge_location_dim(store, silver, _regions(spark, folder))
    return pipeline.merge_location_dim(store, silver, _regions(spark, folder))


def unparsed_cell_quarantine_job(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write silver and, beside it, the measure cells that are present but not numbers; return
    these cells."""
    root = root or scratch_path(spark, "quarantine")
    pipeline.silver_with_quarantine(_files(spark, folder), _layouts(spark, folder), root)
    return spark.read.parquet(f"{root}/silver/quarantined_cells")


# ---------------------------------------------------------------------------------------------
# Validation


def report_total_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery's published total row against the sum of its location rows."""
    return quality.reconcile_report_totals(_silver(spark, folder))


def layout_validation_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep deliveries whose layout does not fit their text out of silver; return them with the
    first failing check."""
    root = root or scratch_path(spark, "checked-silver")
    load_checked_deliveries(_files(spark, folder), _layouts(spark, folder), root)
    return spark.read.parquet(f"{root}/silver/failed_deliveries")


def malformed_line_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Named block lines whose field count is not sixteen."""
    return malformed_line_report(_blocks(spark, folder))


# ---------------------------------------------------------------------------------------------
# Deliveries and editions


def redelivery_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that repeat an earlier delivery of the same path byte for byte."""
    return dlv.redelivery_dedup(_files(spark, folder))


def latest_delivery_per_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivery of every path, with the number of deliveries."""
    return dlv.latest_delivery_per_file(_files(spark, folder))


def late_delivery_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that arrived after a newer edition from the same agency."""
    return dlv.late_delivery_report(_files(spark, folder), _layouts(spark, folder))


def agency_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency: deliveries, paths, editions, locations and delivery period."""
    files, layouts = _files(spark, folder), _layouts(spark, folder)
    silver = ingest.report_to_silver(files, layouts, keep=["agency"])
    return dlv.agency_coverage(files, layouts, silver)


def distinct_locations_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct locations each agency has reported."""
    return dlv.distinct_locations_approx(_silver(spark, folder, keep=["agency"]))


def edition_revision_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values an agency's next edition revised for the same location, metric and year."""
    return dlv.edition_revision_diff(_silver(spark, folder, keep=["agency", "received_at"]))


def _newest(spark: SparkSession, folder: str) -> DataFrame:
    return dlv.newest_values(_silver(spark, folder, keep=["agency", "received_at"]))


def incremental_star_upsert_job(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cutoff: str = "2022-01-01 00:00:00",
) -> DataFrame:
    """Merge the deliveries into a newest-value table in two steps: those received before
    ``cutoff``, then the others."""
    root = root or scratch_path(spark, "newest-values")
    store = f"{root}/newest_values"
    # Silver is parsed once and written; both merges read the written rows.
    silver = materialize(_silver(spark, folder, keep=["agency", "received_at"]), "silver")
    early = F.coalesce(F.col("received_at") < F.to_timestamp(F.lit(cutoff)), F.lit(False))
    pipeline.merge_newest_values(store, silver.where(early))
    merged = pipeline.merge_newest_values(store, silver.where(~early))
    return merged.select("agency", "location", "metric_code", "year", "value", "file_id")


def national_series_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each agency's national total per metric and year from its newest edition."""
    return dlv.national_series_by_year(_newest(spark, folder))


def year_over_year_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each agency's change per location and metric against the year before."""
    return dlv.year_over_year_change(_newest(spark, folder))


def agency_disagreement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Locations, metrics and years where agencies publish different values."""
    return dlv.agency_disagreement(_newest(spark, folder))


def latest_rate_leaders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency, the five locations with the highest newest rate in its latest year."""
    return dlv.latest_rate_leaders(_newest(spark, folder))


def region_totals_by_agency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the streaming regional totals: newest values summed per agency, region
    and year."""
    return dlv.region_totals_by_agency(_newest(spark, folder), _regions(spark, folder))


# ---------------------------------------------------------------------------------------------
# Streaming


def report_stream_ingest_job(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream the deliveries into silver (run twice: the rerun resumes from the checkpoint and
    adds nothing) and return the silver table read back."""
    root = root or scratch_path(spark, "silver-stream")
    source = table_stream_source(folder, REPORT_FILES)
    for _ in range(2):
        streaming.ingest_report_stream(
            spark,
            source,
            _layouts(spark, folder),
            f"{root}/silver",
            f"{root}/skipped_deliveries",
            f"{root}/checkpoint",
        )
    return spark.read.parquet(f"{root}/silver")


def streaming_region_totals_job(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Keep regional totals current over the delivery stream; return the final totals."""
    root = root or scratch_path(spark, "totals-stream")
    streaming.stream_region_totals(
        spark,
        table_stream_source(folder, REPORT_FILES),
        _layouts(spark, folder),
        _regions(spark, folder),
        f"{root}/newest_values",
        f"{root}/region_totals",
        f"{root}/checkpoint",
    )
    totals = spark.read.schema(
        "region string, year int, total_mvi_deaths double, agency string"
    ).parquet(f"{root}/region_totals")
    return totals.select("agency", "region", "year", "total_mvi_deaths")
