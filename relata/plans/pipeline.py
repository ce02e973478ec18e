"""The two-stage pipeline over delivered report files, and the merges that keep gold current.

Stage one turns every delivery into silver rows and writes them (Parquet, plus a CSV copy).
Stage two reads silver back, numbers the locations, and writes the location dimension, the
metric dimension and the facts. Each table is overwritten whole, so a rerun after a stopped run
repairs any partly written table, and ids depend only on the data, so a rerun gives the same
ids.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.config import DEFAULT_LAYOUT, DEFAULT_STAR, ReportLayout, StarDefinition
from relata.functions.text import is_total
from relata.operators.deliveries import as_values, delivery_rows, newest_rows
from relata.operators.ingest import (
    bind_positional_schema,
    deliveries_without_layout,
    filter_blank_key,
    parse_block_lines,
    report_to_silver,
)
from relata.operators.star import (
    assign_surrogate_keys,
    build_location_dim,
    distinct_members,
    lookup_region,
    metric_dimension,
    resolve_foreign_keys,
    unpivot_prev_curr,
)
from relata.operators.validation import unparsed_cells
from relata.sources.reports import block_lines
from relata.sources.scratch import materialize
from relata.sources.sinks import (
    FACT_PARTITIONS,
    read_partitioned,
    write_csv,
    write_parquet,
)
from relata.sources.snapshots import merge_snapshot, read_snapshot

SILVER_POSITION = ("source_file", "line_no")

log = logging.getLogger(__name__)


@dataclass
class RunResult:
    """Where a run wrote its tables and how many rows each holds."""

    root: str
    row_counts: dict[str, int]


def silver_stage(
    report_files: DataFrame,
    report_layouts: DataFrame,
    root: str,
    layout: ReportLayout = DEFAULT_LAYOUT,
) -> tuple[str, dict[str, int]]:
    """Write silver (Parquet and CSV copy) and the list of deliveries skipped for lack of a
    layout under ``root``; return the silver Parquet path and row counts."""
    silver = report_to_silver(report_files, report_layouts, layout)
    path = f"{root}/silver/report_rows"
    counts = {"silver": write_parquet(silver, path)}
    spark = report_files.sparkSession
    write_csv(spark.read.parquet(path), f"{root}/silver/report_rows_csv")
    skipped = deliveries_without_layout(report_files, report_layouts)
    counts["skipped_deliveries"] = write_parquet(skipped, f"{root}/silver/skipped_deliveries")
    return path, counts


def silver_with_quarantine(
    report_files: DataFrame,
    report_layouts: DataFrame,
    root: str,
    layout: ReportLayout = DEFAULT_LAYOUT,
) -> RunResult:
    """Write silver under ``root`` and, beside it, every measure cell that is present but no
    number, which silver holds as null.

    Both come from one reading of the bodies. A quarantined cell names its silver row by file_id
    and line_no.
    """
    lines = block_lines(report_files, report_layouts, keep=["year_prev", "year_curr"])
    lines = materialize(filter_blank_key(lines, layout), "block-lines")
    cells = unparsed_cells(bind_positional_schema(lines, layout), layout)
    return RunResult(root, {
        "silver": write_parquet(parse_block_lines(lines, layout), f"{root}/silver/report_rows"),
        "quarantined_cells": write_parquet(cells, f"{root}/silver/quarantined_cells"),
    })


def report_location_dim(
    silver: DataFrame, place_regions: DataFrame, star: StarDefinition = DEFAULT_STAR
) -> DataFrame:
    """Location dimension of report silver: ids by each cleaned name's first
    (source_file, line_no), ties by name."""
    return build_location_dim(silver, place_regions, star, SILVER_POSITION)


def report_facts(
    silver: DataFrame,
    dim_location: DataFrame,
    star: StarDefinition = DEFAULT_STAR,
    position: Sequence[str] = ("file_id", "line_no"),
) -> DataFrame:
    """Facts of report silver: per row, metric and the two years of its edition.

    Columns: location_id, metric_id, year, value, then ``position``.
    """
    keyed = resolve_foreign_keys(silver, dim_location, "location")
    long = unpivot_prev_curr(keyed, ["location_id", *position], star)
    return long.select(
        "location_id",
        "metric_id",
        F.col("year").cast("long").alias("year"),
        "value",
        *position,
    )


def star_stage(
    spark: SparkSession,
    silver_path: str,
    place_regions: DataFrame,
    root: str,
    star: StarDefinition = DEFAULT_STAR,
) -> dict[str, int]:
    """Read silver back and write dim_location, dim_metric and the facts under ``root``."""
    silver = spark.read.parquet(silver_path)
    counts = {}
    dim_path = f"{root}/gold/dim_location"
    counts["dim_location"] = write_parquet(
        report_location_dim(silver, place_regions, star), dim_path
    )
    counts["dim_metric"] = write_parquet(metric_dimension(spark, star), f"{root}/gold/dim_metric")
    dim = spark.read.parquet(dim_path)
    counts["fact"] = write_parquet(
        report_facts(silver, dim, star), f"{root}/gold/fct_mvi", partition_by=FACT_PARTITIONS
    )
    return counts


REPORT_FACT_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("metric_id", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def read_report_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table written by :func:`run_report_to_star` under ``root``, in its column
    order."""
    return read_partitioned(REPORT_FACT_SCHEMA, spark, f"{root}/gold/fct_mvi")


def run_report_to_star(
    report_files: DataFrame,
    report_layouts: DataFrame,
    place_regions: DataFrame,
    root: str,
    layout: ReportLayout = DEFAULT_LAYOUT,
    star: StarDefinition = DEFAULT_STAR,
) -> RunResult:
    """Both stages: raw report text to silver, silver to the star, all under ``root``."""
    spark = report_files.sparkSession
    silver_path, counts = silver_stage(report_files, report_layouts, root, layout)
    counts.update(star_stage(spark, silver_path, place_regions, root, star))
    log.info("run under %s wrote %s", root, counts)
    return RunResult(root, counts)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each layer table written by :func:`run_report_to_star` under ``root``,
    counted from the written tables."""
    tables = {
        "silver": f"{root}/silver/report_rows",
        "dim_location": f"{root}/gold/dim_location",
        "dim_metric": f"{root}/gold/dim_metric",
        "fact": f"{root}/gold/fct_mvi",
    }
    counted = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in tables.items()
    ]
    result = counted[0]
    for df in counted[1:]:
        result = result.unionByName(df)
    return result


# ---------------------------------------------------------------------------------------------
# Keeping gold current


def update_newest_values(
    store: str, silver: DataFrame, star: StarDefinition = DEFAULT_STAR
) -> DataFrame:
    """Merge silver rows (with agency and received_at) into the newest-value table at ``store``
    and return all values of the (agency, year) pairs that ``silver`` touches.

    The table holds one row per agency, location and year. Only the touched pairs are read and
    written anew. A merge that stops half-way changes nothing, and merging the same deliveries
    again changes no value.
    """
    rows = newest_rows(delivery_rows(silver, star), star)
    return as_values(
        merge_snapshot(store, rows, ["agency", "year"], lambda both: newest_rows(both, star)), star
    )


def merge_newest_values(
    store: str, silver: DataFrame, star: StarDefinition = DEFAULT_STAR
) -> DataFrame:
    """:func:`update_newest_values`, returning the values of the whole table, one row per agency,
    location, metric and year."""
    update_newest_values(store, silver, star)
    schema = newest_rows(delivery_rows(silver, star), star).schema
    return as_values(read_snapshot(silver.sparkSession, store, schema), star)


def merge_location_dim(
    store: str,
    silver: DataFrame,
    place_regions: DataFrame,
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """Add names of ``silver`` missing from the stored location dimension, numbered from the
    current largest id on by their first (source_file, line_no); existing rows never change.

    New rows are appended to the stored table, so old files are not rewritten. Merging the same
    rows again finds no new name and appends nothing.
    """
    spark = silver.sparkSession
    dim = spark.read.parquet(store)
    members = distinct_members(silver, "location", SILVER_POSITION)
    fresh = members.join(dim, members["location"] == dim["location_name"], "left_anti")
    max_id = dim.agg(F.max("location_id")).first()[0] or 0
    numbered = assign_surrogate_keys(
        fresh, [*SILVER_POSITION, "location"], "location_id", start=max_id + 1
    )
    rows = lookup_region(numbered, place_regions).select(
        "location_id",
        F.col("location").alias("location_name"),
        F.col("region_name").alias("region"),
        is_total(F.col("location"), star.total_label).alias("is_national"),
    )
    new_rows = materialize(rows, "new-locations")
    new_rows.write.mode("append").parquet(store)
    return spark.read.parquet(store)
