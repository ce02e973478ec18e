"""Jobs over a folder's report deliveries that combine agencies, keep history, or load deliveries
whose layout has to be found or checked first.

Each takes a session and the folder of input tables and returns a DataFrame. Jobs that write take
an output root; without one they write into a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.config import DEFAULT_STAR
from relata.operators import consolidation as con
from relata.operators.detection import LAYOUT_COLUMNS, detect_layouts
from relata.operators.history import value_history
from relata.operators.ingest import parse_block_lines, report_to_silver
from relata.operators.star import assign_surrogate_keys, metric_dimension
from relata.operators.validation import check_layouts, line_outcomes
from relata.functions.text import is_total
from relata.plans.pipeline import RunResult
from relata.sources.reports import framed_lines
from relata.sources.scratch import materialize, scratch_path
from relata.sources.sinks import FACT_PARTITIONS, write_parquet, write_parquet_roundtrip
from relata.sources.tables import PLACE_REGIONS, REPORT_FILES, REPORT_LAYOUTS, read_table


def _silver(spark: SparkSession, folder: str, metrics: Sequence[str] = DEFAULT_STAR.metrics) -> DataFrame:
    files, layouts = read_table(spark, folder, REPORT_FILES), read_table(spark, folder, REPORT_LAYOUTS)
    measures = None if metrics == DEFAULT_STAR.metrics else [f"{m}_{side}" for m in metrics for side in ("prev", "curr")]
    return report_to_silver(files, layouts, keep=["agency", "received_at"], measures=measures)


def _consolidated(spark: SparkSession, folder: str, metrics: Sequence[str] = DEFAULT_STAR.metrics) -> DataFrame:
    """All agencies' values of ``metrics``; other metrics are neither parsed nor compared."""
    star = replace(DEFAULT_STAR, metrics=metrics)
    lines = con.newest_lines(_silver(spark, folder, metrics), star)
    return con.consolidate(lines, read_table(spark, folder, PLACE_REGIONS), star)


# ---------------------------------------------------------------------------------------------
# All agencies together


def write_consolidated_star(values: DataFrame, root: str) -> RunResult:
    """Write consolidated values as dim_location, dim_metric and fct_mvi under ``root``.

    Locations are numbered by name. Facts are partitioned by year and metric. ``values`` are computed
    once, for locations and facts together.
    """
    spark = values.sparkSession
    values = materialize(values, "consolidated-values")
    places = assign_surrogate_keys(values.select("location_name", "region").distinct(), ["location_name"])
    places = places.select("location_id", "location_name", "region", is_total("location_name", DEFAULT_STAR.total_label).alias("is_national"))
    counts = {"dim_location": write_parquet(places, f"{root}/dim_location")}
    counts["dim_metric"] = write_parquet(metric_dimension(spark), f"{root}/dim_metric")
    ids = spark.read.parquet(f"{root}/dim_location").select("location_id", "location_name")
    metrics = F.broadcast(metric_dimension(spark).select("metric_id", "metric_code"))
    facts = values.join(ids, "location_name").join(metrics, "metric_code").select("location_id", "metric_id", "year", "value", "agency", "file_id")
    counts["fact"] = write_parquet(facts, f"{root}/fct_mvi", partition_by=FACT_PARTITIONS)
    return RunResult(root, counts)


def consolidated_star_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write one star over all agencies and return its facts with their names."""
    root = root or scratch_path(spark, "consolidated-star")
    write_consolidated_star(con.consolidated_values(_consolidated(spark, folder)), root)
    places = spark.read.parquet(f"{root}/dim_location")
    metrics = F.broadcast(spark.read.parquet(f"{root}/dim_metric"))
    schema = "location_id long, metric_id long, year int, value double, agency string, file_id long"
    facts = spark.read.schema(schema).parquet(f"{root}/fct_mvi")
    return facts.join(places, "location_id").join(metrics, "metric_id").select(
        "location_name", "region", "metric_code", "year", "value", "agency", "file_id"
    )


def region_totals_from_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per region and year over all agencies, latest year and highest total first."""
    totals = con.region_totals(_consolidated(spark, folder, (con.DEATHS,)))
    return totals.orderBy(F.desc("year"), F.desc_nulls_last("total_mvi_deaths"), F.asc("region"))


def region_rates_from_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per 100,000 residents, region and year, weighted by residents."""
    return con.region_rates(_consolidated(spark, folder, (con.DEATHS, con.RATE)))


def comparable_region_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's yearly change over the locations that report both years."""
    return con.comparable_change(_consolidated(spark, folder, (con.DEATHS,)))


def smoothed_location_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Location rates steadied by their number of residents."""
    return con.smoothed_rates(_consolidated(spark, folder, (con.DEATHS, con.RATE)))


def region_totals_as_known_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regional totals as they were known at the end of every calendar year with deliveries."""
    arrivals = read_table(spark, folder, REPORT_FILES).agg(F.year(F.min("received_at")), F.year(F.max("received_at"))).first()
    first, last = (arrivals[0], arrivals[1]) if arrivals[0] else (0, 0)
    return con.totals_as_known(_silver(spark, folder, (con.DEATHS,)), read_table(spark, folder, PLACE_REGIONS), first, last)


# ---------------------------------------------------------------------------------------------
# History


def value_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each published value with the period in which it was current."""
    return value_history(_silver(spark, folder))


# ---------------------------------------------------------------------------------------------
# Deliveries whose layout is found in their text, or checked against it


def detect_report_layouts_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Find every delivery's layout; write silver for deliveries without a known one, and the list
    of those whose layout isn't found."""
    root = root or scratch_path(spark, "detected-layouts")
    files = read_table(spark, folder, REPORT_FILES)
    found = write_parquet_roundtrip(detect_layouts(files), f"{root}/layouts")
    complete = F.forall(F.array(*LAYOUT_COLUMNS), lambda c: c.isNotNull())
    unknown = files.join(read_table(spark, folder, REPORT_LAYOUTS), "source_file", "left_anti")
    framed = unknown.join(found.where(complete).drop("source_file"), "file_id")
    write_parquet(parse_block_lines(framed_lines(framed, ["year_prev", "year_curr"])), f"{root}/silver/report_rows")
    write_parquet(found.where(~complete), f"{root}/silver/layout_not_found")
    return found


def load_checked_deliveries(report_files: DataFrame, report_layouts: DataFrame, root: str) -> RunResult:
    """Write silver for the deliveries that pass the layout checks and no others.

    The failing ones go to ``failed_deliveries`` with their problem, and ``line_outcomes`` accounts
    for every line of every delivery.
    """
    checked = check_layouts(report_files, report_layouts)
    passed = framed_lines(checked.where(F.col("problem").isNull()), ["year_prev", "year_curr"])
    failed = checked.where(F.col("problem").isNotNull()).select("file_id", "source_file", "problem")
    return RunResult(root, {
        "silver": write_parquet(parse_block_lines(passed), f"{root}/silver/report_rows"),
        "failed_deliveries": write_parquet(failed, f"{root}/silver/failed_deliveries"),
        "line_outcomes": write_parquet(line_outcomes(checked), f"{root}/silver/line_outcomes"),
    })


def audited_report_load_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the deliveries that pass the checks and return what became of every delivery's lines."""
    root = root or scratch_path(spark, "audited-load")
    load_checked_deliveries(read_table(spark, folder, REPORT_FILES), read_table(spark, folder, REPORT_LAYOUTS), root)
    return spark.read.parquet(f"{root}/silver/line_outcomes")
