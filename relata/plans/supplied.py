"""Jobs over a data folder's supplied wide rows and region lookup.

Each job takes a session and the folder holding the input tables and returns a DataFrame; none
collects data to the driver. The star is built from ``wide_stats`` and ``place_regions`` as the
pipeline's second stage builds it, and the questions run over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.config import DEFAULT_STAR
from relata.functions.text import cast_year_label, is_total
from relata.operators import analytics, quality, reporting
from relata.operators import star as star_ops
from relata.plans import gold_sql
from relata.sources.sinks import write_csv_roundtrip, write_facts_partitioned, write_star
from relata.sources.scratch import scratch_path
from relata.sources.tables import PLACE_REGIONS, WIDE_STATS, read_table

POSITION = ("source_file", "line_no")


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WIDE_STATS)


def _regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PLACE_REGIONS)


def supplied_star(spark: SparkSession, folder: str) -> star_ops.Star:
    """The star built from the folder's wide rows and region lookup."""
    return star_ops.silver_to_star(_wide(spark, folder), _regions(spark, folder))


# ---------------------------------------------------------------------------------------------
# Building blocks of the star


def scan_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """The supplied wide rows as stored."""
    return _wide(spark, folder)


def distinct_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct location with its first (source_file, line_no)."""
    return star_ops.distinct_members(_wide(spark, folder), "location", POSITION)


def assign_surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct locations numbered 1..n in first-seen order."""
    members = star_ops.distinct_members(_wide(spark, folder), "location", POSITION)
    numbered = star_ops.assign_surrogate_keys(members, [*POSITION, "location"])
    return numbered.select("location", "location_id")


def flag_total_row_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct location with whether it is the national total."""
    names = _wide(spark, folder).select("location").distinct()
    flag = is_total("location", DEFAULT_STAR.total_label)
    return names.select("location", flag.alias("is_national"))


def lookup_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct location with its region, null when the lookup lacks it."""
    names = _wide(spark, folder).select("location").distinct()
    return star_ops.lookup_region(names, _regions(spark, folder)).select(
        "location", F.col("region_name").alias("region")
    )


def build_location_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension: first-seen ids, names, regions and the national flag."""
    return star_ops.build_location_dim(_wide(spark, folder), _regions(spark, folder))


def unpivot_metric_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each wide row as one row per metric and year."""
    return star_ops.unpivot_metric_year(_wide(spark, folder), [*POSITION, "location"])


def resolve_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows with location and metric ids in place of names and codes."""
    wide = _wide(spark, folder)
    dim = star_ops.build_location_dim(wide, _regions(spark, folder))
    return star_ops.build_fact_table(wide, dim)


def build_fact_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The long fact table keyed by location and metric ids."""
    s = supplied_star(spark, folder)
    return s.facts


def star_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact with its location's name, region and flag and its metric's code."""
    return supplied_star(spark, folder).joined()


def filter_star_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of the 2025 rate without the national total."""
    joined = supplied_star(spark, folder).joined(["mvi_taxa"], [2025])
    return star_ops.filter_star_slice(joined, "mvi_taxa", 2025).select(
        "location_id", "location_name", "metric_code", "year", "value"
    )


def cast_year_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct fact years with their text labels."""
    years = F.explode(F.array(*[F.lit(y).cast("long") for y in DEFAULT_STAR.years]))
    return _wide(spark, folder).select(years.alias("year")).distinct().select("year", cast_year_label("year").alias("label"))


def silver_to_star_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the star from the supplied rows, write its three tables, return the facts."""
    root = root or scratch_path(spark, "silver-to-star")
    s = supplied_star(spark, folder)
    written = write_star(s, root)
    return written.facts.select("location_id", "metric_id", "year", "value")


def facts_partitioned_write_job(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the facts partitioned by year and metric id and read them back."""
    root = root or scratch_path(spark, "facts-partitioned")
    facts = supplied_star(spark, folder).facts.select("location_id", "metric_id", "year", "value")
    return write_facts_partitioned(facts, f"{root}/facts")


def wide_from_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The long facts pivoted back to one wide row per source position."""
    s = supplied_star(spark, folder)
    return star_ops.wide_from_facts(s.facts, s.dim_location, s.dim_metric)


# ---------------------------------------------------------------------------------------------
# Questions over the star


def _located(
    spark: SparkSession,
    folder: str,
    metrics: list[str] | None = None,
    years: list[int] | None = None,
    per_location: bool = False,
) -> DataFrame:
    wide, regions = _wide(spark, folder), _regions(spark, folder)
    return star_ops.located_facts(wide, regions, metrics, years, per_location=per_location)


def _deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Total deaths per location (both years), the input of the regional totals."""
    return _located(spark, folder, ["mvi_absoluto"], per_location=True)


def top_locations_by_metric_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five non-national locations with the highest 2025 rate, with their region."""
    best = analytics.largest_rows(_wide(spark, folder), "mvi_taxa_2025", 5)
    located = star_ops.located_facts(best, _regions(spark, folder), ["mvi_taxa"], [2025])
    return analytics.top_locations_by_metric(located)


def region_totals_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total deaths per region and year over non-national locations."""
    return analytics.region_totals_by_year(_deaths(spark, folder))


def region_totals_ranked_job(spark: SparkSession, folder: str) -> DataFrame:
    """The regional totals with the year as text, ranked by total."""
    return analytics.region_totals_ranked(_deaths(spark, folder))


def state_totals_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total deaths per state code and year over non-national locations."""
    return analytics.state_totals_by_year(_deaths(spark, folder), _regions(spark, folder))


def region_share_of_national_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's share of all non-national deaths per year."""
    return analytics.region_share_of_national(_deaths(spark, folder))


def sum_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of fact values per region, metric and year, national rows included."""
    return analytics.sum_by_group(_located(spark, folder, per_location=True))


def region_totals_all_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every count metric summed per region and year over non-national locations."""
    return analytics.region_totals_all_metrics(_located(spark, folder, per_location=True))


def top_locations_per_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest 2025 rates within each region."""
    return analytics.top_locations_per_region(_located(spark, folder, ["mvi_taxa"], [2025]))


def rank_within_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Non-national locations ranked by their 2025 rate inside their region."""
    return analytics.rank_within_region(_located(spark, folder, ["mvi_taxa"], [2025]))


def rate_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of the rate per region and year."""
    return analytics.rate_quantiles_approx(_located(spark, folder, ["mvi_taxa"]))


def rate_outliers_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Locations whose 2025 rate is more than three standard deviations from their region's mean."""
    return analytics.rate_outliers_by_region(_wide(spark, folder), _regions(spark, folder))


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five non-national wide rows with the most total deaths in 2025."""
    return analytics.top_k(_wide(spark, folder))


def sort_descending_job(spark: SparkSession, folder: str) -> DataFrame:
    """Non-national wide rows numbered by their 2025 rate, highest first."""
    return analytics.sort_descending(_wide(spark, folder))


# ---------------------------------------------------------------------------------------------
# Chart tables


def ranked_bar_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rows behind the ranked bar chart: one bar per top location, coloured by region."""
    top = top_locations_by_metric_job(spark, folder)
    return reporting.ranked_bar_table(top, "state", "region", "mvi_rate_2025")


def grouped_bar_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rows behind the grouped bar chart: each region's yearly totals side by side."""
    totals = analytics.region_totals_by_year(_deaths(spark, folder))
    return reporting.grouped_bar_table(
        totals, "region", "year", "total_mvi_deaths", DEFAULT_STAR.years
    )


def format_value_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bar labels: rates to one decimal, totals to whole numbers, rounded half away from zero."""
    top = top_locations_by_metric_job(spark, folder)
    ranked = region_totals_ranked_job(spark, folder)
    return reporting.format_value_labels(
        top, "top_rate", "state", "region", "mvi_rate_2025", 1
    ).unionByName(
        reporting.format_value_labels(
            ranked, "region_total", "region", "year", "total_mvi_deaths", 0
        )
    )


# ---------------------------------------------------------------------------------------------
# Sinks


def sink_csv_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the wide rows (without positions) as CSV with a header and read them back."""
    root = root or scratch_path(spark, "wide-csv")
    wide = _wide(spark, folder).drop(*POSITION)
    return write_csv_roundtrip(wide, f"{root}/wide_csv")


# ---------------------------------------------------------------------------------------------
# Data quality of the supplied rows


def missing_value_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and NaN values per measure column of the wide rows."""
    return quality.missing_value_profile(_wide(spark, folder))


def repeated_location_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Locations with more than one wide row: copies, positions and files."""
    return quality.repeated_location_report(_wide(spark, folder))


def unmapped_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Locations with no exact lookup name, with their row counts."""
    return quality.unmapped_locations(_wide(spark, folder), _regions(spark, folder))


def name_variant_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unmapped names matched to the one lookup name differing only in case, form or spacing."""
    return quality.name_variant_match(_wide(spark, folder), _regions(spark, folder))


def lookup_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup names listed more than once, and whether their rows conflict."""
    return quality.lookup_key_check(_regions(spark, folder))


def reconcile_total_row_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's published total row against the sum of its other rows."""
    return quality.reconcile_total_row(_wide(spark, folder))


def mvi_component_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose total deaths differ from the sum of their four components."""
    return quality.mvi_component_check(_wide(spark, folder))


def variation_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """The published change of the rate against the change recomputed from the rates."""
    return quality.variation_check(_wide(spark, folder))


# ---------------------------------------------------------------------------------------------
# SQL over the written gold layer


def _written_gold(spark: SparkSession, folder: str, root: str | None) -> str:
    root = root or scratch_path(spark, "gold")
    write_star(supplied_star(spark, folder), root)
    return root


def gold_sql_top_locations_job(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the star, then ask for the top five 2025 rates in SQL over its Parquet folders."""
    return gold_sql.top_locations_sql(spark, _written_gold(spark, folder, root))


def gold_sql_region_totals_job(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the star, then total deaths per region and year in SQL over its Parquet folders."""
    return gold_sql.region_totals_sql(spark, _written_gold(spark, folder, root))
