"""Chart-ready tables: the rows behind the ranked bar chart and the grouped bar chart, and the
text labels drawn on the bars. Drawing itself is left to whatever plots the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.functions.text import format_value_label


def ranked_bar_table(
    top: DataFrame, category: str, series: str, value: str, order: Sequence[str] | None = None
) -> DataFrame:
    """One bar per row of a top-k result, numbered 1..k in rank order.

    The input holds k rows (a top-k result), so the unpartitioned numbering window works on a
    bounded handful of rows.
    """
    order_cols = [F.col(value).desc_nulls_last()] + [
        F.col(c).asc() for c in (order or [category, series])
    ]
    w = Window.orderBy(*order_cols)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        F.col(category).alias("category"),
        F.col(series).alias("series"),
        F.col(value).cast("double").alias("value"),
    )


def grouped_bar_table(
    totals: DataFrame, category: str, series: str, value: str, series_values: Sequence
) -> DataFrame:
    """One row per category with one column per series value (named as the value's text).

    Categories are ordered by their largest value descending (nulls last), then by name.
    """
    wide = totals.groupBy(category).pivot(series, list(series_values)).agg(F.first(value))
    names = [str(s) for s in series_values]
    largest = F.greatest(*[F.col(f"`{n}`") for n in names])
    return wide.select(category, *[F.col(f"`{n}`").cast("double").alias(n) for n in names]).orderBy(
        largest.desc_nulls_last(), F.col(category).asc()
    )


def format_value_labels(
    rows: DataFrame, chart: str, category: str, series: str, value: str, decimals: int
) -> DataFrame:
    """Bar labels: the value rounded half away from zero to ``decimals`` places, as text."""
    return rows.select(
        F.lit(chart).alias("chart"),
        F.col(category).cast("string").alias("category"),
        F.col(series).cast("string").alias("series"),
        F.col(value).cast("double").alias("value"),
        format_value_label(F.col(value), decimals).alias("label"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) for the two chart tables, with the
# top locations by 2025 rate and the regional death totals as their inputs.

RANKED_BAR_TABLE_SQL = """
WITH lookup AS (SELECT DISTINCT location_name, region_name FROM place_regions),
top AS (
  SELECT w.location AS category, r.region_name AS series,
         CASE WHEN isnan(w.mvi_taxa_2025) THEN NULL ELSE w.mvi_taxa_2025 END AS value
  FROM wide_stats w LEFT JOIN lookup r ON w.location = r.location_name
  WHERE w.location <> 'Total Nacional'
  ORDER BY value DESC NULLS LAST, category, series LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, category, series) AS INTEGER)
         AS position, category, series, value
FROM top
"""

GROUPED_BAR_TABLE_SQL = """
WITH lookup AS (SELECT DISTINCT location_name, region_name FROM place_regions),
cells AS (
  SELECT r.region_name AS region, y.year,
         CASE WHEN y.year = 2024 THEN w.mvi_absoluto_2024 ELSE w.mvi_absoluto_2025 END AS raw
  FROM wide_stats w LEFT JOIN lookup r ON w.location = r.location_name
  CROSS JOIN (VALUES (2024), (2025)) y(year)
  WHERE w.location <> 'Total Nacional'),
totals AS (
  SELECT region, year, SUM(CASE WHEN isnan(raw) THEN NULL ELSE raw END) AS total
  FROM cells GROUP BY region, year)
SELECT region, max(total) FILTER (WHERE year = 2024) AS "2024",
       max(total) FILTER (WHERE year = 2025) AS "2025"
FROM totals GROUP BY region
ORDER BY greatest("2024", "2025") DESC NULLS LAST, region NULLS FIRST
"""
