"""The analytical questions as Spark SQL run directly over written gold Parquet folders.

Analysts who prefer SQL can query the gold layer without registering tables: each statement
names the folders as ``parquet.`<path>``` sources, and Catalyst plans them exactly like the
DataFrame versions in :mod:`relata.operators.analytics` (broadcast metric join, pushed-down
filters, an ordered limit for the top-k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One year of one metric is a single folder of facts; names are attached to what it holds.
TOP_LOCATIONS_SQL = """
WITH rates AS (
  SELECT location_id, value AS mvi_rate_2025
  FROM parquet.`{gold}/fct_mvi`
  WHERE year = :year
    AND metric_id IN (SELECT metric_id FROM parquet.`{gold}/dim_metric` WHERE metric_code = :metric)
)
SELECT location_name AS state, region, mvi_rate_2025
FROM parquet.`{gold}/dim_location` JOIN rates USING (location_id)
WHERE NOT is_national
ORDER BY mvi_rate_2025 DESC NULLS LAST, state, region
LIMIT :k
"""

# Deaths are summed per location before regions are attached, so the join moves few rows.
_TOTALS = """
WITH per_location AS (
  SELECT location_id, year, sum(value) AS deaths
  FROM parquet.`{gold}/fct_mvi`
  WHERE metric_id IN (SELECT metric_id FROM parquet.`{gold}/dim_metric` WHERE metric_code = :metric)
  GROUP BY location_id, year
), per_region AS (
  SELECT region, year, sum(deaths) AS total_mvi_deaths
  FROM per_location JOIN parquet.`{gold}/dim_location` USING (location_id)
  WHERE NOT is_national
  GROUP BY region, year
)
"""

REGION_TOTALS_SQL = _TOTALS + """
SELECT region, bigint(year) AS year, total_mvi_deaths
FROM per_region
ORDER BY year DESC, total_mvi_deaths DESC NULLS LAST, region
"""

# The year is a text label here, and the total alone decides the order.
REGION_TOTALS_RANKED_SQL = _TOTALS + """
SELECT region, string(year) AS year, total_mvi_deaths
FROM per_region
ORDER BY total_mvi_deaths DESC NULLS LAST, region, year
"""


def sql_over_parquet(spark: SparkSession, statement: str, gold: str, **params) -> DataFrame:
    """Run ``statement`` with ``{gold}`` replaced by the gold folder and named parameters
    bound (values are passed as SQL parameters, never pasted into the text)."""
    if "`" in gold:
        raise ValueError("gold folder paths may not contain backticks")
    return spark.sql(statement.format(gold=gold.rstrip("/")), args=params)


def top_locations_sql(
    spark: SparkSession, gold: str, metric: str = "mvi_taxa", year: int = 2025, k: int = 5
) -> DataFrame:
    return sql_over_parquet(spark, TOP_LOCATIONS_SQL, gold, metric=metric, year=year, k=k)


def region_totals_sql(spark: SparkSession, gold: str, metric: str = "mvi_absoluto") -> DataFrame:
    return sql_over_parquet(spark, REGION_TOTALS_SQL, gold, metric=metric)


def region_totals_ranked_sql(
    spark: SparkSession, gold: str, metric: str = "mvi_absoluto"
) -> DataFrame:
    return sql_over_parquet(spark, REGION_TOTALS_RANKED_SQL, gold, metric=metric)
