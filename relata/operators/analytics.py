"""Questions answered over the star: rankings, group totals, shares and distributions.

Every function takes the joined star (facts with location name, region, national flag and
metric code, see :meth:`relata.operators.star.Star.joined`) or supplied wide rows and returns a
DataFrame. Top-k results use an ordered limit, which keeps k rows per task before merging;
totals aggregate partially before their shuffle. Reference SQL for DuckDB stands beside the
queries whose results it states exactly, over views named after the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.config import DEFAULT_STAR, StarDefinition
from relata.functions.text import cast_year_label, is_total, nan_to_null
from relata.operators.ordinals import number_rows, rank_within_groups
from relata.operators.star import filter_star_slice, region_lookup


def _desc_nulls_last(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last()


# ---------------------------------------------------------------------------------------------
# Rankings over the star


def largest_rows(
    wide: DataFrame, column: str, k: int, star: StarDefinition = DEFAULT_STAR
) -> DataFrame:
    """The k non-national wide rows with the largest ``column``; nulls and NaN last, ties by name."""
    named = wide.where(F.col("location").isNotNull() & ~is_total("location", star.total_label))
    return named.orderBy(_desc_nulls_last(nan_to_null(F.col(column))), "location").limit(k)


def top_locations_by_metric(
    joined: DataFrame,
    metric: str = "mvi_taxa",
    year: int = 2025,
    k: int = 5,
    value_name: str = "mvi_rate_2025",
) -> DataFrame:
    """The k non-national facts of one metric and year with the largest value.

    Nulls sort last and can fill a short list; ties go by name, then region. Every fact is a
    candidate, so a location repeated in the input can take several places.
    """
    sliced = filter_star_slice(joined, metric, year)
    return (
        sliced.select(
            F.col("location_name").alias("state"),
            "region",
            F.col("value").alias(value_name),
        )
        .orderBy(_desc_nulls_last(value_name), F.col("state").asc(), F.col("region").asc())
        .limit(k)
    )


TOP_LOCATIONS_BY_METRIC_SQL = """
WITH lookup AS (SELECT DISTINCT location_name, region_name FROM place_regions),
facts AS (
  SELECT w.location, r.region_name AS region,
         CASE WHEN isnan(w.mvi_taxa_2025) THEN NULL ELSE w.mvi_taxa_2025 END AS v
  FROM wide_stats w LEFT JOIN lookup r ON w.location = r.location_name
  WHERE w.location <> 'Total Nacional')
SELECT location AS state, region, v AS mvi_rate_2025
FROM facts ORDER BY v DESC NULLS LAST, state, region LIMIT 5
"""


def _region_totals(joined: DataFrame, metric: str) -> DataFrame:
    sliced = filter_star_slice(joined, metric)
    return sliced.groupBy("region", "year").agg(F.sum("value").alias("total_mvi_deaths"))


def region_totals_by_year(joined: DataFrame, metric: str = "mvi_absoluto") -> DataFrame:
    """Sum of one metric per region and year over non-national locations.

    Sorted by year descending, then total descending (nulls last), then region.
    """
    return _region_totals(joined, metric).orderBy(
        F.col("year").desc(), _desc_nulls_last("total_mvi_deaths"), F.col("region").asc()
    )


_REGION_TOTALS_CTE = """
WITH lookup AS (SELECT DISTINCT location_name, region_name, state_code FROM place_regions),
facts AS (
  SELECT r.region_name AS region, r.state_code, y.year,
         CASE WHEN y.year = 2024 THEN w.mvi_absoluto_2024 ELSE w.mvi_absoluto_2025 END AS raw
  FROM wide_stats w LEFT JOIN lookup r ON w.location = r.location_name
  CROSS JOIN (VALUES (2024), (2025)) y(year)
  WHERE w.location <> 'Total Nacional'),
clean AS (SELECT region, state_code, year, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS v
          FROM facts)
"""

REGION_TOTALS_BY_YEAR_SQL = (
    _REGION_TOTALS_CTE
    + """
SELECT region, CAST(year AS BIGINT) AS year, SUM(v) AS total_mvi_deaths
FROM clean GROUP BY region, year
ORDER BY year DESC, total_mvi_deaths DESC NULLS LAST, region NULLS FIRST
"""
)


def region_totals_ranked(joined: DataFrame, metric: str = "mvi_absoluto") -> DataFrame:
    """The regional totals with the year as text, sorted by total alone (then region, year)."""
    totals = _region_totals(joined, metric)
    return totals.select(
        "region", cast_year_label("year").alias("year"), "total_mvi_deaths"
    ).orderBy(_desc_nulls_last("total_mvi_deaths"), F.col("region").asc(), F.col("year").asc())


REGION_TOTALS_RANKED_SQL = (
    _REGION_TOTALS_CTE
    + """
SELECT region, CAST(year AS VARCHAR) AS year, SUM(v) AS total_mvi_deaths
FROM clean GROUP BY region, year
ORDER BY total_mvi_deaths DESC NULLS LAST, region NULLS FIRST, year
"""
)


STATE_TOTALS_BY_YEAR_SQL = (
    _REGION_TOTALS_CTE
    + """
SELECT state_code, CAST(year AS BIGINT) AS year, SUM(v) AS total_mvi_deaths
FROM clean GROUP BY state_code, year
ORDER BY year DESC, total_mvi_deaths DESC NULLS LAST, state_code NULLS FIRST
"""
)


def state_totals_by_year(
    joined: DataFrame, place_regions: DataFrame, metric: str = "mvi_absoluto"
) -> DataFrame:
    """Like :func:`region_totals_by_year`, grouped by the lookup's state code."""
    sliced = filter_star_slice(joined, metric)
    states = region_lookup(place_regions).select(
        F.col("location_name").alias("_name"), "state_code"
    )
    with_state = sliced.join(states, sliced["location_name"] == states["_name"], "left")
    return (
        with_state.groupBy("state_code", "year")
        .agg(F.sum("value").alias("total_mvi_deaths"))
        .orderBy(
            F.col("year").desc(), _desc_nulls_last("total_mvi_deaths"), F.col("state_code").asc()
        )
    )


def region_share_of_national(joined: DataFrame, metric: str = "mvi_absoluto") -> DataFrame:
    """Each region's total and its share of the year's sum of all regional totals.

    The share window is partitioned by year over the already aggregated totals, one row per
    region and year.
    """
    totals = _region_totals(joined, metric)
    year_sum = F.sum("total_mvi_deaths").over(Window.partitionBy("year"))
    return totals.select(
        "region",
        "year",
        "total_mvi_deaths",
        F.when(year_sum != 0, F.col("total_mvi_deaths") / year_sum).alias("share"),
    )


REGION_SHARE_OF_NATIONAL_SQL = (
    _REGION_TOTALS_CTE
    + """,
totals AS (SELECT region, CAST(year AS BIGINT) AS year, SUM(v) AS total_mvi_deaths
           FROM clean GROUP BY region, year)
SELECT region, year, total_mvi_deaths,
       CASE WHEN SUM(total_mvi_deaths) OVER (PARTITION BY year) <> 0
            THEN total_mvi_deaths / SUM(total_mvi_deaths) OVER (PARTITION BY year) END AS share
FROM totals
"""
)


def sum_by_group(
    joined: DataFrame, keys: Sequence[str] = ("region", "metric_code", "year")
) -> DataFrame:
    """Sum of fact values per key tuple, national rows included; nulls skipped."""
    return joined.groupBy(*keys).agg(F.sum("value").alias("total"))


SUM_BY_GROUP_SQL = """
WITH lookup AS (SELECT DISTINCT location_name, region_name FROM place_regions),
cells AS (
  SELECT r.region_name AS region, u.metric_code, u.year,
         CASE WHEN isnan(u.v) THEN NULL ELSE u.v END AS v
  FROM wide_stats w LEFT JOIN lookup r ON w.location = r.location_name,
  LATERAL (VALUES
    ('homicidio_doloso', 2024, w.homicidio_doloso_2024),
    ('homicidio_doloso', 2025, w.homicidio_doloso_2025),
    ('latrocinio', 2024, w.latrocinio_2024), ('latrocinio', 2025, w.latrocinio_2025),
    ('lesao_corporal_morte', 2024, w.lesao_corporal_morte_2024),
    ('lesao_corporal_morte', 2025, w.lesao_corporal_morte_2025),
    ('policiais_vitimas', 2024, w.policiais_vitimas_2024),
    ('policiais_vitimas', 2025, w.policiais_vitimas_2025),
    ('intervencao_policial', 2024, w.intervencao_policial_2024),
    ('intervencao_policial', 2025, w.intervencao_policial_2025),
    ('mvi_absoluto', 2024, w.mvi_absoluto_2024), ('mvi_absoluto', 2025, w.mvi_absoluto_2025),
    ('mvi_taxa', 2024, w.mvi_taxa_2024), ('mvi_taxa', 2025, w.mvi_taxa_2025)
  ) u(metric_code, year, v))
SELECT region, metric_code, CAST(year AS BIGINT) AS year, SUM(v) AS total
FROM cells GROUP BY region, metric_code, year
"""


def region_totals_all_metrics(
    joined: DataFrame, star: StarDefinition = DEFAULT_STAR
) -> DataFrame:
    """Sum of every additive metric per region, metric and year over non-national facts."""
    sliced = joined.where(
        F.col("metric_code").isin(*star.additive_metrics) & ~F.col("is_national")
    )
    return sum_by_group(sliced)


REGION_TOTALS_ALL_METRICS_SQL = SUM_BY_GROUP_SQL.replace(
    "FROM cells GROUP BY",
    "FROM cells WHERE metric_code <> 'mvi_taxa' AND NOT is_national GROUP BY",
).replace(
    "SELECT r.region_name AS region, u.metric_code, u.year,",
    "SELECT r.region_name AS region, u.metric_code, u.year,"
    " w.location = 'Total Nacional' AS is_national,",
)


def _rate_pairs(joined: DataFrame, metric: str, year: int) -> DataFrame:
    """Distinct (location, region, value) of one metric and year, non-national, non-null."""
    sliced = filter_star_slice(joined, metric, year).where(F.col("value").isNotNull())
    return sliced.select("region", "location_name", "value").distinct()


def top_locations_per_region(
    joined: DataFrame, metric: str = "mvi_taxa", year: int = 2025, k: int = 3
) -> DataFrame:
    """The k largest values per region (null region included), ties by name.

    ``row_number() <= k`` over a region window lets Spark limit each region to k rows per task
    before the shuffle, so a large region never gathers in one task.
    """
    pairs = _rate_pairs(joined, metric, year)
    w = Window.partitionBy("region").orderBy(F.col("value").desc(), F.col("location_name").asc())
    return (
        pairs.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("region", F.col("position").cast("int"), "location_name", "value")
    )


TOP_LOCATIONS_PER_REGION_SQL = """
WITH lookup AS (SELECT DISTINCT location_name, region_name FROM place_regions),
pairs AS (
  SELECT DISTINCT r.region_name AS region, w.location AS location_name, w.mvi_taxa_2025 AS value
  FROM wide_stats w LEFT JOIN lookup r ON w.location = r.location_name
  WHERE w.location <> 'Total Nacional' AND w.mvi_taxa_2025 IS NOT NULL
    AND NOT isnan(w.mvi_taxa_2025)),
ranked AS (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY value DESC,
         location_name) AS INTEGER) AS position, location_name, value FROM pairs)
SELECT * FROM ranked WHERE position <= 3
"""


def rank_within_region(
    joined: DataFrame, metric: str = "mvi_taxa", year: int = 2025
) -> DataFrame:
    """Rank each distinct (location, value) inside its region; ties share a rank."""
    pairs = _rate_pairs(joined, metric, year)
    ranked = rank_within_groups(pairs, ["region"], "value", "rank")
    return ranked.select("region", "location_name", "value", "rank")


RANK_WITHIN_REGION_SQL = """
WITH lookup AS (SELECT DISTINCT location_name, region_name FROM place_regions),
pairs AS (
  SELECT DISTINCT r.region_name AS region, w.location AS location_name, w.mvi_taxa_2025 AS value
  FROM wide_stats w LEFT JOIN lookup r ON w.location = r.location_name
  WHERE w.location <> 'Total Nacional' AND w.mvi_taxa_2025 IS NOT NULL
    AND NOT isnan(w.mvi_taxa_2025))
SELECT region, location_name, value,
       CAST(rank() OVER (PARTITION BY region ORDER BY value DESC) AS INTEGER) AS rank
FROM pairs
"""


def rate_quantiles_approx(
    joined: DataFrame, metric: str = "mvi_taxa", accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile per region and year.

    ``percentile_approx`` merges fixed-size sketches, so groups of any size aggregate without
    sorting; with ``accuracy`` 10000 the rank error stays below n / 10000.
    """
    sliced = filter_star_slice(joined, metric).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        sliced.groupBy("region", "year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("region", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def rate_outliers_by_region(
    wide: DataFrame,
    place_regions: DataFrame,
    rate_column: str = "mvi_taxa_2025",
    threshold: float = 3.0,
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """Locations whose rate lies more than ``threshold`` population standard deviations from
    their region's mean, over distinct (location, rate) pairs."""
    rate = nan_to_null(F.col(rate_column))
    pairs = (
        wide.where(~is_total("location", star.total_label))
        .select("location", rate.alias("rate"))
        .where(F.col("rate").isNotNull())
        .distinct()
    )
    lookup = region_lookup(place_regions).select(
        F.col("location_name").alias("_name"), F.col("region_name").alias("region")
    )
    with_region = pairs.join(lookup, pairs["location"] == lookup["_name"], "left").drop("_name")
    stats = with_region.groupBy(F.col("region").alias("_region")).agg(
        F.avg("rate").alias("region_mean"), F.stddev_pop("rate").alias("_sd")
    )
    scored = with_region.join(stats, F.col("region").eqNullSafe(F.col("_region"))).select(
        "region",
        "location",
        "rate",
        "region_mean",
        F.when(F.col("_sd") > 0, (F.col("rate") - F.col("region_mean")) / F.col("_sd")).alias("z"),
    )
    return scored.where(F.abs(F.col("z")) > threshold)


RATE_OUTLIERS_BY_REGION_SQL = """
WITH lookup AS (SELECT DISTINCT location_name, region_name FROM place_regions),
pairs AS (
  SELECT DISTINCT location, mvi_taxa_2025 AS rate FROM wide_stats
  WHERE location <> 'Total Nacional' AND mvi_taxa_2025 IS NOT NULL AND NOT isnan(mvi_taxa_2025)),
scored AS (
  SELECT r.region_name AS region, p.location, p.rate,
         AVG(p.rate) OVER (PARTITION BY r.region_name) AS region_mean,
         STDDEV_POP(p.rate) OVER (PARTITION BY r.region_name) AS sd
  FROM pairs p LEFT JOIN lookup r ON p.location = r.location_name)
SELECT region, location, rate, region_mean, (rate - region_mean) / sd AS z
FROM scored WHERE sd > 0 AND abs((rate - region_mean) / sd) > 3
"""


# ---------------------------------------------------------------------------------------------
# Orderings over supplied wide rows


def _non_national(wide: DataFrame, star: StarDefinition) -> DataFrame:
    return wide.where(~is_total("location", star.total_label))


def top_k(
    wide: DataFrame,
    by: str = "mvi_absoluto_2025",
    k: int = 5,
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """The k non-national wide rows with the largest ``by``; NaN and null last, ties by
    location, source_file and line_no."""
    rows = _non_national(wide, star)
    return (
        rows.select("source_file", "line_no", "location", by)
        .orderBy(
            nan_to_null(F.col(by)).desc_nulls_last(),
            F.col("location").asc(),
            F.col("source_file").asc(),
            F.col("line_no").asc(),
        )
        .limit(k)
    )


TOP_K_SQL = """
SELECT source_file, line_no, location, mvi_absoluto_2025 FROM wide_stats
WHERE location <> 'Total Nacional'
ORDER BY CASE WHEN isnan(mvi_absoluto_2025) THEN NULL ELSE mvi_absoluto_2025 END
         DESC NULLS LAST, location, source_file, line_no
LIMIT 5
"""


def sort_descending(
    wide: DataFrame,
    by: str = "mvi_taxa_2025",
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """All non-national wide rows numbered 1..n by ``by`` descending (NaN and null last), then
    location, source_file and line_no. The numbering is a distributed sort, not one task."""
    rows = _non_national(wide, star).select("source_file", "line_no", "location", by)
    order = [
        nan_to_null(F.col(by)).desc_nulls_last(),
        F.col("location").asc(),
        F.col("source_file").asc(),
        F.col("line_no").asc(),
    ]
    numbered = number_rows(rows, order, "position")
    return numbered.select("position", "source_file", "line_no", "location", by)


SORT_DESCENDING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY
         CASE WHEN isnan(mvi_taxa_2025) THEN NULL ELSE mvi_taxa_2025 END DESC NULLS LAST,
         location, source_file, line_no) AS BIGINT) AS position,
       source_file, line_no, location, mvi_taxa_2025
FROM wide_stats WHERE location <> 'Total Nacional'
"""
