"""Data-quality checks of supplied wide rows and of the region lookup.

Each check is one or two aggregations; none sorts or gathers a whole group. Rows repeated at
the same (source_file, line_no) are exact copies, so checks that must count a row once first
deduplicate on that position.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.config import DEFAULT_STAR, VARIATION_COLUMN, StarDefinition
from relata.functions.text import is_total, nan_to_null
from relata.operators.star import fact_cells, region_lookup

POSITION = ["source_file", "line_no"]


def measure_columns(star: StarDefinition = DEFAULT_STAR) -> list[str]:
    """The measure columns of wide rows: every ``<metric>_<year>`` then the variation."""
    return [f"{m}_{y}" for m in star.metrics for y in star.years] + [VARIATION_COLUMN]


def missing_value_profile(wide: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Per measure column: all rows, nulls and NaN values (NaN is not counted as null).

    One pass computes every count; the result is turned into one row per column by a
    stack over the already aggregated single row.
    """
    cols = measure_columns(star)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{i}"))
        aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"_nan_{i}"))
    totals = wide.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col("_rows").alias("row_count"),
                F.col(f"_null_{i}").alias("null_count"),
                F.col(f"_nan_{i}").alias("nan_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return totals.select(F.inline(rows))


def repeated_location_report(wide: DataFrame) -> DataFrame:
    """Locations with more than one row: rows, distinct positions and distinct files."""
    return (
        wide.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file", "line_no").alias("positions"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("copies") > 1)
    )


def unmapped_locations(wide: DataFrame, place_regions: DataFrame) -> DataFrame:
    """Locations without a byte-identical lookup name, with their row counts.

    Counting first and anti-joining the counted names keeps the join at one row per name.
    """
    counts = wide.groupBy("location").agg(F.count(F.lit(1)).alias("row_count"))
    names = place_regions.select("location_name").distinct()
    return counts.join(names, counts["location"] == names["location_name"], "left_anti")


@F.pandas_udf(T.StringType())
def _match_key(names: pd.Series) -> pd.Series:
    """NFC form, case-folded, white-space runs made one space, ends stripped.

    Spark has no Unicode normalisation function, so this small helper runs on Arrow batches
    of distinct names only.
    """

    def key(name):
        if name is None:
            return None
        return " ".join(unicodedata.normalize("NFC", name).casefold().split())

    return names.map(key)


def name_variant_match(wide: DataFrame, place_regions: DataFrame) -> DataFrame:
    """Unmapped names matched to the one lookup name with the same normalised key."""
    candidates = unmapped_locations(wide, place_regions).select("location")
    lookup = region_lookup(place_regions)
    keyed = lookup.select(
        _match_key(F.col("location_name")).alias("_key"), "location_name", "region_name"
    )
    unique = keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_names"),
        F.min(F.struct("location_name", "region_name")).alias("_one"),
    ).where(F.col("_names") == 1)
    cand = candidates.select("location", _match_key(F.col("location")).alias("_key"))
    return cand.join(unique, "_key").select(
        "location",
        F.col("_one.location_name").alias("matched_name"),
        F.col("_one.region_name").alias("region"),
    )


def lookup_key_check(place_regions: DataFrame) -> DataFrame:
    """Lookup names listed more than once, and whether their rows disagree."""
    attrs = F.struct("region_name", "state_code")
    return (
        place_regions.groupBy("location_name")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(attrs).alias("_lo"),
            F.max(attrs).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select(
            "location_name",
            "copies",
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
        )
    )


def _positions(wide: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): repeated rows are exact copies."""
    return wide.dropDuplicates(POSITION)


def reconcile_totals(
    rows: DataFrame,
    key: str,
    counts: list[str],
    total_label: str = DEFAULT_STAR.total_label,
) -> DataFrame:
    """Per ``key`` holding a total row and per count column: the published total (the stored
    value of the total row with the smallest line_no), the sum of the other rows (nulls and NaN
    skipped, null if none) and their difference (null when either side is null).

    One aggregation per key yields both the first total row and the location sums, so a key
    holding a large share of the rows aggregates partially like any other.
    """
    total = is_total("location", total_label)
    aggs = [F.min(F.when(total, F.struct("line_no", *counts))).alias("_total")]
    for i, c in enumerate(counts):
        aggs.append(F.sum(F.when(~total, nan_to_null(F.col(c)))).alias(f"_sum_{i}"))
    per_key = rows.groupBy(key).agg(*aggs).where(F.col("_total").isNotNull())
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"_total.{c}").alias("published"),
                F.col(f"_sum_{i}").alias("rows_sum"),
            )
            for i, c in enumerate(counts)
        ]
    )
    exploded = per_key.select(key, F.inline(cells))
    return exploded.select(
        key,
        "measure",
        "published",
        "rows_sum",
        (F.col("published") - F.col("rows_sum")).alias("difference"),
    )


def reconcile_total_row(wide: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Per file of supplied wide rows holding a total row and per count column: the published
    total, the sum of the file's other rows, and their difference. Repeated positions are
    exact copies and count once."""
    counts = [f"{m}_{y}" for m in star.additive_metrics for y in star.years]
    return reconcile_totals(_positions(wide), "source_file", counts, star.total_label)


def reconcile_report_totals(silver: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Per delivered file with a total row and per count column of its two years: the
    published total, the sum of its location rows, and their difference."""
    counts = [f"{m}_{side}" for m in star.additive_metrics for side in ("prev", "curr")]
    return reconcile_totals(silver, "file_id", counts, star.total_label)


def mvi_component_check(wide: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Rows and years where the total differs from the sum of its four components."""
    components = ["homicidio_doloso", "latrocinio", "lesao_corporal_morte", "intervencao_policial"]
    fact_cells(wide.columns, star)
    rows = _positions(wide).where(~is_total("location", star.total_label))
    per_year = []
    for y in star.years:
        parts = [nan_to_null(F.col(f"{m}_{y}")) for m in components]
        mvi = nan_to_null(F.col(f"mvi_absoluto_{y}"))
        comp = parts[0]
        for p in parts[1:]:
            comp = comp + p
        per_year.append(
            F.struct(
                F.lit(y).cast("int").alias("year"), mvi.alias("mvi"), comp.alias("components")
            )
        )
    exploded = rows.select("source_file", "line_no", "location", F.inline(F.array(*per_year)))
    return exploded.where(
        F.col("mvi").isNotNull() & F.col("components").isNotNull()
    ).select(
        "source_file",
        "line_no",
        "location",
        "year",
        "mvi",
        "components",
        (F.col("mvi") - F.col("components")).alias("difference"),
    ).where(F.col("difference") != 0)


def variation_check(wide: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """The published change of the rate against the change recomputed from the two rates."""
    first, last = (f"mvi_taxa_{y}" for y in star.years)
    rows = _positions(wide).where(~is_total("location", star.total_label))
    published = nan_to_null(F.col(VARIATION_COLUMN))
    a = nan_to_null(F.col(first))
    b = nan_to_null(F.col(last))
    change = F.when(a != 0, (b - a) / a * 100)
    recomputed = F.round(change, 1)
    return rows.where(published.isNotNull()).select(
        "source_file",
        "line_no",
        "location",
        published.alias("published"),
        recomputed.alias("recomputed"),
        (published - recomputed).alias("difference"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) for the checks above.

_MEASURES = measure_columns()
_COUNTS = [f"{m}_{y}" for m in DEFAULT_STAR.additive_metrics for y in DEFAULT_STAR.years]

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS measure, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE isnan({c})) AS nan_count FROM wide_stats"
    for c in _MEASURES
)

REPEATED_LOCATION_REPORT_SQL = """
SELECT location, count(*) AS copies,
       count(DISTINCT (source_file, line_no)) AS positions,
       count(DISTINCT source_file) AS files
FROM wide_stats GROUP BY location HAVING count(*) > 1
"""

UNMAPPED_LOCATIONS_SQL = """
SELECT location, count(*) AS row_count FROM wide_stats
WHERE location NOT IN (SELECT location_name FROM place_regions)
GROUP BY location
"""

LOOKUP_KEY_CHECK_SQL = """
SELECT location_name, count(*) AS copies,
       count(DISTINCT (region_name, state_code)) > 1 AS conflicting
FROM place_regions GROUP BY location_name HAVING count(*) > 1
"""

RECONCILE_TOTAL_ROW_SQL = (
    """
WITH rows AS (SELECT DISTINCT ON (source_file, line_no) * FROM wide_stats),
totals AS (
  SELECT DISTINCT ON (source_file) * FROM rows WHERE location = 'Total Nacional'
  ORDER BY source_file, line_no),
sums AS (
  SELECT source_file, """
    + ", ".join(
        f"sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) "
        f"FILTER (WHERE location <> 'Total Nacional') AS s_{c}"
        for c in _COUNTS
    )
    + """
  FROM rows GROUP BY source_file)
"""
    + "\nUNION ALL\n".join(
        f"SELECT t.source_file, '{c}' AS measure, t.{c} AS published, s.s_{c} AS rows_sum, "
        f"t.{c} - s.s_{c} AS difference FROM totals t JOIN sums s USING (source_file)"
        for c in _COUNTS
    )
)

MVI_COMPONENT_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_file, line_no, location, CAST({y} AS INTEGER) AS year,
       mvi_absoluto_{y} AS mvi,
       homicidio_doloso_{y} + latrocinio_{y} + lesao_corporal_morte_{y}
         + intervencao_policial_{y} AS components,
       mvi_absoluto_{y} - (homicidio_doloso_{y} + latrocinio_{y} + lesao_corporal_morte_{y}
         + intervencao_policial_{y}) AS difference
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM wide_stats)
WHERE location <> 'Total Nacional'
  AND NOT isnan(mvi_absoluto_{y}) AND NOT isnan(homicidio_doloso_{y})
  AND NOT isnan(latrocinio_{y}) AND NOT isnan(lesao_corporal_morte_{y})
  AND NOT isnan(intervencao_policial_{y})
  AND mvi_absoluto_{y} - (homicidio_doloso_{y} + latrocinio_{y} + lesao_corporal_morte_{y}
        + intervencao_policial_{y}) <> 0"""
    for y in DEFAULT_STAR.years
)
