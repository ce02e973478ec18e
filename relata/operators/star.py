"""Silver to gold: the location and metric dimensions and the long fact table.

Wide rows hold one ``<metric>_<year>`` column per metric and year. The star keeps one fact per
wide row, metric and year, keyed by a location id (dense, in first-seen order) and a metric id
(fixed order). Joins against the dimensions are plain equi-joins: the metric dimension has a
fixed seven rows and is broadcast; the location dimension and the region lookup grow with the
data, so Spark's adaptive execution chooses between a broadcast and a shuffle join from their
measured size at run time, and splits a hot location key if one appears.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.config import DEFAULT_STAR, StarDefinition
from relata.functions.text import is_total, nan_to_null
from relata.operators.ordinals import number_rows

DIM_METRIC_SCHEMA = T.StructType(
    [
        T.StructField("metric_id", T.LongType(), False),
        T.StructField("metric_code", T.StringType(), False),
        T.StructField("metric_name", T.StringType(), False),
        T.StructField("unit", T.StringType(), False),
    ]
)


def metric_dimension(spark: SparkSession, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """The metric dimension: one row per metric, ids 1..k in the configured order."""
    rows = [
        (i + 1, code, name, unit)
        for i, (code, name, unit) in enumerate(
            zip(star.metrics, star.metric_names, star.metric_units, strict=True)
        )
    ]
    return spark.createDataFrame(rows, DIM_METRIC_SCHEMA)


def region_lookup(place_regions: DataFrame) -> DataFrame:
    """The region lookup with one row per location name.

    Exact repeats collapse to one row. A name listed with two different regions or state codes
    stops the job with an error naming it, rather than silently duplicating its facts.
    """
    grouped = place_regions.groupBy("location_name").agg(
        F.min(F.struct("region_name", "state_code")).alias("_lo"),
        F.max(F.struct("region_name", "state_code")).alias("_hi"),
    )
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    checked = grouped.where(
        F.when(
            conflict,
            F.raise_error(
                F.concat(F.lit("conflicting region lookup rows for location: "),
                         F.col("location_name"))
            ),
        ).otherwise(F.lit(True))
    )
    return checked.select(
        "location_name",
        F.col("_lo.region_name").alias("region_name"),
        F.col("_lo.state_code").alias("state_code"),
    )


def lookup_region(
    locations: DataFrame, place_regions: DataFrame, key: str = "location"
) -> DataFrame:
    """Attach region_name and state_code by exact name; unmapped rows stay with nulls."""
    lookup = region_lookup(place_regions)
    return locations.join(
        lookup, locations[key] == lookup["location_name"], "left"
    ).drop(lookup["location_name"])


def distinct_members(
    rows: DataFrame,
    key: str = "location",
    position: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """One row per distinct key with its first position (the smallest position tuple).

    A min over a struct aggregates partially before the shuffle, so a hot key costs one row per
    map task, not one row per occurrence.
    """
    first = F.min(F.struct(*position)).alias("_first")
    return rows.groupBy(key).agg(first).select(
        key, *[F.col(f"_first.{p}").alias(p) for p in position]
    )


def assign_surrogate_keys(
    members: DataFrame,
    order: Sequence[str],
    id_col: str = "location_id",
    start: int | Column = 1,
) -> DataFrame:
    """Number members 1..n (or from ``start``) by ``order`` ascending, with no gaps."""
    return number_rows(members, [F.col(c).asc() for c in order], id_col, start=start)


def build_location_dim(
    rows: DataFrame,
    place_regions: DataFrame,
    star: StarDefinition = DEFAULT_STAR,
    position: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """The location dimension: location_id, location_name, region, is_national.

    Ids follow each name's first position; ties between names (possible when one path is
    delivered twice with different lines) go to the name, so ids are repeatable.
    """
    members = distinct_members(rows, "location", position)
    numbered = assign_surrogate_keys(members, [*position, "location"])
    with_region = lookup_region(numbered, place_regions)
    return with_region.select(
        "location_id",
        F.col("location").alias("location_name"),
        F.col("region_name").alias("region"),
        is_total(F.col("location"), star.total_label).alias("is_national"),
    )


def fact_cells(
    columns: Sequence[str],
    star: StarDefinition = DEFAULT_STAR,
    years: Sequence[int] | None = None,
) -> list[tuple[int, str, int, str]]:
    """(metric_id, metric_code, year, column) for every measure cell of a wide row.

    Raises when a ``<metric>_<year>`` column is missing, naming it.
    """
    present = set(columns)
    cells = []
    for year in years or star.years:
        for i, code in enumerate(star.metrics):
            name = f"{code}_{year}"
            if name not in present:
                raise ValueError(f"wide rows lack the measure column {name!r}")
            cells.append((i + 1, code, year, name))
    return cells


def unpivot_metric_year(
    wide: DataFrame,
    keys: Sequence[str],
    star: StarDefinition = DEFAULT_STAR,
    labels: Sequence[str] = ("metric_code",),
    only: tuple[Sequence[str] | None, Sequence[int] | None] = (None, None),
) -> DataFrame:
    """One row per wide row, metric and year: keys, ``labels`` (of metric_id and metric_code), year,
    value.

    Rows come out metric by metric within each year order of the configuration; nulls are kept
    and NaN becomes null. The variation column and any unlisted column are ignored. ``only``
    restricts the unpivot to some metrics and/or years, so a question about one metric reads
    one cell per row instead of unpivoting every cell and filtering afterwards.
    """
    metrics, years = only
    cells = [
        cell
        for cell in fact_cells(wide.columns, star)
        if (metrics is None or cell[1] in metrics) and (years is None or cell[2] in years)
    ]
    structs = [
        F.struct(
            F.lit(mid).cast("long").alias("metric_id"),
            F.lit(code).alias("metric_code"),
            F.lit(year).cast("long").alias("year"),
            nan_to_null(F.col(col).cast("double")).alias("value"),
        )
        for mid, code, year, col in cells
    ]
    exploded = wide.select(*keys, F.inline(F.array(*structs)))
    return exploded.select(*keys, *labels, "year", "value")


def unpivot_prev_curr(
    silver: DataFrame,
    keys: Sequence[str],
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """Report silver (``<metric>_prev`` / ``<metric>_curr`` with year_prev / year_curr) to long
    rows: keys, metric_id, metric_code, year, value."""
    structs = []
    for i, code in enumerate(star.metrics):
        for side in ("prev", "curr"):
            structs.append(
                F.struct(
                    F.lit(i + 1).cast("long").alias("metric_id"),
                    F.lit(code).alias("metric_code"),
                    F.col(f"year_{side}").alias("year"),
                    F.col(f"{code}_{side}").cast("double").alias("value"),
                )
            )
    return silver.select(*keys, F.inline(F.array(*structs)))


def resolve_foreign_keys(
    rows: DataFrame, dim_location: DataFrame, key: str = "location"
) -> DataFrame:
    """Swap the location name of ``rows`` for its location_id (an inner equi-join).

    Every name of ``rows`` is in the dimension when the dimension was built from the same rows,
    so no row is lost. The name is dropped.
    """
    dim = dim_location.select(
        F.col("location_name").alias("_name"), F.col("location_id")
    )
    return rows.join(dim, rows[key] == dim["_name"], "inner").drop("_name", key)


def build_fact_table(
    wide: DataFrame,
    dim_location: DataFrame,
    star: StarDefinition = DEFAULT_STAR,
    position: Sequence[str] = ("source_file", "line_no"),
    only: tuple[Sequence[str] | None, Sequence[int] | None] = (None, None),
) -> DataFrame:
    """Facts keyed by ids: position columns, location_id, metric_id, year, value.

    Ids are resolved on the wide rows, before the 14-fold unpivot, so the join moves one row
    per wide row rather than one per fact. ``only`` limits the facts to some metrics and/or
    years (see :func:`unpivot_metric_year`).
    """
    fact_cells(wide.columns, star)  # fail early, naming a missing column
    keyed = resolve_foreign_keys(wide, dim_location, "location")
    facts = unpivot_metric_year(keyed, [*position, "location_id"], star, ["metric_id"], only)
    return facts.select(*position, "location_id", "metric_id", "year", "value")


@dataclass
class Star:
    """The three gold tables of one star.

    A star built in the same job from wide rows keeps those rows (``wide``), so that a
    question about some metrics or years unpivots only their cells.
    """

    dim_location: DataFrame
    dim_metric: DataFrame
    facts: DataFrame
    wide: DataFrame | None = None
    definition: StarDefinition = DEFAULT_STAR
    position: tuple[str, ...] = ("source_file", "line_no")

    def joined(
        self, metrics: Sequence[str] | None = None, years: Sequence[int] | None = None
    ) -> DataFrame:
        """Facts with their location's name, region and flag and their metric's code.

        With ``metrics`` and/or ``years`` only those facts are returned. Wide rows, when at hand,
        meet their location once and are unpivoted last, from just the cells asked for. Otherwise
        facts are filtered, which prunes a partitioned fact table to the matching folders.
        """
        if self.wide is not None:
            named = self.wide.join(self.dim_location, self.wide["location"] == self.dim_location["location_name"])
            place = ["location_id", "location_name", "region", "is_national"]
            return unpivot_metric_year(named, place, self.definition, ["metric_id", "metric_code"], (metrics, years))
        if metrics is None and years is None:
            facts = self.facts
        else:
            cond = F.lit(True)
            if metrics is not None:
                ids = [self.definition.metric_id(m) for m in metrics]
                cond = cond & F.col("metric_id").isin(*ids)
            if years is not None:
                cond = cond & F.col("year").isin(*years)
            facts = self.facts.where(cond)
        return star_join(facts, self.dim_location, self.dim_metric)


def star_join(facts: DataFrame, dim_location: DataFrame, dim_metric: DataFrame) -> DataFrame:
    """Inner-join facts to both dimensions.

    The metric dimension is a fixed handful of rows and is broadcast; the location join is left
    to adaptive execution.
    """
    loc = dim_location.select("location_id", "location_name", "region", "is_national")
    metric = dim_metric.select("metric_id", "metric_code")
    return (
        facts.join(loc, "location_id")
        .join(F.broadcast(metric), "metric_id")
        .select(
            "location_id",
            "location_name",
            "region",
            "is_national",
            "metric_id",
            "metric_code",
            "year",
            "value",
        )
    )


def silver_to_star(
    wide: DataFrame,
    place_regions: DataFrame,
    star: StarDefinition = DEFAULT_STAR,
    position: Sequence[str] = ("source_file", "line_no"),
) -> Star:
    """Build the star from supplied wide rows (``<metric>_<year>`` columns)."""
    spark = wide.sparkSession
    dim_location = build_location_dim(wide, place_regions, star, position)
    facts = build_fact_table(wide, dim_location, star, position)
    return Star(
        dim_location, metric_dimension(spark, star), facts, wide, star, tuple(position)
    )


def located_facts(
    wide: DataFrame,
    place_regions: DataFrame,
    metrics: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    star: StarDefinition = DEFAULT_STAR,
    per_location: bool = False,
) -> DataFrame:
    """The joined star without its ids: location_name, region, is_national, metric_code, year, value.

    Names meet the region lookup directly, before the unpivot, so no ids are numbered. With
    ``per_location`` each location's values are summed first: enough for sums over regions, and
    only one partial row per location and task is shuffled.
    """
    columns = [name for *_, name in fact_cells(wide.columns, star)]
    rows = wide.where(F.col("location").isNotNull()).select("location", *columns)
    if per_location:
        sums = [F.sum(nan_to_null(F.col(c).cast("double"))).alias(c) for c in columns]
        rows = rows.groupBy("location").agg(*sums)
    located = lookup_region(rows, place_regions).select(
        F.col("location").alias("location_name"),
        F.col("region_name").alias("region"),
        is_total(F.col("location"), star.total_label).alias("is_national"),
        *columns,
    )
    keys = ["location_name", "region", "is_national"]
    return unpivot_metric_year(located, keys, star, only=(metrics, years))


def filter_star_slice(
    joined: DataFrame, metric_code: str, year: int | None = None, include_national: bool = False
) -> DataFrame:
    """Facts of one metric (and optionally one year), without the national total."""
    cond = F.col("metric_code") == metric_code
    if year is not None:
        cond = cond & (F.col("year") == year)
    if not include_national:
        cond = cond & ~F.col("is_national")
    return joined.where(cond)


def wide_from_facts(
    facts: DataFrame,
    dim_location: DataFrame,
    dim_metric: DataFrame,
    star: StarDefinition = DEFAULT_STAR,
    position: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """Pivot long facts back into one wide row per source position.

    Repeated positions (exact copies of a row) collapse into one. Output columns are named
    ``<metric>_<year>`` from the fixed metric and year lists. Each is one aggregate of the same
    grouping, so the facts of a row become one wide row before the shuffle.
    """
    metric = dim_metric.select("metric_id", "metric_code")
    labelled = facts.join(F.broadcast(metric), "metric_id").select(
        *position,
        "location_id",
        "metric_code",
        "year",
        "value",
    )
    cells = {f"{m}_{y}": (F.col("metric_code") == m) & (F.col("year") == y) for m in star.metrics for y in star.years}
    ordered = list(cells)
    wide = labelled.groupBy(*position, "location_id").agg(
        *[F.max(F.when(own, F.col("value"))).alias(name) for name, own in cells.items()]
    )
    loc = dim_location.select("location_id", F.col("location_name").alias("location"))
    return wide.join(loc, "location_id").select(*position, "location", *ordered)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) for the building blocks above.

DISTINCT_MEMBERS_SQL = """
SELECT DISTINCT ON (location) location, source_file, line_no
FROM wide_stats ORDER BY location, source_file, line_no
"""

ASSIGN_SURROGATE_KEYS_SQL = (
    "WITH members AS ("
    + DISTINCT_MEMBERS_SQL
    + """)
SELECT location,
       CAST(row_number() OVER (ORDER BY source_file, line_no, location) AS BIGINT) AS location_id
FROM members
"""
)

FLAG_TOTAL_ROW_SQL = """
SELECT DISTINCT location, location = 'Total Nacional' AS is_national FROM wide_stats
"""

LOOKUP_REGION_SQL = """
SELECT w.location, r.region_name AS region
FROM (SELECT DISTINCT location FROM wide_stats) w
LEFT JOIN (SELECT DISTINCT location_name, region_name FROM place_regions) r
  ON w.location = r.location_name
"""

BUILD_LOCATION_DIM_SQL = (
    "WITH ids AS ("
    + ASSIGN_SURROGATE_KEYS_SQL
    + """)
SELECT i.location_id, i.location AS location_name, r.region_name AS region,
       i.location = 'Total Nacional' AS is_national
FROM ids i LEFT JOIN (SELECT DISTINCT location_name, region_name FROM place_regions) r
  ON i.location = r.location_name
"""
)

UNPIVOT_METRIC_YEAR_SQL = (
    """
SELECT w.source_file, w.line_no, w.location, u.metric_code, CAST(u.year AS BIGINT) AS year,
       CASE WHEN isnan(u.v) THEN NULL ELSE u.v END AS value
FROM wide_stats w, LATERAL (VALUES """
    + ", ".join(
        f"('{m}', {y}, w.{m}_{y})" for y in DEFAULT_STAR.years for m in DEFAULT_STAR.metrics
    )
    + """) u(metric_code, year, v)
"""
)

CAST_YEAR_LABEL_SQL = (
    "SELECT DISTINCT year, CAST(year AS VARCHAR) AS label FROM ("
    + UNPIVOT_METRIC_YEAR_SQL
    + ")"
)

RESOLVE_FOREIGN_KEYS_SQL = (
    "WITH ids AS ("
    + ASSIGN_SURROGATE_KEYS_SQL
    + "), cells AS ("
    + UNPIVOT_METRIC_YEAR_SQL
    + """)
SELECT c.source_file, c.line_no, i.location_id,
       CAST(CASE c.metric_code """
    + " ".join(f"WHEN '{m}' THEN {n}" for n, m in enumerate(DEFAULT_STAR.metrics, start=1))
    + """ END AS BIGINT) AS metric_id,
       c.year, c.value
FROM cells c JOIN ids i ON c.location = i.location
"""
)

STAR_JOIN_SQL = (
    "WITH dim AS ("
    + BUILD_LOCATION_DIM_SQL
    + "), facts AS ("
    + RESOLVE_FOREIGN_KEYS_SQL
    + """)
SELECT f.location_id, d.location_name, d.region, d.is_national, f.metric_id,
       CASE f.metric_id """
    + " ".join(f"WHEN {n} THEN '{m}'" for n, m in enumerate(DEFAULT_STAR.metrics, start=1))
    + """ END AS metric_code, f.year, f.value
FROM facts f JOIN dim d ON f.location_id = d.location_id
"""
)

FILTER_STAR_SLICE_SQL = (
    "SELECT location_id, location_name, metric_code, year, value FROM ("
    + STAR_JOIN_SQL
    + ") WHERE metric_code = 'mvi_taxa' AND year = 2025 AND NOT is_national"
)

WIDE_FROM_FACTS_SQL = (
    "SELECT DISTINCT ON (source_file, line_no) source_file, line_no, location, "
    + ", ".join(
        f"CASE WHEN isnan({m}_{y}) THEN NULL ELSE {m}_{y} END AS {m}_{y}"
        for m in DEFAULT_STAR.metrics
        for y in DEFAULT_STAR.years
    )
    + " FROM wide_stats ORDER BY source_file, line_no"
)
