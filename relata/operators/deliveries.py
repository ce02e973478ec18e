"""Questions about deliveries: repeats, the delivery that counts, late arrivals, coverage, and
the newest value of every agency, location, metric and year.

An agency re-issues a report every edition (the year after ``year_curr``) and may deliver the
same path again later, byte-identical or corrected. Each question here is an aggregation keyed
by path, agency or (agency, location, year), with the winning row chosen by a max over a struct,
which aggregates partially before the shuffle. Comparisons across editions or years use windows
whose groups hold one row per edition or year, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.config import DEFAULT_STAR, StarDefinition
from relata.operators.star import region_lookup

VALUE_KEYS = ["agency", "location", "metric_code", "year"]


def redelivery_dedup(report_files: DataFrame) -> DataFrame:
    """Deliveries whose bytes repeat an earlier delivery of the same path.

    Bodies are compared by SHA-256 digest and length, so only 40 bytes per delivery reach the
    shuffle; ``duplicate_of`` is the first delivery (received_at, then file_id) with those
    bytes.
    """
    keyed = report_files.select(
        "file_id",
        "source_file",
        "received_at",
        F.sha2(F.col("body"), 256).alias("_digest"),
        F.octet_length("body").alias("_len"),
    )
    first = keyed.groupBy("source_file", "_digest", "_len").agg(
        F.min(F.struct("received_at", "file_id")).alias("_first")
    )
    joined = keyed.join(first, ["source_file", "_digest", "_len"])
    return joined.where(F.col("file_id") != F.col("_first.file_id")).select(
        "file_id", "source_file", F.col("_first.file_id").alias("duplicate_of")
    )


def latest_delivery_per_file(report_files: DataFrame) -> DataFrame:
    """Per path: the latest delivery (received_at, then file_id) and the number of deliveries."""
    return report_files.groupBy("source_file").agg(
        F.max(F.struct("received_at", "file_id")).alias("_last"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        "source_file",
        F.col("_last.file_id").alias("file_id"),
        F.col("_last.received_at").alias("received_at"),
        "deliveries",
    )


def late_delivery_report(report_files: DataFrame, report_layouts: DataFrame) -> DataFrame:
    """Deliveries that arrived after the same agency had delivered a newer edition.

    Per agency and edition the first arrival is aggregated; a running minimum over the agency's
    newer editions (a window over at most one row per edition) gives, for every edition, the
    earliest arrival of anything newer. No delivery is compared with another directly.
    """
    framed = report_files.select("file_id", "source_file", "agency", "received_at").join(
        report_layouts.select("source_file", "year_curr"), "source_file"
    )
    first_seen = framed.groupBy("agency", "year_curr").agg(
        F.min("received_at").alias("_first_seen")
    )
    newer = Window.partitionBy("agency").orderBy(F.col("year_curr").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    newer_seen = first_seen.select(
        "agency", "year_curr", F.min("_first_seen").over(newer).alias("newer_seen_at")
    )
    return (
        framed.join(newer_seen, ["agency", "year_curr"])
        .where(F.col("newer_seen_at") < F.col("received_at"))
        .select("file_id", "agency", "year_curr", "received_at", "newer_seen_at")
    )


def agency_coverage(
    report_files: DataFrame, report_layouts: DataFrame, silver: DataFrame
) -> DataFrame:
    """Per agency: deliveries, distinct paths, editions, distinct cleaned locations, period.

    ``silver`` must carry ``agency``. Three aggregations on the agency key are joined; each is
    one row per agency.
    """
    base = report_files.groupBy("agency").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("source_file").alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    paths = report_files.select("agency", "source_file").distinct()
    editions = (
        paths.join(report_layouts.select("source_file", "year_curr"), "source_file")
        .groupBy("agency")
        .agg(F.count_distinct("year_curr").alias("editions"))
    )
    locations = silver.groupBy("agency").agg(F.count_distinct("location").alias("locations"))
    return (
        base.join(editions, "agency", "left")
        .join(locations, "agency", "left")
        .select(
            "agency",
            "deliveries",
            "files",
            F.coalesce("editions", F.lit(0)).cast("long").alias("editions"),
            F.coalesce("locations", F.lit(0)).cast("long").alias("locations"),
            "first_received",
            "last_received",
        )
    )


def distinct_locations_approx(silver: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per agency, a HyperLogLog++ estimate of its distinct cleaned location names.

    Sketches merge across tasks, so an agency of any size costs one fixed-size sketch per task
    and no (agency, location) pair is shuffled. A relative standard deviation of 0.75% keeps
    a 2% error bound at about 2.7 standard deviations; smaller values enlarge every sketch.
    """
    return silver.groupBy("agency").agg(
        F.approx_count_distinct("location", rsd).cast("long").alias("approx_locations")
    )


ROW_KEYS = ["agency", "location", "year"]
DECISION = ["edition", "received_at", "file_id", "line_no"]


def delivery_rows(silver: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """One row per silver row and year of its edition, with every metric's value for that year.

    ``silver`` must carry ``agency`` and ``received_at``. Columns: agency, location, year,
    edition (year_curr), received_at, file_id, line_no, then one column per metric. All metrics
    of a line share one delivery, so choosing the newest line per (agency, location, year)
    chooses the newest value of every metric at once, over a seventh of the long rows.
    """
    sides = [
        F.struct(
            F.col(f"year_{side}").cast("int").alias("year"),
            *[F.col(f"{m}_{side}").cast("double").alias(m) for m in star.metrics],
        )
        for side in ("prev", "curr")
    ]
    exploded = silver.select(
        "agency",
        "location",
        F.col("year_curr").alias("edition"),
        "received_at",
        "file_id",
        "line_no",
        F.inline(F.array(*sides)),
    )
    return exploded.select(*ROW_KEYS, *DECISION, *star.metrics)


def newest_rows(
    rows: DataFrame, star: StarDefinition = DEFAULT_STAR, keys: Sequence[str] = tuple(ROW_KEYS)
) -> DataFrame:
    """Per (agency, location, year), or other ``keys``, the line of the newest delivery, in
    :func:`delivery_rows` shape.

    Newest means the largest edition, then the latest arrival, then the largest file_id; within
    it the smallest line_no. Its values win even when null. A max over a struct does not
    depend on the order rows arrive in, so merging deliveries one at a time, in any order, or
    all at once gives the same rows, and it aggregates partially before the shuffle.
    """
    rank = F.struct(
        "edition",
        "received_at",
        "file_id",
        (-F.col("line_no")).alias("_neg_line"),
        "line_no",
        *star.metrics,
    )
    return rows.groupBy(*keys).agg(F.max(rank).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in [*DECISION, *star.metrics] if c not in keys]
    )


def as_values(rows: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Rows of :func:`delivery_rows` shape as one row per metric: agency, location,
    metric_code, year, value, file_id, edition, received_at, line_no."""
    cells = F.array(
        *[F.struct(F.lit(m).alias("metric_code"), F.col(m).alias("value")) for m in star.metrics]
    )
    exploded = rows.select(*ROW_KEYS, *DECISION, F.inline(cells))
    return exploded.select(
        "agency",
        "location",
        "metric_code",
        "year",
        "value",
        "file_id",
        "edition",
        "received_at",
        "line_no",
    )


def delivery_values(silver: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Every silver value with what decides whether it is newest, one row per metric and year."""
    return as_values(delivery_rows(silver, star), star)


def newest_values(silver: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Per (agency, location, metric_code, year) the value of the newest delivery."""
    return as_values(newest_rows(delivery_rows(silver, star), star), star)


def national_series_by_year(newest: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Each agency's national total per metric and year, from the newest edition."""
    return newest.where(F.col("location") == star.total_label).select(
        "agency", "metric_code", "year", "value"
    )


def year_over_year_change(newest: DataFrame) -> DataFrame:
    """Per agency, location and metric: each year against the year before.

    A window over each (agency, location, metric) ordered by year pairs every year with the
    one before it; a group holds one row per year, so its size is bounded by the years
    covered, not by the data.
    """
    by_year = Window.partitionBy("agency", "location", "metric_code").orderBy("year")
    paired = newest.select(
        *VALUE_KEYS,
        "value",
        F.lag("year").over(by_year).alias("_prev_year"),
        F.lag("value").over(by_year).alias("prev_value"),
    ).where(F.col("_prev_year") == F.col("year") - 1)
    change = F.col("value") - F.col("prev_value")
    return paired.select(
        *VALUE_KEYS,
        "prev_value",
        "value",
        change.alias("change"),
        F.when(F.col("prev_value") != 0, change / F.col("prev_value") * 100).alias("pct_change"),
    )


def agency_disagreement(newest: DataFrame) -> DataFrame:
    """Locations, metrics and years where agencies publish different non-null values.

    ``newest`` holds one row per agency and cell, so counting rows counts agencies; a plain
    count aggregates partially, unlike a distinct count.
    """
    present = newest.where(F.col("value").isNotNull())
    return (
        present.groupBy("location", "metric_code", "year")
        .agg(
            F.count(F.lit(1)).alias("agencies"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where((F.col("agencies") >= 2) & (F.col("min_value") != F.col("max_value")))
    )


def region_totals_by_agency(
    newest: DataFrame,
    place_regions: DataFrame,
    metric: str = "mvi_absoluto",
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """Per agency, region and year: the sum of the newest values of one metric over
    non-national locations (unmapped locations form the null region)."""
    sliced = newest.where(
        (F.col("metric_code") == metric) & (F.col("location") != star.total_label)
    )
    lookup = region_lookup(place_regions).select(
        F.col("location_name").alias("_name"), F.col("region_name").alias("region")
    )
    with_region = sliced.join(lookup, sliced["location"] == lookup["_name"], "left")
    return with_region.groupBy("agency", "region", "year").agg(
        F.sum("value").alias("total_mvi_deaths")
    )


def latest_rate_leaders(
    newest: DataFrame,
    metric: str = "mvi_taxa",
    k: int = 5,
    star: StarDefinition = DEFAULT_STAR,
) -> DataFrame:
    """Per agency, the k non-national locations with the highest newest value of ``metric`` in
    the latest year the agency reports it for, ties by location.

    Every year's leaders are ranked, and those of the agency's latest year stay: values are read
    once. Spark limits each year of an agency to k rows per task before the shuffle, so an agency
    holding most of the rows still sends few.
    """
    values = newest.where(
        (F.col("metric_code") == metric)
        & (F.col("location") != star.total_label)
        & F.col("value").isNotNull()
    ).select("agency", "location", "year", "value")
    w = Window.partitionBy("agency", "year").orderBy(F.col("value").desc(), F.col("location").asc())
    leaders = values.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    latest = F.max("year").over(Window.partitionBy("agency"))
    return (
        leaders.withColumn("_latest", latest)
        .where((F.col("year") == F.col("_latest")) & F.col("agency").isNotNull())
        .select("agency", "year", "position", "location", "value")
    )


def edition_revision_diff(silver: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Values an agency's next edition revised for the same location, metric and year.

    Per (agency, edition, location) the latest delivery's smallest line counts; one
    aggregation picks it with all its values. A window over each (agency, location) ordered by
    edition then pairs edition E with the next one: when that is E + 1 and its earlier year is
    E's current year, their values for that year are compared. A group holds one row per
    edition, so no group grows with the data.
    """
    prev = F.struct(*[F.col(f"{m}_prev").alias(m) for m in star.metrics])
    curr = F.struct(*[F.col(f"{m}_curr").alias(m) for m in star.metrics])
    chosen = silver.groupBy("agency", F.col("year_curr").alias("edition"), "location").agg(
        F.max(
            F.struct(
                "received_at",
                "file_id",
                (-F.col("line_no")).alias("_neg_line"),
                "year_prev",
                "year_curr",
                prev.alias("prev"),
                curr.alias("curr"),
            )
        ).alias("_w")
    )
    by_edition = Window.partitionBy("agency", "location").orderBy("edition")
    following = F.lead(
        F.struct(
            "edition", F.col("_w.year_prev").alias("year_prev"), F.col("_w.prev").alias("prev")
        )
    ).over(by_edition)
    paired = chosen.select(
        "agency",
        "location",
        "edition",
        F.col("_w.year_curr").alias("year"),
        F.col("_w.curr").alias("first"),
        following.alias("_next"),
    ).where(
        (F.col("_next.edition") == F.col("edition") + 1)
        & (F.col("_next.year_prev") == F.col("year"))
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric_code"),
                F.col(f"first.{m}").alias("first_value"),
                F.col(f"_next.prev.{m}").alias("revised_value"),
            )
            for m in star.metrics
        ]
    )
    exploded = paired.select(
        "agency", "location", F.col("year").cast("int").alias("year"), F.inline(cells)
    )
    return exploded.where(
        F.col("first_value").isNotNull()
        & F.col("revised_value").isNotNull()
        & (F.col("first_value") != F.col("revised_value"))
    ).select("agency", "location", "metric_code", "year", "first_value", "revised_value")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables). Arrival times are compared and
# returned in UTC.

LATEST_DELIVERY_PER_FILE_SQL = """
SELECT source_file, file_id, timezone('UTC', received_at) AS received_at, deliveries
FROM (
  SELECT source_file, file_id, received_at,
         count(*) OVER (PARTITION BY source_file) AS deliveries,
         row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, file_id DESC) AS rn
  FROM report_files)
WHERE rn = 1
"""

REDELIVERY_DEDUP_SQL = """
SELECT file_id, source_file, duplicate_of
FROM (
  SELECT file_id, source_file,
         first_value(file_id) OVER w AS duplicate_of,
         row_number() OVER w AS rn
  FROM report_files
  WINDOW w AS (PARTITION BY source_file, body ORDER BY received_at, file_id))
WHERE rn > 1
"""

LATE_DELIVERY_REPORT_SQL = """
WITH d AS (
  SELECT f.file_id, f.agency, l.year_curr, f.received_at
  FROM report_files f JOIN report_layouts l USING (source_file))
SELECT a.file_id, a.agency, a.year_curr, timezone('UTC', a.received_at) AS received_at,
       timezone('UTC', min(b.received_at)) AS newer_seen_at
FROM d a JOIN d b
  ON a.agency = b.agency AND b.year_curr > a.year_curr AND b.received_at < a.received_at
GROUP BY a.file_id, a.agency, a.year_curr, a.received_at
"""
