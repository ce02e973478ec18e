"""One value per location, metric and year from all agencies' reports, and questions over it.

Locations appear under name variants, in several agencies' reports and in several editions. Each
step keeps one wide row per location and year, with all metrics side by side, and picks winners
with a maximum over a struct, which combines before the shuffle; values are unpivoted last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.config import DEFAULT_STAR, StarDefinition
from relata.operators.deliveries import DECISION, ROW_KEYS, delivery_rows, newest_rows
from relata.operators.quality import name_variant_match
from relata.operators.star import region_lookup
from relata.sources.scratch import materialize

DEATHS, RATE = "mvi_absoluto", "mvi_taxa"


def newest_lines(silver: DataFrame, star: StarDefinition = DEFAULT_STAR, keys: Sequence[str] = ()) -> DataFrame:
    """Each agency's newest line per reported name and year, written once: it is far smaller than
    silver, and later steps read it more than once. ``keys`` split it further."""
    rows = delivery_rows(silver, star)
    if keys:
        rows = rows.withColumn("received_year", F.year("received_at"))
    return materialize(newest_rows(rows, star, [*keys, *ROW_KEYS]), "newest-lines")


def with_listed_names(lines: DataFrame, place_regions: DataFrame) -> DataFrame:
    """``lines`` under the lookup's names: a name that it does not list takes the one listed name
    that differs only in case, Unicode form or white space."""
    variants = name_variant_match(lines, place_regions).select("location", "matched_name")
    return lines.join(variants, "location", "left").withColumn("location", F.coalesce("matched_name", "location")).drop("matched_name")


def consolidate(
    lines: DataFrame, place_regions: DataFrame, star: StarDefinition = DEFAULT_STAR
) -> DataFrame:
    """location_name, region, year and a struct (value, agency, file_id) per metric.

    ``lines`` come from :func:`newest_lines` and are brought under the lookup's names first.
    """
    return winning_values(with_listed_names(lines, place_regions), place_regions, star)


def winning_values(
    named: DataFrame, place_regions: DataFrame, star: StarDefinition = DEFAULT_STAR, keys: Sequence[str] = ()
) -> DataFrame:
    """:func:`consolidate` for lines that have their listed names.

    Each agency's newest value counts, null included; among agencies, non-null values go first, then
    the newest edition, arrival and file_id. ``keys`` are further columns that results are kept apart
    by. Both choices are made on one shuffle by location and year.
    """
    together = named.select(*keys, *ROW_KEYS, *DECISION, *star.metrics).repartition(*keys, "location", "year")
    newest = newest_rows(together, star, [*keys, *ROW_KEYS])

    def winner(metric: str) -> Column:
        rank = F.struct(
            F.col(metric).isNotNull().alias("present"), "edition", "received_at", "file_id", "agency", F.col(metric).alias("value")
        )
        return F.max(rank).alias(metric)

    won = newest.groupBy(*keys, "location", "year").agg(*map(winner, star.metrics))
    regions = region_lookup(place_regions).select(F.col("location_name").alias("_name"), F.col("region_name").alias("region"))
    return won.join(regions, won["location"] == regions["_name"], "left").select(
        *keys, F.col("location").alias("location_name"), "region", "year",
        *[F.struct(f"{m}.value", f"{m}.agency", f"{m}.file_id").alias(m) for m in star.metrics],
    )


def consolidated_values(consolidated: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """One row per location, metric and year: location_name, region, metric_code, year, value,
    agency, file_id."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric_code"), F.col(m).alias("won")) for m in star.metrics])
    return consolidated.select("location_name", "region", "year", F.inline(cells)).select(
        "location_name", "region", "metric_code", "year", "won.value", "won.agency", "won.file_id"
    )


def _places(consolidated: DataFrame, star: StarDefinition) -> DataFrame:
    return consolidated.where(F.col("location_name") != star.total_label)


def region_totals(consolidated: DataFrame, star: StarDefinition = DEFAULT_STAR, keys: Sequence[str] = ()) -> DataFrame:
    """Deaths per region and year, every location counted once; all-null groups give null."""
    return _places(consolidated, star).groupBy(*keys, "region", "year").agg(F.sum(f"{DEATHS}.value").alias("total_mvi_deaths"))


def _with_residents(consolidated: DataFrame, star: StarDefinition) -> DataFrame:
    """Locations with deaths, rate and the residents that follow from them, null where deaths and
    rate are not both positive and from one delivery."""
    deaths, rate = F.col(f"{DEATHS}.value"), F.col(f"{RATE}.value")
    usable = (deaths > 0) & (rate > 0) & (F.col(f"{DEATHS}.file_id") == F.col(f"{RATE}.file_id"))
    return _places(consolidated, star).select(
        "location_name", "region", "year", deaths.alias("deaths"), rate.alias("rate"),
        F.when(usable, deaths / rate * 100000).alias("residents"),
    )


def region_rates(consolidated: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Deaths per 100,000 residents and region and year: published rates weighted by residents."""
    used = F.col("residents").isNotNull()
    rate = F.sum(F.when(used, F.col("deaths"))) / F.sum("residents") * 100000
    return _with_residents(consolidated, star).groupBy("region", "year").agg(
        rate.alias("rate"), F.count_if(used).alias("locations_used"), F.count_if(~used).alias("locations_left_out")
    )


def comparable_change(consolidated: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Each region's change against the year before, over locations that report both years."""
    value = F.col(f"{DEATHS}.value")
    reported = _places(consolidated, star).where(value.isNotNull())
    empty = F.lit(None).cast("double")
    # A value is this year's total and next year's comparison.
    uses = F.array(
        F.struct(F.col("year").alias("in_year"), value.alias("now"), empty.alias("prev")),
        F.struct((F.col("year") + 1).alias("in_year"), empty.alias("now"), value.alias("prev")),
    )
    pairs = reported.select("location_name", "region", F.inline(uses)).groupBy("location_name", "region", "in_year")
    pairs = pairs.agg(F.max("now").alias("now"), F.max("prev").alias("prev"))
    both = F.col("now").isNotNull() & F.col("prev").isNotNull()
    totals = pairs.groupBy("region", F.col("in_year").alias("year")).agg(
        F.count_if(both).alias("locations"),
        F.sum(F.when(both, F.col("prev"))).alias("prev_total"),
        F.sum(F.when(both, F.col("now"))).alias("total"),
        F.count_if(~both).alias("left_out"),
    )
    change = F.when(F.col("prev_total") != 0, (F.col("total") - F.col("prev_total")) / F.col("prev_total") * 100)
    return totals.where("locations > 0").select(
        "region", "year", "locations", "prev_total", "total", change.alias("change_pct"), "left_out"
    )


def smoothed_rates(consolidated: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """Location rates drawn toward their region's rate of the year, the more so the fewer residents.

    The pull follows from the spread of rates that chance alone does not explain (an empirical
    Bayes estimate by moments).
    """
    places = _with_residents(consolidated, star).where((F.col("residents") > 0) & (F.col("residents") < float("inf")))
    # Written once: the means, the spread and the result all read it.
    places = materialize(places.withColumn("own", F.col("deaths") / F.col("residents")), "location-rates")
    same = lambda a, b: a["region"].eqNullSafe(b["_region"]) & (a["year"] == b["_year"])
    keys = [F.col("region").alias("_region"), F.col("year").alias("_year")]
    means = places.groupBy(*keys).agg(
        (F.sum("deaths") / F.sum("residents")).alias("mean"), F.sum("residents").alias("people"), F.count("*").alias("places")
    )
    joined = places.join(means, same(places, means)).drop("_region", "_year")
    spread = joined.groupBy(*keys).agg(
        (F.sum(F.col("residents") * (F.col("own") - F.col("mean")) ** 2) / F.sum("residents")).alias("spread")
    )
    joined = joined.join(spread, same(joined, spread))
    real = F.greatest(F.col("spread") - F.col("mean") * F.col("places") / F.col("people"), F.lit(0.0))
    weight = real / (real + F.col("mean") / F.col("residents"))
    return joined.select(
        "location_name", "region", "year", "rate", "residents",
        ((F.col("mean") + weight * (F.col("own") - F.col("mean"))) * 100000).alias("smoothed_rate"),
    )


def totals_as_known(
    silver: DataFrame, place_regions: DataFrame, first_year: int, last_year: int, star: StarDefinition = DEFAULT_STAR
) -> DataFrame:
    """Regional totals as known at the end of every calendar year from ``first_year`` to
    ``last_year``: as_of_year, region, year, total_mvi_deaths.

    Lines are reduced per year of arrival and named first; only the newest of each year is then
    repeated for the later years, with no other metric than deaths.
    """
    star = replace(star, metrics=(DEATHS,))
    lines = with_listed_names(newest_lines(silver, star, ["received_year"]), place_regions)
    known = lines.withColumn("as_of_year", F.explode(F.sequence("received_year", F.lit(last_year)))).where(F.col("as_of_year") >= first_year)
    return region_totals(winning_values(known, place_regions, star, ["as_of_year"]), star, ["as_of_year"])
