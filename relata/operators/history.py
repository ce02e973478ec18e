"""Every version of each published value, with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.config import DEFAULT_STAR, StarDefinition
from relata.operators.deliveries import ROW_KEYS, delivery_rows, newest_rows


def value_history(silver: DataFrame, star: StarDefinition = DEFAULT_STAR) -> DataFrame:
    """agency, location, metric_code, year, value, valid_from, valid_to, file_id.

    The rows with ``valid_from <= t`` and ``valid_to`` null or later than t are the newest-value
    table over the deliveries received up to t. ``silver`` must carry ``agency`` and
    ``received_at``.

    Everything happens on one shuffle by agency, location and year.
    Deliveries of one instant are first reduced to the newest, so the windows see one row per
    agency, location, year and instant, with all metrics side by side. The running maximum is the
    line that counted from that instant on; a metric gets a row only where its value changed.
    """
    together = delivery_rows(silver, star).repartition(*ROW_KEYS)
    instants = newest_rows(together, star, keys=[*ROW_KEYS, "received_at"])
    by_arrival = Window.partitionBy(*ROW_KEYS).orderBy("received_at")
    rank = F.struct("edition", "received_at", "file_id", *star.metrics)
    current = instants.select(*ROW_KEYS, F.col("received_at").alias("valid_from"), F.max(rank).over(by_arrival.rowsBetween(Window.unboundedPreceding, 0)).alias("now"))
    by_start = Window.partitionBy(*ROW_KEYS).orderBy("valid_from")
    compared = current.withColumn("before", F.lag("now").over(by_start))
    changes = F.filter(
        F.array(*[
            F.struct(
                F.lit(m).alias("metric_code"),
                F.col(f"now.{m}").alias("value"),
                (F.col("before").isNull() | ~F.col(f"now.{m}").eqNullSafe(F.col(f"before.{m}"))).alias("changed"),
            )
            for m in star.metrics
        ]),
        lambda c: c.changed,
    )
    versions = compared.select(*ROW_KEYS, "valid_from", F.col("now.file_id").alias("file_id"), F.inline(changes))
    by_version = Window.partitionBy(*ROW_KEYS, "metric_code").orderBy("valid_from")
    return versions.select(
        "agency", "location", "metric_code", "year", "value", "valid_from",
        F.lead("valid_from").over(by_version).alias("valid_to"), "file_id",
    )
