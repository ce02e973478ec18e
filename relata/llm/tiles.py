"""Pairwise comparison of groups of any size in bounded tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 512


def tiles(rows: DataFrame, keys: list[str], item: str) -> DataFrame:
    """``rows`` with own, low and high: each group is cut into chunks of about ``TILE_ROWS``.

    Every pair of a group's rows meets in exactly one tile (keys, low, high).
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / TILE_ROWS).alias("chunks"))
    out = rows.join(sizes, keys).withColumn("own", F.pmod(F.xxhash64(item), "chunks"))
    out = out.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    return out.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "chunks")
