"""Storing the delivery and layout tables bucketed by path.

Cutting each body's data block needs its layout row, an equi-join on ``source_file``. When
the layout table is small, adaptive execution broadcasts it. When both tables are large, a
plain join shuffles every body once. Storing both tables bucketed (and sorted) by
``source_file`` into the same number of buckets lets Spark join bucket to bucket, with no
exchange on either side, so no body crosses the network for framing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PATH_KEY = "source_file"


def save_bucketed_by_path(df: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store ``df`` as an external Parquet table at ``path``, bucketed and sorted by
    ``source_file`` into ``buckets`` buckets, and return it read back through the catalog (which
    is what carries the bucketing to later joins).

    Use the same ``buckets`` for the deliveries and their layouts.
    """
    (
        df.write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, PATH_KEY)
        .sortBy(PATH_KEY)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
