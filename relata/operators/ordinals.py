"""Dense 1..n numbering in a global order without a single-task window.

``row_number()`` over a window with no partition moves every row into one task. Instead the
rows are range-partitioned on the order, sorted within each partition and tagged with their
partition and position; the tagged rows are written once (so every later read sees the same
split), the per-partition row counts are prefix-summed, and each row's number is its
partition's offset plus its position. The only single-task step works on one row per
partition, a size bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from relata.sources.scratch import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in 33 bits


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col``: ``start``, ``start + 1``, ... following ``order`` (a total order).

    Rows that tie on every order key get adjacent numbers in an unspecified order. The input is
    written once under the session's checkpoint folder, so the numbers stay consistent however
    often the result is read. ``start`` may be a column of a one-row frame's value folded in as
    a literal by the caller.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = df.columns
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ordered.select(
            *names,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        ),
        "numbered",
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *names, (F.col("_offset") + position + start_col).cast("long").alias(id_col)
    )


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    rank_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows of the same group with a larger ``value``;
    equal values share a rank and leave a gap (SQL ``rank()`` over the value, descending).

    Rows are first counted per group and value, so any number of ties becomes one row before
    the shuffle. These counts are range-partitioned on (group, value) and summed up: inside each
    partition, then over the partitions before it. A large group spreads over many partitions.
    The rows themselves only meet their rank in an equi-join, whose ranked side has one row per
    key; adaptive execution splits a frequent key there. Null groups form groups of their own, and null
    values rank last.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, value]
    order = [*[F.col(g).asc() for g in groups], F.col(value).desc()]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = counts.repartitionByRange(n, *order)
    tagged = materialize(ordered.select("*", F.spark_partition_id().alias("_part")), "counts")
    larger = Window.partitionBy("_part", *groups).orderBy(F.col(value).desc())
    earlier = Window.partitionBy(*groups).orderBy("_part")
    inside = tagged.withColumn("_inside", _sum_before("_rows", larger))
    sums = tagged.groupBy("_part", *groups).agg(F.sum("_rows").alias("_rows"))
    offsets = sums.withColumn("_offset", _sum_before("_rows", earlier)).drop("_rows")
    ranks = _join_null_safe(inside, offsets, ["_part", *groups])
    ranks = ranks.select(*keys, (F.col("_offset") + F.col("_inside") + 1).cast("int").alias(rank_col))
    return _join_null_safe(df, ranks, keys).select(*df.columns, rank_col)


def _sum_before(column: str, window: WindowSpec) -> Column:
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(before), F.lit(0))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, null equal to null, with the keys of ``left``."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, same).drop(*[f"_right_{k}" for k in keys])
