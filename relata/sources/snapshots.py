"""A stored table in slices, of which a merge rewrites only those that it touches.

Rows live under ``rows/<merge>/slice=<slice>``; a slice holds all rows of one combination of the
slicing keys. ``index`` says which merge wrote the current rows of each slice. A merge first writes
new rows for its slices and then adds one file to the index, which makes them all current at once.
A merge that stops earlier changes nothing that readers see. One merge may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.sources.scratch import materialize
from relata.sources.sinks import rebalance_for_write

INDEX_SCHEMA = "slice string, merge string, version long"


def _index(spark: SparkSession, path: str) -> DataFrame:
    """Every slice that any merge wrote; an empty index is laid down where there is none."""
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("ignore").parquet(f"{path}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def _current(index: DataFrame) -> DataFrame:
    return index.groupBy("slice").agg(F.max_by("merge", "version").alias("merge"))


def _read(spark: SparkSession, path: str, slices: DataFrame, schema: T.StructType) -> DataFrame:
    # One folder a slice: no more names than a scan of a partitioned table lists anyway.
    folders = [f"{path}/rows/{r.merge}/slice={r.slice}" for r in slices.collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of the table at ``path``. Later merges do not change what this reads."""
    return _read(spark, path, _current(_index(spark, path)), schema)


def merge_snapshot(
    path: str,
    incoming: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``incoming`` into the table at ``path``; return the current rows of its slices.

    ``combine`` gets the stored rows of the touched slices together with the incoming ones and
    returns the rows to keep, with the same columns. Other slices are neither read nor written.
    """
    spark, schema, merge = incoming.sparkSession, incoming.schema, uuid.uuid4().hex
    # Hashed, so that nulls, empty strings and any characters in the keys give plain folder names.
    # Two combinations with one hash share a slice; their rows stay apart by their own columns.
    slice_name = F.hex(F.xxhash64(*keys))
    incoming = materialize(incoming, "incoming")
    touched = materialize(incoming.select(slice_name.alias("slice")).distinct(), "touched")
    index = _index(spark, path)
    stored = _read(spark, path, _current(index).join(touched, "slice", "left_semi"), schema)
    if touched.isEmpty():
        return stored
    rows = combine(stored.unionByName(incoming)).select(*schema.names, slice_name.alias("slice"))
    rebalance_for_write(rows, ["slice"]).write.partitionBy("slice").parquet(f"{path}/rows/{merge}")
    version = (index.agg(F.max("version")).first()[0] or 0) + 1
    entries = touched.select("slice", F.lit(merge).alias("merge"), F.lit(version).cast("long").alias("version"))
    entries.repartition(1).write.mode("append").parquet(f"{path}/index")
    return _read(spark, path, entries, schema)


def replaced_slices(spark: SparkSession, path: str) -> DataFrame:
    """(folder): row folders that later merges replaced.

    Nothing reads them any more once jobs that began before those merges have ended; whoever keeps
    the storage may then delete them. The library itself never does.
    """
    index = _index(spark, path)
    old = index.join(_current(index), ["slice", "merge"], "left_anti")
    return old.select(F.concat(F.lit(f"{path}/rows/"), "merge", F.lit("/slice="), "slice").alias("folder"))
