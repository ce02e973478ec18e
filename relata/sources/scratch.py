"""Durable intermediate results.

Some steps read one result twice and need both reads to agree (numbering rows, merging into a
table that is also read). Those results are written once as Parquet into the shared folder the
session names in ``spark.checkpoint.dir`` and read back: that cuts the lineage, survives lost
executors, and gives the optimizer exact sizes for the next stage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It is taken from the running context or from ``spark.checkpoint.dir``. Only a local-mode
    session without one gets a fresh temporary folder; on a cluster the setting is required,
    since a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:
        # A remote (Connect) session has no local context: the setting must name the folder.
        if not configured:
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="relata-checkpoint-"))
    else:
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs "
            "that materialise intermediate results"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one intermediate result."""
    return f"{checkpoint_root(spark).rstrip('/')}/relata-scratch/{label}-{uuid.uuid4().hex}"


# How a step that is written once runs. Its shuffle files go when its query ends, not when the driver
# happens to collect garbage. Python workers get long texts a few MB at a time: executors hold each
# batch several times over, in the JVM and in every worker.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Queries run inside have :data:`STEP_SETTINGS`; the session's own settings come back."""
    before = {name: spark.conf.get(name, None) for name in STEP_SETTINGS}
    for name, value in STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return it read back.

    The written rows replace the shuffles behind them, whose files are removed at once: a job of
    many steps holds the disk of one.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with step_settings(spark):
        df.write.parquet(path)
    # Read with the written schema: an empty result leaves no file to infer one from.
    back = spark.read.schema(df.schema).parquet(path)
    _written[back] = path
    return back


def discard(*results: DataFrame) -> None:
    """Remove the rows that :func:`materialize` wrote for ``results``, which nothing reads any more.

    Only what :func:`materialize` returned in this process can be removed; anything else raises.
    """
    for result in results:
        path = _written.pop(result)
        # Replacing the rows by none works on every file system that Spark writes to.
        result.sparkSession.range(0).write.mode("overwrite").parquet(path)
