"""Writing layers and reading them back.

Every write replaces the whole target folder, so a rerun after a stopped run repairs a partly
written table instead of adding to it. Row counts are observed while the data is written, with
no second pass over it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from relata.operators.star import Star

log = logging.getLogger(__name__)


def rebalance_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    Without it every task writes a file into every partition it holds (tasks x partitions
    small files). The ``rebalance`` hint lets adaptive execution shuffle by the partition
    columns, merge small shuffle partitions and split a skewed one, so a hot partition value is
    still written by several tasks.
    """
    return df.hint("rebalance", *partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Overwrite ``path`` with ``df`` as Parquet and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        observed = rebalance_for_write(observed, partition_by)
    # Static: a session set to dynamic overwrite would keep rows of the old table.
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows to %s", rows, path)
    return rows


def write_parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the rows read back from it."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Options that make the CSV copy conventional: quotes escaped by doubling, empty strings kept
# as "" so they read back as empty rather than null, and no trimming of leading or trailing
# white space inside values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV with a header; nulls and NaN as empty."""
    cleaned = df.select(
        *[
            F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
            if f.dataType.typeName() in ("double", "float")
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    cleaned.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# On read, only an unquoted empty field is a null; a quoted empty field ("") is an empty
# string. Spark maps a field to null when it equals nullValue, so reads use a marker that
# report text never holds, and empty strings keep their own meaning.
_READ_NULL_MARKER = "\u0000null\u0000"


def read_csv(df_schema, spark, path: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with the declared schema."""
    options = {**CSV_OPTIONS, "nullValue": _READ_NULL_MARKER, "emptyValue": ""}
    return (
        spark.read.schema(df_schema)
        .options(**options)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return it read back with the same column types."""
    write_csv(df, path)
    return read_csv(df.schema, df.sparkSession, path)


def write_facts_partitioned(facts: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with facts partitioned by year and metric_id; read them back.

    A read filtered on year and metric_id then lists only the matching folders.
    """
    write_parquet(facts, path, partition_by=["year", "metric_id"])
    back = facts.sparkSession.read.parquet(path)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in facts.schema.fields])


# The gold fact table is partitioned by year and metric: a question about one year and one
# metric lists only its folders (static pruning on year, dynamic pruning on the metric through
# the join with the metric dimension).
FACT_PARTITIONS = ["year", "metric_id"]


def read_partitioned(df_schema, spark, path: str) -> DataFrame:
    """Read a table written with partition columns back in its original column order and
    types (partition columns otherwise come last, typed by inference)."""
    return spark.read.schema(df_schema).parquet(path).select(*df_schema.fieldNames())


def write_star(star: Star, root: str) -> Star:
    """Write the three gold tables under ``root`` and return them read back.

    The location ids of both the dimension and the facts come from one numbering that was
    written once to the checkpoint folder, so every read sees the same ids and the two tables
    agree however often they are recomputed. Facts are partitioned by year and metric.
    """
    spark = star.facts.sparkSession
    counts = {
        "dim_location": write_parquet(star.dim_location, f"{root}/dim_location"),
        "dim_metric": write_parquet(star.dim_metric, f"{root}/dim_metric"),
        "fct_mvi": write_parquet(star.facts, f"{root}/fct_mvi", partition_by=FACT_PARTITIONS),
    }
    log.info("gold star written under %s: %s", root, counts)
    return Star(
        spark.read.parquet(f"{root}/dim_location"),
        spark.read.parquet(f"{root}/dim_metric"),
        read_partitioned(star.facts.schema, spark, f"{root}/fct_mvi"),
    )
