"""Loading the input tables of a data folder.

A data folder holds one Parquet table per name: ``report_files`` (delivered report bytes),
``report_layouts`` (where each file's data block lies), ``wide_stats`` (supplied typed wide
rows) and ``place_regions`` (the location-to-region lookup). Reads keep the stored schema, so
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_FILES = "report_files"
REPORT_LAYOUTS = "report_layouts"
WIDE_STATS = "wide_stats"
PLACE_REGIONS = "place_regions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` with its stored schema; a missing path raises."""
    return spark.read.parquet(table_path(folder, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Any saved layer, read with its stored column names and types."""
    return spark.read.parquet(path)


def table_stream_source(folder: str, name: str) -> str:
    """A path pattern matching exactly the table ``name`` of ``folder``, usable as a file
    stream source (which needs a folder or a glob, not a single file)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"
