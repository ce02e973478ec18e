"""Report deliveries as a stream.

Deliveries land as Parquet files (rows shaped like ``report_files``) in a folder; each new file
is picked up by the file stream source. Two jobs run over that stream:

* :func:`ingest_report_stream` appends every delivery's silver rows to a silver table. The
  Parquet file sink commits each micro-batch through its metadata log together with the
  query's checkpoint, so a stopped and restarted query neither loses nor repeats rows.
* :func:`stream_region_totals` merges each micro-batch into the newest-value table and
  rewrites the regional totals of the (agency, year) pairs it touched. Both writes are
  idempotent (a max-over-struct merge and a dynamic partition overwrite), so a batch replayed
  after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relata.config import DEFAULT_LAYOUT, ReportLayout
from relata.operators.deliveries import region_totals_by_agency
from relata.operators.ingest import deliveries_without_layout, report_to_silver
from relata.plans.pipeline import update_newest_values
from relata.sources.scratch import materialize
from relata.sources.sinks import rebalance_for_write

REPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("agency", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def read_delivery_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of deliveries from Parquet files under ``source`` (a folder or a glob).

    Files are taken oldest first, so deliveries are processed in arrival order across
    micro-batches.
    """
    reader = spark.readStream.schema(REPORT_FILES_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ingest_report_stream(
    spark: SparkSession,
    source: str,
    report_layouts: DataFrame,
    silver_path: str,
    skipped_path: str,
    checkpoint: str,
    layout: ReportLayout = DEFAULT_LAYOUT,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every delivery available under ``source`` and stop.

    Silver rows are appended to ``silver_path`` and deliveries without a layout to
    ``skipped_path``; each sink keeps its progress under ``checkpoint``. Calling this again
    after more files arrive, or after a stop, continues from the checkpoint.
    """
    deliveries = read_delivery_stream(spark, source, max_files_per_trigger)
    silver = report_to_silver(deliveries, report_layouts, layout)
    skipped = deliveries_without_layout(deliveries, report_layouts)
    queries = [
        silver.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/silver")
        .trigger(availableNow=True)
        .start(silver_path),
        skipped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/skipped")
        .trigger(availableNow=True)
        .start(skipped_path),
    ]
    for q in queries:
        q.awaitTermination()


def stream_region_totals(
    spark: SparkSession,
    source: str,
    report_layouts: DataFrame,
    place_regions: DataFrame,
    store: str,
    totals_path: str,
    checkpoint: str,
    layout: ReportLayout = DEFAULT_LAYOUT,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per-agency regional totals of total violent deaths current as deliveries arrive.

    Each micro-batch is merged into the newest-value table at ``store``; the totals of the
    (agency, year) pairs present in the batch are then recomputed from their part of that table,
    the only part that a batch reads, and replace their partitions of ``totals_path``. A newer edition replaces older values, so totals can
    fall.
    """
    deliveries = read_delivery_stream(spark, source, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Parsed once and written: the merge reads it more than once.
        silver = materialize(
            report_to_silver(batch, report_layouts, layout, keep=["agency", "received_at"]),
            f"stream-batch-{batch_id}",
        )
        totals = region_totals_by_agency(update_newest_values(store, silver), place_regions)
        (
            rebalance_for_write(totals, ["agency", "year"])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("agency", "year")
            .parquet(totals_path)
        )

    query = (
        deliveries.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
