"""Writing layers, the two-stage run, merges into stored tables, and the streaming jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from relata.operators import ingest
from relata.operators.deliveries import newest_values, region_totals_by_agency
from relata.plans import pipeline, reports, supplied
from relata.sources.sinks import write_csv_roundtrip, write_facts_partitioned, write_parquet
from relata.streaming import deliveries as streaming


def _inputs(spark, base):
    return (
        spark.read.parquet(f"{base}/report_files.parquet"),
        spark.read.parquet(f"{base}/report_layouts.parquet"),
        spark.read.parquet(f"{base}/place_regions.parquet"),
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_run_report_to_star_is_repeatable(spark, data_root, out_dir):
    base = str(data_root / "odd")
    files, layouts, regions = _inputs(spark, base)
    first = pipeline.run_report_to_star(files, layouts, regions, out_dir)
    facts1 = _rows(spark.read.parquet(f"{out_dir}/gold/fct_mvi"))
    dim1 = _rows(spark.read.parquet(f"{out_dir}/gold/dim_location"))
    assert first.row_counts["fact"] == 14 * first.row_counts["silver"]
    assert first.row_counts["dim_metric"] == 7
    # A stopped run leaves only silver behind; the next full run replaces every table.
    write_parquet(spark.read.parquet(f"{out_dir}/gold/fct_mvi").limit(3), f"{out_dir}/gold/fct_mvi")
    second = pipeline.run_report_to_star(files, layouts, regions, out_dir)
    assert second.row_counts == first.row_counts
    assert _rows(spark.read.parquet(f"{out_dir}/gold/fct_mvi")) == facts1
    assert _rows(spark.read.parquet(f"{out_dir}/gold/dim_location")) == dim1
    counts = {r.table_name: r.row_count for r in pipeline.layer_row_counts(spark, out_dir).collect()}
    assert counts == {k: first.row_counts[k] for k in ("silver", "dim_location", "dim_metric", "fact")}


def test_report_ids_follow_first_position(spark, data_root, out_dir):
    base = str(data_root / "odd")
    files, layouts, regions = _inputs(spark, base)
    pipeline.run_report_to_star(files, layouts, regions, out_dir)
    silver = spark.read.parquet(f"{out_dir}/silver/report_rows").collect()
    first = {}
    for r in silver:
        pos = (r.source_file.encode(), r.line_no, r.location.encode())
        if r.location not in first or pos < first[r.location]:
            first[r.location] = pos
    order = sorted(first, key=lambda name: first[name])
    dim = {r.location_name: r.location_id for r in spark.read.parquet(f"{out_dir}/gold/dim_location").collect()}
    assert [dim[name] for name in order] == list(range(1, len(order) + 1))


def test_missing_input_fails(spark, out_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        reports.run_report_to_star_job(spark, f"{out_dir}/nothing-here", root=out_dir)


def test_merges_are_order_independent(spark, data_root, out_dir):
    base = str(data_root / "odd")
    files, layouts, _ = _inputs(spark, base)
    silver = ingest.report_to_silver(files, layouts, keep=["agency", "received_at"])
    at_once = _rows(newest_values(silver))
    store = f"{out_dir}/newest"
    late_first = silver.where(F.year("received_at") >= 2023)
    early = silver.where(F.year("received_at") < 2023)
    pipeline.merge_newest_values(store, late_first)
    pipeline.merge_newest_values(store, early)
    merged = pipeline.merge_newest_values(store, late_first)
    assert _rows(merged) == at_once


def test_location_dim_upsert_keeps_ids(spark, data_root, out_dir):
    base = str(data_root / "odd")
    old = _rows(supplied.build_location_dim_job(spark, base))
    result = reports.location_dim_upsert_job(spark, base, root=out_dir)
    rows = _rows(result)
    assert set(old) <= set(rows)
    ids = sorted(r[0] for r in rows)
    assert ids == list(range(1, len(ids) + 1))
    names = [r[1] for r in rows]
    assert len(names) == len(set(names))
    silver_names = {r.location for r in ingest.report_to_silver(*_inputs(spark, base)[:2]).collect()}
    assert silver_names <= set(names)


def test_csv_round_trip(spark, out_dir):
    # Made-up names with quotes, commas, semicolons, accents, padding and an empty string.
    df = spark.createDataFrame(
        [
            (1.5, 'São "Paulo", SP; x'),
            (float("nan"), ""),
            (None, "  padded  "),
            (1e7, "line"),
        ],
        "v double, location string",
    )
    back = write_csv_roundtrip(df, f"{out_dir}/csv")
    got = sorted(
        ((r.v if r.v is None or not math.isnan(r.v) else "nan", r.location) for r in back.collect()),
        key=repr,
    )
    expected = [(1.5, 'São "Paulo", SP; x'), (None, ""), (None, "  padded  "), (1e7, "line")]
    assert got == sorted(expected, key=repr)
    header = spark.read.text(f"{out_dir}/csv").first()["value"]
    assert header == "v,location"


def test_csv_job_matches_input(spark, data_root):
    base = str(data_root / "odd")
    back = supplied.sink_csv_job(spark, base)
    wide = spark.read.parquet(f"{base}/wide_stats.parquet").drop("source_file", "line_no")
    expected = wide.select(
        *[F.when(~F.isnan(c), F.col(c)).alias(c) if c != "location" else F.col(c) for c in wide.columns]
    )
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_parquet_overwrite_leaves_one_copy(spark, data_root):
    base = str(data_root / "sf0.001")
    back = reports.sink_parquet_job(spark, base)
    silver = ingest.report_to_silver(*_inputs(spark, base)[:2])
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in silver.schema]
    assert _rows(back) == _rows(silver)


def test_partitioned_facts_prune(spark, data_root, out_dir):
    base = str(data_root / "sf0.001")
    facts = supplied.supplied_star(spark, base).facts.select("location_id", "metric_id", "year", "value")
    back = write_facts_partitioned(facts, f"{out_dir}/facts")
    assert _rows(back) == _rows(facts)
    sliced = back.where("year = 2025 AND metric_id = 7")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "metric_id" in plan
    assert _rows(sliced) == _rows(facts.where("year = 2025 AND metric_id = 7"))


def _land(spark, files, folder, parts):
    """Write deliveries as several Parquet files, as they would arrive in a landing folder."""
    ordered = files.orderBy("received_at", "file_id")
    ordered.repartitionByRange(parts, "received_at", "file_id").write.mode("append").parquet(folder)


def test_stream_ingest_survives_restart(spark, data_root, out_dir):
    base = str(data_root / "odd")
    files, layouts, _ = _inputs(spark, base)
    landing = f"{out_dir}/landing"
    cut = F.year("received_at") < 2023
    _land(spark, files.where(cut), landing, 2)
    args = (landing, layouts, f"{out_dir}/silver", f"{out_dir}/skipped", f"{out_dir}/ckpt")
    streaming.ingest_report_stream(spark, *args, max_files_per_trigger=1)
    _land(spark, files.where(~cut), landing, 3)
    streaming.ingest_report_stream(spark, *args, max_files_per_trigger=1)
    streaming.ingest_report_stream(spark, *args)
    got = spark.read.parquet(f"{out_dir}/silver")
    assert _rows(got) == _rows(ingest.report_to_silver(files, layouts))
    skipped = {r.file_id for r in spark.read.parquet(f"{out_dir}/skipped").collect()}
    assert skipped == {r.file_id for r in files.join(layouts, "source_file", "left_anti").collect()}


def test_stream_totals_match_batch(spark, data_root, out_dir):
    base = str(data_root / "odd")
    files, layouts, regions = _inputs(spark, base)
    landing = f"{out_dir}/landing"
    cut = F.year("received_at") < 2024
    _land(spark, files.where(cut), landing, 2)
    args = (landing, layouts, regions, f"{out_dir}/newest", f"{out_dir}/totals", f"{out_dir}/ckpt")
    streaming.stream_region_totals(spark, *args, max_files_per_trigger=1)
    _land(spark, files.where(~cut), landing, 2)
    streaming.stream_region_totals(spark, *args, max_files_per_trigger=1)
    got = spark.read.schema("region string, year int, total_mvi_deaths double, agency string").parquet(
        f"{out_dir}/totals"
    )
    silver = ingest.report_to_silver(files, layouts, keep=["agency", "received_at"])
    expected = region_totals_by_agency(newest_values(silver), regions)
    cols = ["agency", "region", "year", "total_mvi_deaths"]
    assert _rows(got.select(*cols)) == _rows(expected.select(*cols))


def test_command_line(spark, data_root, out_dir, capsys):
    from relata.__main__ import available_jobs, main

    assert "top_locations_by_metric" in available_jobs()
    assert main(["jobs"]) == 0
    assert "region_totals_by_year" in capsys.readouterr().out
    base = str(data_root / "sf0.001")
    assert main(["job", "region_totals_by_year", "--folder", base, "--out", f"{out_dir}/totals"]) == 0
    written = spark.read.parquet(f"{out_dir}/totals")
    assert _rows(written) == _rows(supplied.region_totals_by_year_job(spark, base))
    assert main(["job", "no_such_job", "--folder", base]) == 2


def test_report_to_silver_writes_all_outputs(spark, data_root, out_dir):
    base = str(data_root / "odd")
    silver = reports.report_to_silver_job(spark, base, root=out_dir)
    csv_lines = spark.read.text(f"{out_dir}/silver/report_rows_csv")
    header = csv_lines.first()["value"]
    assert header.split(",")[:3] == ["file_id", "source_file", "line_no"]
    assert csv_lines.count() >= silver.count() + 1
    skipped = spark.read.parquet(f"{out_dir}/silver/skipped_deliveries")
    files, layouts, _ = _inputs(spark, base)
    assert _rows(skipped.select("file_id")) == _rows(
        files.join(layouts, "source_file", "left_anti").select("file_id")
    )
