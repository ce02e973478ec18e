"""Physical plans: filters and column pruning reach the scan, top-k stays an ordered limit,
per-group top-k is limited before its shuffle, and no job pairs every row with every other or
evaluates Python row by row."""

from __future__ import annotations

import pytest

from relata.config import DEFAULT_STAR
from relata.operators import consolidation, star
from relata.operators.deliveries import latest_rate_leaders, newest_values
from relata.operators.history import value_history
from relata.operators.validation import check_layouts
from relata.plans import reports, supplied


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_top_k_pushes_filter_and_prunes_columns(spark, folder):
    plan = _plan(supplied.top_k_job(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [Not(EqualNullSafe(location,Total Nacional))]" in plan
    assert "ReadSchema: struct<source_file:string,line_no:bigint,mvi_absoluto_2025:double,location:string>" in plan


def test_single_metric_question_reads_one_measure(spark, folder):
    plan = _plan(supplied.top_locations_by_metric_job(spark, folder))
    assert "TakeOrderedAndProject" in plan
    scans = [line for line in plan.splitlines() if "wide_stats.parquet" in line]
    assert scans and all("mvi_absoluto" not in line and "latrocinio" not in line for line in scans)


def test_per_group_top_k_is_limited_before_the_shuffle(spark, folder):
    assert "WindowGroupLimit" in _plan(supplied.top_locations_per_region_job(spark, folder))
    assert "WindowGroupLimit" in _plan(reports.latest_rate_leaders_job(spark, folder))


@pytest.mark.parametrize(
    "job",
    [
        supplied.sum_by_group_job,
        supplied.sort_descending_job,
        supplied.rank_within_region_job,
        supplied.reconcile_total_row_job,
        reports.report_to_silver_job,
        reports.edition_revision_diff_job,
        reports.year_over_year_change_job,
        reports.late_delivery_report_job,
        reports.agency_disagreement_job,
    ],
)
def test_no_pairs_and_no_python(spark, folder, job):
    plan = _plan(job(spark, folder))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_gold_sql_prunes_fact_partitions(spark, folder, out_dir):
    top = supplied.gold_sql_top_locations_job(spark, folder, root=out_dir)
    plan = _plan(top)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert "dynamicpruning" in plan.lower()


def test_region_questions_number_no_locations(spark, folder, monkeypatch):
    def fail(*_):
        raise AssertionError("numbered locations")

    monkeypatch.setattr("relata.operators.star.assign_surrogate_keys", fail)
    for job in (
        supplied.top_locations_by_metric_job,
        supplied.region_totals_by_year_job,
        supplied.sum_by_group_job,
        supplied.top_locations_per_region_job,
        supplied.cast_year_label_job,
    ):
        job(spark, folder)


def test_facts_become_wide_rows_before_the_shuffle(spark):
    facts = spark.createDataFrame([("a", 10, 1, 7, 2025, 1.5)], "source_file string, line_no long, location_id long, metric_id long, year long, value double")
    places = spark.createDataFrame([(1, "Here")], "location_id long, location_name string")
    wide = star.wide_from_facts(facts, places, star.metric_dimension(spark))
    assert "pivotfirst" not in _plan(wide).lower()
    assert wide.first()["mvi_taxa_2025"] == 1.5


def test_agencies_meet_on_one_shuffle(spark):
    columns = "agency string, location string, year int, edition int, received_at timestamp, file_id long, line_no long"
    lines = spark.createDataFrame([], columns + "".join(f", {m} double" for m in star.DEFAULT_STAR.metrics))
    regions = spark.createDataFrame([], "location_name string, region_name string, state_code string")
    plan = _plan(consolidation.winning_values(lines, regions))
    assert "hashpartitioning(location" in plan and "hashpartitioning(agency" not in plan


def _made_up_silver(spark):
    star = DEFAULT_STAR
    sides = [f"double(id) as {m}_{side}" for m in star.metrics for side in ("prev", "curr")]
    return spark.range(9).selectExpr(
        "string(id % 2) as agency", "string(id) as location", "2001 as year_prev", "2002 as year_curr",
        "timestamp_seconds(id) as received_at", "id as file_id", "id as line_no", *sides,
    )


def test_latest_leaders_read_the_values_once(spark):
    leaders = latest_rate_leaders(newest_values(_made_up_silver(spark)))
    assert _plan(leaders).count("Range (") == 1
    got = [(r["agency"], r["year"], r["position"], r["location"]) for r in leaders.where("position <= 2").collect()]
    assert sorted(got) == [("0", 2002, 1, "8"), ("0", 2002, 2, "6"), ("1", 2002, 1, "7"), ("1", 2002, 2, "5")]


def test_history_needs_one_shuffle(spark):
    plan = _plan(value_history(_made_up_silver(spark)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_layout_check_splits_a_body_once(spark):
    files = spark.createDataFrame([(1, "a", b"Total Nacional;1\n")], "file_id long, source_file string, body binary")
    layouts = spark.createDataFrame([("a", 0, 1, 2001, 2002)], "source_file string, first_line int, end_line int, year_prev int, year_curr int")
    checked = check_layouts(files, layouts).select("problem")
    assert checked.first()["problem"] is None
    assert _plan(checked).count("split(") == 1
