"""The star built from supplied wide rows, and the questions over it, against reference SQL."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from relata.operators import analytics, quality, reporting
from relata.operators import star as star_ops
from relata.plans import supplied

ORACLES = {
    "top_locations_by_metric": (supplied.top_locations_by_metric_job, analytics.TOP_LOCATIONS_BY_METRIC_SQL, True),
    "region_totals_by_year": (supplied.region_totals_by_year_job, analytics.REGION_TOTALS_BY_YEAR_SQL, True),
    "region_totals_ranked": (supplied.region_totals_ranked_job, analytics.REGION_TOTALS_RANKED_SQL, True),
    "state_totals_by_year": (supplied.state_totals_by_year_job, analytics.STATE_TOTALS_BY_YEAR_SQL, True),
    "region_share_of_national": (supplied.region_share_of_national_job, analytics.REGION_SHARE_OF_NATIONAL_SQL, False),
    "sum_by_group": (supplied.sum_by_group_job, analytics.SUM_BY_GROUP_SQL, False),
    "region_totals_all_metrics": (supplied.region_totals_all_metrics_job, analytics.REGION_TOTALS_ALL_METRICS_SQL, False),
    "top_locations_per_region": (supplied.top_locations_per_region_job, analytics.TOP_LOCATIONS_PER_REGION_SQL, False),
    "rank_within_region": (supplied.rank_within_region_job, analytics.RANK_WITHIN_REGION_SQL, False),
    "rate_outliers_by_region": (supplied.rate_outliers_by_region_job, analytics.RATE_OUTLIERS_BY_REGION_SQL, False),
    "top_k": (supplied.top_k_job, analytics.TOP_K_SQL, True),
    "sort_descending": (supplied.sort_descending_job, analytics.SORT_DESCENDING_SQL, False),
    "missing_value_profile": (supplied.missing_value_profile_job, quality.MISSING_VALUE_PROFILE_SQL, False),
    "repeated_location_report": (supplied.repeated_location_report_job, quality.REPEATED_LOCATION_REPORT_SQL, False),
    "unmapped_locations": (supplied.unmapped_locations_job, quality.UNMAPPED_LOCATIONS_SQL, False),
    "lookup_key_check": (supplied.lookup_key_check_job, quality.LOOKUP_KEY_CHECK_SQL, False),
    "reconcile_total_row": (supplied.reconcile_total_row_job, quality.RECONCILE_TOTAL_ROW_SQL, False),
    "mvi_component_check": (supplied.mvi_component_check_job, quality.MVI_COMPONENT_CHECK_SQL, False),
    "distinct_members": (supplied.distinct_members_job, star_ops.DISTINCT_MEMBERS_SQL, False),
    "assign_surrogate_keys": (supplied.assign_surrogate_keys_job, star_ops.ASSIGN_SURROGATE_KEYS_SQL, False),
    "flag_total_row": (supplied.flag_total_row_job, star_ops.FLAG_TOTAL_ROW_SQL, False),
    "lookup_region": (supplied.lookup_region_job, star_ops.LOOKUP_REGION_SQL, False),
    "build_location_dim": (supplied.build_location_dim_job, star_ops.BUILD_LOCATION_DIM_SQL, False),
    "unpivot_metric_year": (supplied.unpivot_metric_year_job, star_ops.UNPIVOT_METRIC_YEAR_SQL, False),
    "cast_year_label": (supplied.cast_year_label_job, star_ops.CAST_YEAR_LABEL_SQL, False),
    "resolve_foreign_keys": (supplied.resolve_foreign_keys_job, star_ops.RESOLVE_FOREIGN_KEYS_SQL, False),
    "build_fact_table": (supplied.build_fact_table_job, star_ops.RESOLVE_FOREIGN_KEYS_SQL, False),
    "star_join": (supplied.star_join_job, star_ops.STAR_JOIN_SQL, False),
    "filter_star_slice": (supplied.filter_star_slice_job, star_ops.FILTER_STAR_SLICE_SQL, False),
    "wide_from_facts": (supplied.wide_from_facts_job, star_ops.WIDE_FROM_FACTS_SQL, False),
    "ranked_bar_table": (supplied.ranked_bar_table_job, reporting.RANKED_BAR_TABLE_SQL, False),
    "grouped_bar_table": (supplied.grouped_bar_table_job, reporting.GROUPED_BAR_TABLE_SQL, True),
}


def _norm(rows):
    out = []
    for r in rows:
        out.append(
            tuple(
                ("nan" if math.isnan(v) else round(v, 6)) if isinstance(v, float) else v
                for v in r
            )
        )
    return out


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("wide_stats", "place_regions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql, ordered = ORACLES[name]
    base = str(data_root / folder)
    got = _norm(tuple(r) for r in job(spark, base).collect())
    expected = _norm(_duck(base, sql))
    if ordered:
        assert got == expected
    else:
        assert sorted(map(repr, got)) == sorted(map(repr, expected))


WIDE_SCHEMA = ", ".join(
    ["source_file string", "line_no bigint"]
    + [f"{m}_{y} double" for m in star_ops.DEFAULT_STAR.metrics for y in (2024, 2025)]
    + ["mvi_variacao_pct double", "location string"]
)


def _wide_row(source, line, location, base, rate=None):
    values = []
    for i, m in enumerate(star_ops.DEFAULT_STAR.metrics):
        for y in (0, 1):
            values.append(rate if m == "mvi_taxa" else base + i + y)
    return (source, line, *values, 1.0, location)


@pytest.fixture()
def small_star_inputs(spark):
    # Made-up wide rows: a repeated row, the same name in two files, a NaN rate, an unmapped
    # name and an upper-case variant of the total.
    nan = float("nan")
    wide = spark.createDataFrame(
        [
            _wide_row("b.csv", 3, "Beta", 10.0, 5.0),
            _wide_row("a.csv", 10, "Total Nacional", 100.0, None),
            _wide_row("a.csv", 12, "Alpha", 1.0, 7.5),
            _wide_row("a.csv", 12, "Alpha", 1.0, 7.5),
            _wide_row("a.csv", 13, "Gamma", 2.0, nan),
            _wide_row("b.csv", 1, "Alpha", 3.0, 9.0),
            _wide_row("b.csv", 2, "TOTAL NACIONAL", 4.0, 1.0),
        ],
        WIDE_SCHEMA,
    )
    regions = spark.createDataFrame(
        [
            ("Alpha", "North", "AA"),
            ("Alpha", "North", "AA"),
            ("Beta", "South", "BB"),
            ("Total Nacional", "Nacional", None),
        ],
        "location_name string, region_name string, state_code string",
    )
    return wide, regions


def test_location_dim_first_seen(spark, small_star_inputs):
    wide, regions = small_star_inputs
    dim = star_ops.build_location_dim(wide, regions).orderBy("location_id").collect()
    assert [(r.location_id, r.location_name, r.region, r.is_national) for r in dim] == [
        (1, "Total Nacional", "Nacional", True),
        (2, "Alpha", "North", False),
        (3, "Gamma", None, False),
        (4, "TOTAL NACIONAL", None, False),
        (5, "Beta", "South", False),
    ]


def test_ids_do_not_depend_on_partitioning(spark, small_star_inputs):
    wide, regions = small_star_inputs
    expected = star_ops.build_location_dim(wide, regions).collect()
    for parts in (1, 3, 7):
        got = star_ops.build_location_dim(wide.repartition(parts), regions).collect()
        assert sorted(got) == sorted(expected)


def test_facts_are_dense(spark, small_star_inputs):
    wide, regions = small_star_inputs
    s = star_ops.silver_to_star(wide, regions)
    facts = s.facts.collect()
    assert len(facts) == 14 * wide.count()
    rates = [f.value for f in facts if f.metric_id == 7 and f.year == 2025]
    assert sum(1 for v in rates if v is None) == 2  # the null and the NaN rate
    assert not any(isinstance(v, float) and math.isnan(v) for v in rates)
    assert s.dim_metric.count() == 7
    assert s.joined().count() == len(facts)


def test_missing_measure_column_is_named(spark, small_star_inputs):
    wide, regions = small_star_inputs
    with pytest.raises(ValueError, match="latrocinio_2025"):
        star_ops.build_fact_table(wide.drop("latrocinio_2025"), star_ops.build_location_dim(wide, regions))


def test_conflicting_lookup_fails(spark, small_star_inputs):
    wide, regions = small_star_inputs
    bad = regions.union(spark.createDataFrame([("Beta", "East", "BB")], regions.schema))
    with pytest.raises(Exception, match="conflicting region"):
        star_ops.build_location_dim(wide, bad).collect()
    checked = {r.location_name: (r.copies, r.conflicting) for r in quality.lookup_key_check(bad).collect()}
    assert checked == {"Alpha": (2, False), "Beta": (2, True)}


def test_top_and_totals_on_small_star(spark, small_star_inputs):
    wide, regions = small_star_inputs
    joined = star_ops.silver_to_star(wide, regions).joined()
    top = analytics.top_locations_by_metric(joined).collect()
    assert [tuple(r) for r in top] == [
        ("Alpha", "North", 9.0),
        ("Alpha", "North", 7.5),
        ("Alpha", "North", 7.5),
        ("Beta", "South", 5.0),
        ("TOTAL NACIONAL", None, 1.0),
    ]
    totals = {(r.region, r.year): r.total_mvi_deaths for r in analytics.region_totals_by_year(joined).collect()}
    assert totals[("North", 2024)] == (1 + 5) * 2 + (3 + 5)
    assert totals[(None, 2025)] == (2 + 6) + (4 + 6)
    assert ("Nacional", 2024) not in totals


def test_wide_from_facts_round_trip(spark, data_root):
    base = str(data_root / "odd")
    back = supplied.wide_from_facts_job(spark, base)
    wide = spark.read.parquet(f"{base}/wide_stats.parquet")
    cols = back.columns
    expected = wide.select(
        *[
            F.when(~F.isnan(c), F.col(c)).alias(c) if c not in ("source_file", "line_no", "location") else F.col(c)
            for c in cols
        ]
    ).distinct()
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_chart_tables(spark, data_root):
    base = str(data_root / "sf0.01")
    joined = supplied.supplied_star(spark, base).joined()
    top = analytics.top_locations_by_metric(joined)
    bars = reporting.ranked_bar_table(top, "state", "region", "mvi_rate_2025").orderBy("position").collect()
    assert [b.position for b in bars] == [1, 2, 3, 4, 5]
    assert [b.value for b in bars] == [r.mvi_rate_2025 for r in top.collect()]
    grouped = supplied.grouped_bar_table_job(spark, base)
    assert grouped.columns == ["region", "2024", "2025"]
    totals = {(r.region, r.year): r.total_mvi_deaths for r in analytics.region_totals_by_year(joined).collect()}
    for r in grouped.collect():
        assert r["2024"] == totals.get((r.region, 2024))
        assert r["2025"] == totals.get((r.region, 2025))
    labels = supplied.format_value_labels_job(spark, base).collect()
    assert {lab.chart for lab in labels} == {"top_rate", "region_total"}
    for lab in labels:
        if lab.chart == "region_total" and lab.value is not None:
            assert lab.label == str(int(math.floor(lab.value + 0.5)))


def test_quantiles_within_tolerance(spark, data_root):
    base = str(data_root / "sf0.01")
    got = supplied.rate_quantiles_approx_job(spark, base).collect()
    joined = supplied.supplied_star(spark, base).joined()
    values = (
        joined.where("metric_code = 'mvi_taxa' AND NOT is_national AND value IS NOT NULL")
        .groupBy("region", "year")
        .agg(F.sort_array(F.collect_list("value")).alias("v"))
        .collect()
    )
    exact = {(r.region, r.year): r.v for r in values}
    for r in got:
        vals = exact[(r.region, r.year)]
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = next(i for i, v in enumerate(vals) if i + 1 >= q * n)
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_sql_over_gold_matches_dataframe_queries(spark, data_root, out_dir):
    base = str(data_root / "odd")
    top = supplied.gold_sql_top_locations_job(spark, base, root=out_dir)
    assert [tuple(r) for r in top.collect()] == [
        tuple(r) for r in supplied.top_locations_by_metric_job(spark, base).collect()
    ]
    totals = supplied.gold_sql_region_totals_job(spark, base, root=out_dir)
    assert [tuple(r) for r in totals.collect()] == [
        tuple(r) for r in supplied.region_totals_by_year_job(spark, base).collect()
    ]
    from relata.plans import gold_sql

    ranked = gold_sql.region_totals_ranked_sql(spark, out_dir)
    assert [tuple(r) for r in ranked.collect()] == [
        tuple(r) for r in supplied.region_totals_ranked_job(spark, base).collect()
    ]


def test_sliced_star_equals_filtered_star(spark, small_star_inputs, out_dir):
    wide, regions = small_star_inputs
    s = star_ops.silver_to_star(wide, regions)
    full = s.joined()
    for metrics, years in ((["mvi_taxa"], [2025]), (["mvi_absoluto"], None), (None, [2024])):
        cond = F.lit(True)
        if metrics:
            cond = cond & F.col("metric_code").isin(*metrics)
        if years:
            cond = cond & F.col("year").isin(*years)
        expected = sorted(map(repr, full.where(cond).collect()))
        assert sorted(map(repr, s.joined(metrics, years).collect())) == expected
        stored = star_ops.Star(s.dim_location, s.dim_metric, s.facts)
        assert sorted(map(repr, stored.joined(metrics, years).collect())) == expected


def test_name_variant_match_brute_force(spark, data_root):
    import unicodedata

    base = str(data_root / "odd")
    wide = {r.location for r in spark.read.parquet(f"{base}/wide_stats.parquet").select("location").collect()}
    lookup = {}
    for r in spark.read.parquet(f"{base}/place_regions.parquet").collect():
        lookup[r.location_name] = r.region_name

    def key(name):
        return " ".join(unicodedata.normalize("NFC", name).casefold().split())

    by_key = {}
    for name in lookup:
        by_key.setdefault(key(name), []).append(name)
    expected = {}
    for name in wide - set(lookup):
        matches = by_key.get(key(name), [])
        if len(matches) == 1:
            expected[name] = (matches[0], lookup[matches[0]])
    got = {r.location: (r.matched_name, r.region) for r in supplied.name_variant_match_job(spark, base).collect()}
    assert got == expected
    assert expected
