"""Delivery questions and validations against brute-force Python over the odd tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from relata.plans import reports
from tests import report_model as model


@pytest.fixture(scope="module")
def odd(spark, data_root):
    base = str(data_root / "odd")
    files = [r.asDict() for r in spark.read.parquet(f"{base}/report_files.parquet").collect()]
    layouts = [r.asDict() for r in spark.read.parquet(f"{base}/report_layouts.parquet").collect()]
    regions = [r.asDict() for r in spark.read.parquet(f"{base}/place_regions.parquet").collect()]
    silver = model.silver_rows(files, layouts)
    by_id = {f["file_id"]: f for f in files}
    for row in silver.values():
        row["agency"] = by_id[row["file_id"]]["agency"]
        row["received_at"] = by_id[row["file_id"]]["received_at"]
    return base, files, layouts, regions, silver


def _values(silver):
    """One record per silver row, metric and year."""
    for row in silver.values():
        for m in model.METRICS:
            for side in ("prev", "curr"):
                yield {
                    "agency": row["agency"],
                    "location": row["location"],
                    "metric_code": m,
                    "year": row[f"year_{side}"],
                    "value": row[f"{m}_{side}"],
                    "file_id": row["file_id"],
                    "edition": row["year_curr"],
                    "received_at": row["received_at"],
                    "line_no": row["line_no"],
                }


def _newest(silver):
    best = {}
    for v in _values(silver):
        key = (v["agency"], v["location"], v["metric_code"], v["year"])
        rank = (v["edition"], v["received_at"], v["file_id"], -v["line_no"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, v)
    return {k: v for k, (_, v) in best.items()}


def test_newest_values(spark, odd, out_dir):
    base, _, _, _, silver = odd
    expected = {k: (v["value"], v["file_id"]) for k, v in _newest(silver).items()}
    got = reports.incremental_star_upsert_job(spark, base, root=out_dir).collect()
    assert {(r.agency, r.location, r.metric_code, r.year): (r.value, r.file_id) for r in got} == expected
    assert len(got) == len(expected)


def test_year_over_year_and_disagreement(spark, odd):
    base, _, _, _, silver = odd
    newest = _newest(silver)
    yoy = {}
    for (a, loc, m, y), v in newest.items():
        prev = newest.get((a, loc, m, y - 1))
        if prev is not None:
            change = None if v["value"] is None or prev["value"] is None else v["value"] - prev["value"]
            yoy[(a, loc, m, y)] = (prev["value"], v["value"], change)
    got = {
        (r.agency, r.location, r.metric_code, r.year): (r.prev_value, r.value, r.change)
        for r in reports.year_over_year_change_job(spark, base).collect()
    }
    assert got == yoy
    per_cell = defaultdict(list)
    for (a, loc, m, y), v in newest.items():
        if v["value"] is not None:
            per_cell[(loc, m, y)].append(v["value"])
    expected = {
        k: (len(vs), min(vs), max(vs))
        for k, vs in per_cell.items()
        if len(vs) >= 2 and min(vs) != max(vs)
    }
    got = {
        (r.location, r.metric_code, r.year): (r.agencies, r.min_value, r.max_value)
        for r in reports.agency_disagreement_job(spark, base).collect()
    }
    assert got == expected


def test_national_series(spark, odd):
    base, _, _, _, silver = odd
    expected = {
        (a, m, y): v["value"]
        for (a, loc, m, y), v in _newest(silver).items()
        if loc == "Total Nacional"
    }
    got = {
        (r.agency, r.metric_code, r.year): r.value
        for r in reports.national_series_by_year_job(spark, base).collect()
    }
    assert got == expected


def test_edition_revision_diff(spark, odd):
    base, _, _, _, silver = odd
    chosen = {}
    for v in _values(silver):
        key = (v["agency"], v["edition"], v["location"], v["metric_code"], v["year"])
        rank = (v["received_at"], v["file_id"], -v["line_no"])
        if key not in chosen or rank > chosen[key][0]:
            chosen[key] = (rank, v["value"])
    expected = {}
    for (a, e, loc, m, y), (_, first) in chosen.items():
        if y != e:
            continue
        later = chosen.get((a, e + 1, loc, m, y))
        if later is not None and first is not None and later[1] is not None and first != later[1]:
            expected[(a, loc, m, y)] = (first, later[1])
    got = {
        (r.agency, r.location, r.metric_code, r.year): (r.first_value, r.revised_value)
        for r in reports.edition_revision_diff_job(spark, base).collect()
    }
    assert got == expected


def test_file_level_questions(spark, odd):
    base, files, layouts, _, silver = odd
    by_path = defaultdict(list)
    for f in files:
        by_path[f["source_file"]].append(f)
    dup = {}
    latest = {}
    for path, fs in by_path.items():
        fs = sorted(fs, key=lambda f: (f["received_at"], f["file_id"]))
        first_of = {}
        for f in fs:
            body = bytes(f["body"])
            if body in first_of:
                dup[f["file_id"]] = first_of[body]
            else:
                first_of[body] = f["file_id"]
        last = fs[-1]
        latest[path] = (last["file_id"], last["received_at"], len(fs))
    got = {r.file_id: r.duplicate_of for r in reports.redelivery_dedup_job(spark, base).collect()}
    assert got == dup
    got = {
        r.source_file: (r.file_id, r.received_at, r.deliveries)
        for r in reports.latest_delivery_per_file_job(spark, base).collect()
    }
    assert got == latest

    edition = {lay["source_file"]: lay["year_curr"] for lay in layouts}
    framed = [f for f in files if f["source_file"] in edition]
    late = {}
    for d in framed:
        newer = [
            o["received_at"]
            for o in framed
            if o["agency"] == d["agency"]
            and edition[o["source_file"]] > edition[d["source_file"]]
            and o["received_at"] < d["received_at"]
        ]
        if newer:
            late[d["file_id"]] = min(newer)
    got = {r.file_id: r.newer_seen_at for r in reports.late_delivery_report_job(spark, base).collect()}
    assert got == late

    coverage = {}
    for f in files:
        c = coverage.setdefault(f["agency"], {"n": 0, "paths": set(), "ed": set(), "loc": set(), "t": []})
        c["n"] += 1
        c["paths"].add(f["source_file"])
        c["t"].append(f["received_at"])
        if f["source_file"] in edition:
            c["ed"].add(edition[f["source_file"]])
    for row in silver.values():
        coverage[row["agency"]]["loc"].add(row["location"])
    got = {
        r.agency: (r.deliveries, r.files, r.editions, r.locations, r.first_received, r.last_received)
        for r in reports.agency_coverage_job(spark, base).collect()
    }
    assert got == {
        a: (c["n"], len(c["paths"]), len(c["ed"]), len(c["loc"]), min(c["t"]), max(c["t"]))
        for a, c in coverage.items()
    }
    approx = {r.agency: r.approx_locations for r in reports.distinct_locations_approx_job(spark, base).collect()}
    for agency, c in coverage.items():
        if c["loc"]:
            assert abs(approx[agency] - len(c["loc"])) <= 0.02 * len(c["loc"])


def test_validations(spark, odd):
    base, files, layouts, _, _ = odd
    by_path = {lay["source_file"]: lay for lay in layouts}
    expected = {}
    malformed = {}
    for f in files:
        lay = by_path.get(f["source_file"])
        lines = model.lines_of(f["body"])
        if lay is None:
            expected[f["file_id"]] = "no_layout"
            continue
        if lay["first_line"] >= lay["end_line"] or lay["end_line"] > len(lines):
            expected[f["file_id"]] = "bad_range"
        else:
            first = lines[lay["first_line"]]
            if model.clean_name(first.split(";")[0]) != "Total Nacional":
                expected[f["file_id"]] = "no_total"
        for n, line in model.block(f["body"], lay["first_line"], lay["end_line"]):
            parts = line.split(";")
            if parts[0].strip() != "" and len(parts) != 16:
                malformed[(f["file_id"], n)] = len(parts)
    got = {r.file_id: r.problem for r in reports.layout_validation_job(spark, base).collect()}
    assert got == expected
    got = {(r.file_id, r.line_no): r.field_count for r in reports.malformed_line_report_job(spark, base).collect()}
    assert got == malformed


def test_quarantine(spark, odd, out_dir):
    base, files, layouts, _, _ = odd
    by_path = {lay["source_file"]: lay for lay in layouts}
    expected = set()
    for f in files:
        lay = by_path.get(f["source_file"])
        if lay is None:
            continue
        for n, line in model.block(f["body"], lay["first_line"], lay["end_line"]):
            fields = [p.strip() for p in line.split(";")]
            if fields[0] == "":
                continue
            for name, cell in zip(model.MEASURES, fields[1:16]):
                if cell not in model.NULL_TOKENS and model.parse_number(cell) is None:
                    expected.add((f["file_id"], n, name, cell))
    got = {
        (r.file_id, r.line_no, r.column_name, r.raw)
        for r in reports.unparsed_cell_quarantine_job(spark, base, root=out_dir).collect()
    }
    assert got == expected
    silver = {(r.file_id, r.line_no): r for r in spark.read.parquet(f"{out_dir}/silver/report_rows").collect()}
    assert len(silver) == reports.report_to_silver_job(spark, base).count()
    assert all(silver[file_id, line_no][name] is None for file_id, line_no, name, _ in got)


def test_report_total_reconciliation(spark, odd):
    base, _, _, _, silver = odd
    counts = [f"{m}_{side}" for m in model.METRICS[:6] for side in ("prev", "curr")]
    by_file = defaultdict(list)
    for row in silver.values():
        by_file[row["file_id"]].append(row)
    expected = {}
    for file_id, rows in by_file.items():
        totals = sorted((r for r in rows if r["location"] == "Total Nacional"), key=lambda r: r["line_no"])
        if not totals:
            continue
        for c in counts:
            vals = [r[c] for r in rows if r["location"] != "Total Nacional" and r[c] is not None]
            rows_sum = sum(vals) if vals else None
            published = totals[0][c]
            diff = None if published is None or rows_sum is None else published - rows_sum
            expected[(file_id, c)] = (published, rows_sum, diff)
    got = {
        (r.file_id, r.measure): (r.published, r.rows_sum, r.difference)
        for r in reports.report_total_reconciliation_job(spark, base).collect()
    }
    assert got.keys() == expected.keys()
    for k, (p, s, d) in expected.items():
        gp, gs, gd = got[k]
        assert gp == p and (gs == s or abs(gs - s) < 1e-6) and (gd == d or abs(gd - d) < 1e-6), (k, got[k], expected[k])


DELIVERY_ORACLES = {
    "latest_delivery_per_file": reports.latest_delivery_per_file_job,
    "redelivery_dedup": reports.redelivery_dedup_job,
    "late_delivery_report": reports.late_delivery_report_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DELIVERY_ORACLES))
def test_delivery_reference_sql(spark, data_root, folder, name):
    import duckdb

    from relata.operators import deliveries

    base = str(data_root / folder)
    con = duckdb.connect()
    for t in ("report_files", "report_layouts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    sql = getattr(deliveries, f"{name.upper()}_SQL")
    expected = sorted(map(repr, con.execute(sql).fetchall()))
    got = sorted(map(repr, (tuple(r) for r in DELIVERY_ORACLES[name](spark, base).collect())))
    assert got == expected


def test_latest_rate_leaders(spark, odd):
    base, _, _, _, silver = odd
    newest = _newest(silver)
    by_agency = defaultdict(list)
    for (a, loc, m, y), v in newest.items():
        if m == "mvi_taxa" and loc != "Total Nacional" and v["value"] is not None:
            by_agency[a].append((y, loc, v["value"]))
    expected = set()
    for a, rows in by_agency.items():
        latest = max(y for y, _, _ in rows)
        ranked = sorted(((loc, val) for y, loc, val in rows if y == latest), key=lambda t: (-t[1], t[0].encode()))
        for pos, (loc, val) in enumerate(ranked[:5], start=1):
            expected.add((a, latest, pos, loc, val))
    got = {tuple(r) for r in reports.latest_rate_leaders_job(spark, base).collect()}
    assert got == expected


def test_newest_value_wins_even_when_null(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from relata.operators.deliveries import newest_values

    measures = [f"{m}_{s}" for m in model.METRICS for s in ("prev", "curr")] + ["mvi_variacao_pct"]
    schema = (
        "file_id bigint, source_file string, line_no bigint, year_prev int, year_curr int, "
        "location string, " + ", ".join(f"{c} double" for c in measures)
        + ", agency string, received_at timestamp"
    )

    def row(file_id, line_no, year_curr, received, value):
        cells = [value] * len(measures)
        return (file_id, f"f{file_id}.csv", line_no, year_curr - 1, year_curr, "Acre", *cells,
                "a", dt.datetime(2026, 1, received))

    # Made-up deliveries of one agency: edition 2025 twice (the later arrival has a null), a
    # same-arrival tie broken by file_id, two lines of one file, and an older edition.
    silver = spark.createDataFrame(
        [
            row(1, 10, 2025, 1, 5.0),
            row(2, 10, 2025, 2, None),
            row(3, 11, 2024, 9, 7.0),
            row(4, 12, 2025, 2, None),
            row(4, 13, 2025, 2, 8.0),
        ],
        schema,
    )
    got = {
        (r.metric_code, r.year): (r.value, r.file_id)
        for r in newest_values(silver).where(F.col("metric_code") == "mvi_taxa").collect()
    }
    # File 4 wins (latest arrival, larger file_id than file 2); its line 12 beats line 13.
    assert got[("mvi_taxa", 2025)] == (None, 4)
    assert got[("mvi_taxa", 2024)] == (None, 4)
    # Year 2023 is only reported by the 2024 edition.
    assert got[("mvi_taxa", 2023)] == (7.0, 3)
