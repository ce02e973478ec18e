"""Jobs over all agencies' reports against plain Python, on the smallest folder and the odd one."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest

from relata.config import DEFAULT_STAR
from relata.plans import consolidated
from tests.report_model import METRICS, clean_name, lines_of, parse_number, silver_rows

TOTAL = DEFAULT_STAR.total_label


class Folder:
    """One data folder: its path, rows, and newest values worked out one delivery at a time."""

    def __init__(self, spark, path):
        self.path = str(path)
        read = lambda name: spark.read.parquet(f"{path}/{name}.parquet").collect()
        self.files, self.layouts = read("report_files"), read("report_layouts")
        self.regions = {r["location_name"]: r["region_name"] for r in read("place_regions")}
        self.arrivals = {f["file_id"]: f for f in self.files}
        self.silver = silver_rows(self.files, self.layouts)

    def newest(self, until=None, rename=lambda name: name):
        """(agency, location, metric, year) -> (edition, received_at, file_id, value)."""
        found = {}
        for (file_id, line), row in self.silver.items():
            f = self.arrivals[file_id]
            if until is not None and f["received_at"] > until:
                continue
            for metric in METRICS:
                for side in ("prev", "curr"):
                    key = f["agency"], rename(row["location"]), metric, row[f"year_{side}"]
                    new = (row["year_curr"], f["received_at"], file_id, -line), row[f"{metric}_{side}"]
                    if key not in found or new[0] > found[key][0]:
                        found[key] = new
        return {k: (*rank[:3], value) for k, (rank, value) in found.items()}

    def consolidated(self, until=None):
        """(location, metric, year) -> (value, agency, file_id)."""
        fold = lambda n: " ".join(unicodedata.normalize("NFC", n).casefold().split())
        listed = defaultdict(list)
        for name in self.regions:
            listed[fold(name)].append(name)
        rename = lambda n: n if n in self.regions or len(listed[fold(n)]) != 1 else listed[fold(n)][0]
        best = {}
        for (agency, *key), (edition, at, file_id, value) in self.newest(until, rename).items():
            new = (value is not None, edition, at, file_id), (value, agency, file_id)
            best[tuple(key)] = max(best.get(tuple(key), new), new, key=lambda x: x[0])
        return {k: v for k, (_, v) in best.items()}

    def totals(self, until=None):
        groups = defaultdict(list)
        for (place, metric, year), (value, *_) in self.consolidated(until).items():
            if metric == "mvi_absoluto" and place != TOTAL:
                groups[self.regions.get(place), year].append(value)
        return {k: sum(v for v in vs if v is not None) if any(v is not None for v in vs) else None for k, vs in groups.items()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, spark, data_root):
    return Folder(spark, data_root / request.param)


def test_consolidated_star(spark, folder, out_dir):
    got = consolidated.consolidated_star_job(spark, folder.path, out_dir).collect()
    want = {(*k, folder.regions.get(k[0])): v for k, v in folder.consolidated().items()}
    assert len(got) == len(want)
    assert {(r["location_name"], r["metric_code"], r["year"], r["region"]): (r["value"], r["agency"], r["file_id"]) for r in got} == want
    places = spark.read.parquet(f"{out_dir}/dim_location").collect()
    assert sorted(p["location_id"] for p in places) == list(range(1, len({k[0] for k in want}) + 1))


def test_region_totals_are_ordered_and_counted_once(spark, folder):
    got = [tuple(r) for r in consolidated.region_totals_from_reports_job(spark, folder.path).collect()]
    assert {(r, y): t for r, y, t in got} == folder.totals()
    last = lambda r: (-r[1], r[2] is None, -(r[2] or 0), (r[0] is not None, (r[0] or "").encode()))
    assert got == sorted(got, key=last)


def test_rates_lie_between_the_rates_used(spark, folder):
    values = folder.consolidated()
    used, all_places = defaultdict(list), defaultdict(set)
    for (place, metric, year), (value, _, file_id) in values.items():
        if place != TOTAL:
            all_places[folder.regions.get(place), year].add(place)
            rate, _, other = values[place, "mvi_taxa", year]
            if metric == "mvi_absoluto" and (value or 0) > 0 and (rate or 0) > 0 and file_id == other:
                used[folder.regions.get(place), year].append((value, rate, place))
    got = {(r["region"], r["year"]): r for r in consolidated.region_rates_from_reports_job(spark, folder.path).collect()}
    assert got.keys() == all_places.keys()
    for key, row in got.items():
        own = used[key]
        assert (row["locations_used"], row["locations_left_out"]) == (len(own), len(all_places[key]) - len(own))
        if own:
            assert row["rate"] == pytest.approx(sum(d for d, *_ in own) / sum(d / r for d, r, _ in own))
            assert min(r for _, r, _ in own) - 1e-9 <= row["rate"] <= max(r for _, r, _ in own) + 1e-9
    smoothed = consolidated.smoothed_location_rates_job(spark, folder.path).collect()
    assert {(r["location_name"], r["region"], r["year"]) for r in smoothed} == {(p, *k) for k, own in used.items() for *_, p in own}
    for key, own in used.items():
        n = [d / r for d, r, _ in own]  # in units of 100,000 residents
        people, mean = sum(n), sum(d for d, *_ in own) / sum(n)
        spread = sum(x * (r - mean) ** 2 for x, (_, r, _) in zip(n, own)) / people
        real = max(spread - mean * len(own) / people, 0)
        want = {p: mean + real / (real + mean / x) * (r - mean) for x, (_, r, p) in zip(n, own)}
        found = {r["location_name"]: r["smoothed_rate"] for r in smoothed if (r["region"], r["year"]) == key}
        assert found == pytest.approx(want)


def test_comparable_change(spark, folder):
    deaths = {(p, y): v for (p, m, y), (v, *_) in folder.consolidated().items() if m == "mvi_absoluto" and p != TOTAL and v is not None}
    want = defaultdict(lambda: [0, 0.0, 0.0, 0])
    for place, year in {(p, y + i) for p, y in deaths for i in (0, 1)}:
        row, now, prev = want[folder.regions.get(place), year], deaths.get((place, year)), deaths.get((place, year - 1))
        if now is None or prev is None:
            row[3] += 1
        else:
            row[:3] = row[0] + 1, row[1] + prev, row[2] + now
    got = consolidated.comparable_region_change_job(spark, folder.path).collect()
    assert {(r["region"], r["year"]): [r["locations"], r["prev_total"], r["total"], r["left_out"]] for r in got} == {k: v for k, v in want.items() if v[0]}


def test_totals_as_known(spark, folder):
    got = defaultdict(dict)
    for r in consolidated.region_totals_as_known_job(spark, folder.path).collect():
        got[r["as_of_year"]][r["region"], r["year"]] = r["total_mvi_deaths"]
    years = sorted(f["received_at"].year for f in folder.files)
    for year in range(years[0], years[-1] + 1):
        past = [f["received_at"] for f in folder.files if f["received_at"].year <= year]
        assert got[year] == folder.totals(max(past))


def test_history_gives_the_table_as_of_any_instant(spark, folder):
    rows = consolidated.value_history_job(spark, folder.path).collect()
    instants = sorted(f["received_at"] for f in folder.files)
    for t in instants[:: max(1, len(instants) // 8)] + instants[-1:]:
        valid = [r for r in rows if r["valid_from"] <= t and (r["valid_to"] is None or r["valid_to"] > t)]
        want = {k: v[-1] for k, v in folder.newest(t).items()}
        assert len(valid) == len(want)
        assert {(r["agency"], r["location"], r["metric_code"], r["year"]): r["value"] for r in valid} == want
    periods = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["valid_from"]):
        periods[r["agency"], r["location"], r["metric_code"], r["year"]].append(r)
    for own in periods.values():
        assert all(a["valid_to"] == b["valid_from"] and a["value"] != b["value"] for a, b in zip(own, own[1:]))
        assert own[-1]["valid_to"] is None


def detected(body):
    rows = [line.split(";") for line in lines_of(body)]
    first = next((i for i, f in enumerate(rows) if clean_name(f[0]).lower() == TOTAL.lower()), None)
    if first is None:
        return None, None, None, None
    number = lambda f: any(c.strip() == "-" or parse_number(c) is not None for c in f[1:16])
    end = max((i + 1 for i, f in enumerate(rows) if i >= first and number(f)), default=None)
    dated = [f for f in rows[:first] if len(f) > 2 and all(re.fullmatch("[0-9]{4}", clean_name(c)) for c in f[1:3])]
    return (first, end, *([int(clean_name(c)) for c in dated[-1][1:3]] if dated else (None, None)))


def test_detected_layouts(spark, folder, out_dir):
    got = {r["file_id"]: tuple(r)[2:] for r in consolidated.detect_report_layouts_job(spark, folder.path, out_dir).collect()}
    assert got == {f["file_id"]: detected(f["body"]) for f in folder.files}
    known = {r["source_file"] for r in folder.layouts}
    loaded = {r["file_id"] for r in spark.read.parquet(f"{out_dir}/silver/report_rows").select("file_id").distinct().collect()}
    assert loaded == {f["file_id"] for f in folder.files if f["source_file"] not in known and None not in got[f["file_id"]]}


def test_audited_load_accounts_for_every_line(spark, folder, out_dir):
    rows = consolidated.audited_report_load_job(spark, folder.path, out_dir).collect()
    lines, loaded = defaultdict(int), 0
    for r in rows:
        lines[r["file_id"]] += r["lines"]
        loaded += r["lines"] if r["outcome"] == "loaded" else 0
    assert lines == {f["file_id"]: len(lines_of(f["body"])) for f in folder.files}
    silver = spark.read.parquet(f"{out_dir}/silver/report_rows")
    failed = {r["file_id"] for r in spark.read.parquet(f"{out_dir}/silver/failed_deliveries").collect()}
    keys = {(r["file_id"], r["line_no"]) for r in silver.select("file_id", "line_no").collect()}
    assert len(keys) == loaded and keys == {k for k in folder.silver if k[0] not in failed}
    assert failed == {r["file_id"] for r in rows if r["outcome"] in ("no_layout", "bad_range", "no_total")}


def test_location_rates_are_worked_out_once(spark, data_root):
    read = consolidated.smoothed_location_rates_job(spark, f"{data_root}/sf0.001").inputFiles()
    assert read and all("/location-rates-" in name for name in read)
