"""Command line: run the pipeline or one job over a folder of input tables.

    python -m relata run --folder data --root warehouse/run-1
    python -m relata run-files --pattern 'bronze/*.csv' --regions regions.parquet --root warehouse/run-2 \\
        --first-line 10 --end-line 39 --years 2024 2025 --total Brasil
    python -m relata job top_locations_by_metric --folder data --show 20
    python -m relata job region_totals_by_year --folder data --out results/totals
    python -m relata jobs

``run`` writes silver and gold under ``--root`` and prints the row count of every table;
``run-files`` does so from plain report files.
``job`` runs one job (see ``jobs``) and shows its rows or writes them as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from relata.config import TOTAL_LABEL
from relata.plans import consolidated, pipeline, raw_files, reports, supplied
from relata.session import build_session
from relata.sources.tables import PLACE_REGIONS, REPORT_FILES, REPORT_LAYOUTS, read_table


def available_jobs() -> dict:
    """Every ``<name>_job`` of the job modules, by name."""
    jobs = {}
    for module in (supplied, reports, consolidated):
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def print_counts(result: pipeline.RunResult) -> None:
    for table, rows in result.row_counts.items():
        print(f"{table:20s} {rows}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="relata", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="both stages over report files into a root folder")
    run.add_argument("--folder", required=True)
    run.add_argument("--root", required=True)
    texts = sub.add_parser("run-files", help="both stages over plain report files into a root folder")
    texts.add_argument("--pattern", required=True, help="path or glob of the files")
    texts.add_argument("--regions", required=True, help="Parquet table of locations and their regions")
    texts.add_argument("--root", required=True)
    texts.add_argument("--first-line", type=int, required=True, help="first line of the data block, from 0")
    texts.add_argument("--end-line", type=int, help="line after the block; the file's end by default")
    texts.add_argument("--years", type=int, nargs=2, required=True, metavar=("EARLIER", "LATER"))
    texts.add_argument("--total", default=TOTAL_LABEL, help="name of the national total row")
    job = sub.add_parser("job", help="run one job over a folder")
    job.add_argument("name")
    job.add_argument("--folder", required=True)
    job.add_argument("--show", type=int, default=20, help="rows to print")
    job.add_argument("--out", default=None, help="write the rows here as Parquet instead")
    sub.add_parser("jobs", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(available_jobs().items()):
            first = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {first}")
        return 0

    spark = build_session(args.master)
    if args.command == "run":
        result = pipeline.run_report_to_star(
            read_table(spark, args.folder, REPORT_FILES),
            read_table(spark, args.folder, REPORT_LAYOUTS),
            read_table(spark, args.folder, PLACE_REGIONS),
            args.root,
        )
        print_counts(result)
        return 0
    if args.command == "run-files":
        print_counts(raw_files.run_raw_files(
            spark, args.pattern, spark.read.parquet(args.regions), args.root, tuple(args.years),
            args.first_line, args.end_line, raw_files.star_for(args.total),
        ))
        return 0

    jobs = available_jobs()
    if args.name not in jobs:
        print(f"unknown job {args.name!r}; see 'python -m relata jobs'", file=sys.stderr)
        return 2
    df = jobs[args.name](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
