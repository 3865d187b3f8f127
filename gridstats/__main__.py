"""Command line.

``python -m gridstats <query> <api> <format> --input PATH --output DIR [--points PATH]``
runs one report job (see :mod:`gridstats.plans.jobs`) and prints the
elapsed seconds.  ``--timed --runs N`` only times the job, N times;
``--run-log`` appends the runs to a run log in the form of ``job_runs`` and
``--points`` publishes them (see :func:`gridstats.plans.benchmarks.benchmark_reports`).

``python -m gridstats ingest --landing DIR --state DIR`` loads the landed
files not loaded before (see :func:`gridstats.plans.ingest.incremental_ingest_folder`).
"""

from __future__ import annotations

import argparse
import sys

from gridstats.plans.benchmarks import benchmark_reports
from gridstats.plans.jobs import APIS, QUERIES, run_job
from gridstats.session import build_session
from gridstats.sources.tables import InputNotFoundError


def ingest_main(argv: list[str]) -> int:
    from gridstats.plans.ingest import incremental_ingest_folder

    parser = argparse.ArgumentParser(prog="gridstats ingest", description="Load newly landed reading files")
    parser.add_argument("--landing", required=True, help="folder of landed CSV files")
    parser.add_argument("--state", required=True, help="folder of the readings, quarantine and ingest record")
    parser.add_argument("--files-per-batch", type=int, default=64)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    batches = incremental_ingest_folder(spark, args.landing, args.state, files_per_batch=args.files_per_batch)
    print(f"committed {batches} batches")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "ingest":
        return ingest_main(argv[1:])
    parser = argparse.ArgumentParser(prog="gridstats", description="Carbon-intensity reports on Spark")
    parser.add_argument("query", type=int, choices=QUERIES)
    parser.add_argument("api", choices=APIS)
    parser.add_argument("format", choices=("csv", "parquet"))
    parser.add_argument("--input", required=True, help="readings path (CSV or Parquet, as --format)")
    parser.add_argument("--output", help="folder for the result tables")
    parser.add_argument("--points", help="points table to publish the result, or the run times, to")
    parser.add_argument("--country", default="Valtoria")
    parser.add_argument("--timed", action="store_true", help="collect only, print the time")
    parser.add_argument("--overwrite", action="store_true", help="replace result files that already exist")
    parser.add_argument("--runs", type=int, default=1)
    parser.add_argument("--run-log", help="Parquet run log to append timings to")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if (args.run_log or args.runs != 1) and not args.timed:
        parser.error("--runs and --run-log need --timed")

    spark = build_session(args.master)
    try:
        if args.timed:
            log = benchmark_reports(
                spark, args.input, args.query, args.api, args.format, args.runs, args.run_log, args.points, args.country
            )
            for run in log.orderBy("run_num").collect():
                print(f"run {run.run_num}: {run.job_time:.3f} s")
        else:
            mode = "overwrite" if args.overwrite else "errorifexists"
            result = run_job(spark, args.query, args.api, args.format, args.input, args.output, args.points, args.country, mode=mode)
            print(f"{result.seconds:.3f} s")
    except InputNotFoundError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
