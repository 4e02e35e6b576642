"""Run a named job from the command line.

    python -m roadlens --list
    python -m roadlens traffic_summary_from_passages /data/tables --show 20
    python -m roadlens violation_records /data/tables --out /data/reports/tickets --format parquet

The job reads the tables in the given folder. Without --out the first rows are
printed; with --out the whole result is written (Parquet or JSON Lines); with
--explain the physical plan is printed (jobs that write, such as streams and the
backfill, still run their writes first).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadlens.plans import backfill, container_jobs, ledger, message_jobs, passage_jobs, reach, route_jobs, stream_jobs, warehouse
from roadlens.session import build_session
from roadlens.sources.sinks import write_json

JOB_MODULES = (passage_jobs, message_jobs, stream_jobs, container_jobs, backfill, ledger, reach, route_jobs, warehouse)


def available_jobs() -> dict:
    """Public functions of (spark, data_dir) defined in the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters) == ["spark", "data_dir"] and "DataFrame" in str(signature.return_annotation):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens", description="Run a road-enforcement job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding passages, hub_messages, container_files and route_reads")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the whole result to this folder")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:35s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder, or --list")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(app_name=f"roadlens {args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.explain:
        result.explain(mode="formatted")
    elif args.out:
        if args.format == "json":
            write_json(result, args.out, mode="overwrite")
        else:
            result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
