"""Run one job over a folder of landed tables.

    python -m lakemart JOB FOLDER [--lake PATH] [--out PATH] [--show N] [--master local[8]]

Tables that a job stores go to the lake at ``--lake``, where the next run finds them.
Without ``--out`` the first rows are printed; with it the result is written as
Parquet to PATH (replacing it). ``python -m lakemart --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from lakemart import jobs
from lakemart.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakemart", description="Run a lakemart job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("--lake", help="lasting folder of the silver, gold and audit tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; unset on a cluster")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    logging.basicConfig(level=logging.INFO, format="%(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = build_session(f"lakemart-{args.job}", master=args.master)
    if args.lake:
        spark.conf.set("spark.lakemart.lake", args.lake)
    result = found[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
