"""Run one job from the command line.

    python -m quarry JOB TABLES_DIR [--out FOLDER] [--show N]

JOB is a job name such as ``yearly_mean_close`` or ``ratings_stream_dedup``;
``python -m quarry --list`` prints them.  With ``--out`` the result is
written as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = [
    "quarry.plans.stocks",
    "quarry.plans.ratings",
    "quarry.plans.sales",
    "quarry.plans.people",
    "quarry.plans.ledger",
    "quarry.plans.ships",
    "quarry.plans.passengers",
    "quarry.plans.accounts",
    "quarry.plans.sessions",
    "quarry.plans.batches",
    "quarry.plans.messages",
    "quarry.streaming.ratings",
    "quarry.streaming.stocks",
    "quarry.streaming.messages",
]


def available_jobs() -> dict:
    """Public functions whose first two parameters are (spark, tables_dir).

    The per-table ``load_*`` readers share that signature but are inputs to
    the jobs, not jobs, so they are left out.
    """
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith(("_", "load_")) or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[attr] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("JOB and TABLES_DIR are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
