"""Run one job from the command line.

    python -m lodestat --list
    python -m lodestat best_year /data/tables [--show 20] [--out /data/out/best_year]

A job is any ``run_<name>`` function of the job modules; it reads the
landed tables from the folder given and its result is shown or written as
Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import sys

JOB_MODULES = [
    "lodestat.plans.series_reports", "lodestat.plans.observations", "lodestat.plans.population",
    "lodestat.plans.reports", "lodestat.plans.listings", "lodestat.plans.mirror", "lodestat.plans.ingest",
    "lodestat.streaming.observations", "lodestat.streaming.arrivals", "lodestat.streaming.population",
]


def jobs() -> dict:
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and getattr(fn, "__module__", None) == name:
                found[attr[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lodestat", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of printing it")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    from pyspark.sql import SparkSession

    from lodestat.session import build_session
    spark = build_session(args.master) if args.master else (SparkSession.getActiveSession() or build_session())
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
