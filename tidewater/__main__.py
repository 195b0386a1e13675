"""Command line: run one job over a folder of input tables.

    python -m tidewater list
    python -m tidewater run station_trends_from_raw --tables /data/tables --out /shared/runs/today
    python -m tidewater run seasonal_mann_kendall_compat --tables /data/tables --show 20

Jobs that write take ``--out`` (default: a run folder under the session's
``spark.checkpoint.dir``). ``--show`` prints the first rows of the result;
without it the row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidewater.plans import network, raw, stages
from tidewater.streaming import jobs as streaming

_MODULES = (raw, network, stages, streaming)
_HELPERS = {"csv_lines", "compat_readings", "monthly_sides", "series_rows", "regression_input",
            "ingest_months"}


def available_jobs() -> dict:
    """Job name to function, for every public job of ``(spark, tables_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="output folder for jobs that write")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m tidewater list'", file=sys.stderr)
        return 2

    from tidewater.session import build_session

    spark = build_session(args.master)
    fn = jobs[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
