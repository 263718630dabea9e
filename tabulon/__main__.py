"""Run one job over a data folder and write its result as Parquet.

    python -m tabulon customer_dashboard /data/extract /data/out/dashboard
    spark-submit --py-files tabulon.zip -m tabulon hospital_summary /data/audit /data/out/summary

``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tabulon import jobs
from tabulon.session import build_session


def available_jobs() -> dict[str, object]:
    """Jobs of ``tabulon.jobs`` that take ``(spark, folder)``, by name."""
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; return the exit code."""
    parser = argparse.ArgumentParser(prog="python -m tabulon", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    available = available_jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = build_session(f"tabulon-{args.job}", args.master)
    available[args.job](spark, args.folder).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
