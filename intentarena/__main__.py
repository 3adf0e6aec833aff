"""Run one job from the command line.

    python -m intentarena JOB TABLES_FOLDER [--out PATH] [--format parquet|csv] [--show N]

JOB is a function name in ``intentarena.jobs`` (``python -m intentarena --list``
prints them). Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from intentarena import jobs
from intentarena.session import get_session
from intentarena.sources import store


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m intentarena")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available()))
        return 0
    if args.job not in available() or not args.tables:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(available())}")
    spark = get_session(args.master)
    df = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        store.write_table(df, args.out, fmt=args.format)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
