"""Command line: run a job over a folder of tables and print or save its result.

    python -m growthkit list
    python -m growthkit run platform_users --tables /data/tables [--as-of 2024-01-31] [--out /data/out]
    python -m growthkit run report_backfill --tables /data/tables --start 2024-01-01 --end 2024-01-31

Options other than ``--tables`` and ``--out`` are passed to the job as
keyword arguments (``--as-of`` becomes ``as_of``; ``true``/``false`` become
booleans).
"""

from __future__ import annotations

import argparse
import sys

from growthkit.jobs import JOBS
from growthkit.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="growthkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args, extra = parser.parse_known_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    kwargs = {}
    it = iter(extra)
    for key in it:
        if not key.startswith("--"):
            parser.error(f"unexpected argument {key}")
        value = next(it)
        kwargs[key[2:].replace("-", "_")] = {"true": True, "false": False}.get(value.lower(), value)
    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.tables, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        print(*df.columns, sep="\t")
        for row in df.toLocalIterator():
            print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
