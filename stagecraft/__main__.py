"""Run one named job: ``python -m stagecraft JOB TABLES_DIR OUT_PATH``.

JOB is a function of ``stagecraft.plans.catalog``; its result is written as
Parquet to OUT_PATH (which must not exist yet). ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stagecraft.plans import catalog
from stagecraft.session import build_session


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stagecraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return 0
    if args.job not in jobs() or not args.tables_dir or not args.out_path:
        parser.error("give a known JOB, TABLES_DIR and OUT_PATH (see --list)")
    spark = build_session()
    jobs()[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
