"""Command line: ``python -m shopvalue JOB TABLES_DIR`` prints a job's result."""

from __future__ import annotations

import argparse

from shopvalue.plans.registry import JOBS
from shopvalue.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="shopvalue")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session()
    df = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
