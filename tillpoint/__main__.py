"""Run one table job: ``python -m tillpoint JOB BASE_DIR OUT [--master URL]``.

Reads the tables under BASE_DIR, runs JOB and writes its result as Parquet to
OUT, which must not exist yet. ``python -m tillpoint --list`` names the jobs.
Jobs that write their own tables put them under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tillpoint.jobs import table_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillpoint", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = table_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.base_dir and args.out):
        parser.error("JOB, BASE_DIR and OUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from tillpoint.session import builder

    spark = builder(args.master, f"tillpoint-{args.job}").getOrCreate()
    jobs[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
