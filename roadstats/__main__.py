"""Run one job from the command line.

    python -m roadstats --list
    python -m roadstats JOB DATA_DIR [--show N] [--out PATH]
    python -m roadstats type_share DATA_DIR --types "No Helmet" Speeding --lo 3 --start 2024-03-01

JOB is any job of `roadstats.jobs` (for example hotspots, core_reports,
images_to_violations); DATA_DIR holds the tables.  Without --out the first N
rows are printed; with --out the whole result is written there as Parquet.
The dashboard's jobs and the exports also take the filters --types, --lo, --hi,
--start and --end; --n and --cell go to the jobs that have such a parameter.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ("violations", "reports", "exports", "detection", "quality", "refresh")


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"roadstats.jobs.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[attr] = fn
    return jobs


FILTERS = {
    "types": {"nargs": "*", "help": "violation types to keep"},
    "lo": {"type": int, "help": "lowest severity to keep"},
    "hi": {"type": int, "help": "highest severity to keep"},
    "start": {"help": "first date to keep, as YYYY-MM-DD"},
    "end": {"help": "last date to keep, as YYYY-MM-DD"},
}
SIZES = {
    "n": {"type": int, "help": "rows of a top or preview list"},
    "cell": {"type": float, "help": "width of a map cell in degrees"},
}


def accepted_options(job) -> set[str]:
    """The options a job has a use for."""
    params = inspect.signature(job).parameters
    return (set(SIZES) & set(params)) | (set(FILTERS) if "chosen" in params else set())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadstats", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the whole result here as Parquet instead of printing")
    for name, how in (FILTERS | SIZES).items():
        parser.add_argument(f"--{name}", **how)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    options = {name: value for name in FILTERS | SIZES if (value := getattr(args, name)) is not None}
    if unused := set(options) - accepted_options(jobs[args.job]):
        parser.error(f"{args.job} takes no {', '.join(sorted(unused))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roadstats-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
