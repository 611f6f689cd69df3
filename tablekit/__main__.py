"""Run one job from the command line.

    python -m tablekit --list
    python -m tablekit monthly_revenue /data/tables --show 20
    python -m tablekit order_totals /data/tables --output /warehouse/order_totals
    python -m tablekit publish_all_reports /data/exports --output /warehouse/reports

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` options
and cluster defaults apply unchanged.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tablekit.jobs import films, orders, people, reports, staff

MODULES = (films, orders, people, reports, staff)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (
                not name.startswith("_")
                and fn.__module__ == module.__name__
                and list(inspect.signature(fn).parameters) in (["spark", "tables_dir"], ["spark", "tables_dir", "output_dir"])
            ):
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablekit", description="Run a tablekit job over a tables folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the stored tables, or the raw exports for publish_all_reports")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result as Parquet to this new folder; a job with several outputs writes each to a folder below it")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablekit-{args.job}").getOrCreate()
    job = jobs[args.job]
    several = "output_dir" in inspect.signature(job).parameters
    result = job(spark, args.tables_dir, args.output) if several else job(spark, args.tables_dir)
    if args.output and not several:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
