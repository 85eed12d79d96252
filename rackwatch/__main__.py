"""Command line: run one job over a folder of tables and write its result.

    python -m rackwatch JOB DATA_DIR OUTPUT_DIR
    spark-submit --py-files rackwatch.zip rackwatch/__main__.py JOB DATA_DIR OUTPUT_DIR

JOB is a function name in ``rackwatch.jobs`` (``python -m rackwatch --list``
prints them). The result is written as Parquet to OUTPUT_DIR, replacing it;
tables a job writes along the way go under OUTPUT_DIR/_work.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from rackwatch import jobs
from rackwatch.session import OUTPUT_DIR_CONF


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rackwatch", description="Run a rackwatch job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output_dir", nargs="?", help="where to write the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output_dir):
        parser.error("JOB, DATA_DIR and OUTPUT_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"rackwatch-{args.job}").getOrCreate()
    output = args.output_dir.rstrip("/")
    spark.conf.set(OUTPUT_DIR_CONF, output + "/_work")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.write.mode("overwrite").parquet(output + "/result")
    return 0


if __name__ == "__main__":
    sys.exit(main())
