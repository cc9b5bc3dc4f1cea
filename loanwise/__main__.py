"""Command line: ``python -m loanwise <job> <source_dir> [options]``.

Runs one named job over the tables in ``source_dir`` and prints its rows, or
with ``--list`` prints the job names. The whole batch job is the job
``loan_scoring_run``, or ``csv_scoring_run`` for delivered CSV lines.
"""

from __future__ import annotations

import argparse
import sys

from loanwise.jobs import JOB_NAMES, job


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="loanwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--output-root", default=None, help="folder for the output zones")
    parser.add_argument("--database", default=None, help="catalog database of published tables")
    parser.add_argument("--as-of", default=None, help="as-of time stamped as ingest_date")
    parser.add_argument("--policy", default=None, help="scoring policy of the batch jobs, by name")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(JOB_NAMES))
        return 0
    if not args.job or not args.source_dir:
        parser.error("a job name and a source folder are required")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"loanwise-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    settings = {
        "spark.loanwise.outputRoot": args.output_root,
        "spark.loanwise.database": args.database,
        "spark.loanwise.asOf": args.as_of,
        "spark.loanwise.policy": args.policy,
    }
    for key, value in settings.items():
        if value:
            builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        job(args.job)(spark, args.source_dir).show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
