"""Command line: build the warehouse, run its data tests, or run one job.

    python -m starloom build SOURCE_DIR
    python -m starloom test SOURCE_DIR      # exits 1 when a data test fails
    python -m starloom run JOB SOURCE_DIR   # prints the job's rows
    python -m starloom land EXTRACT CSV SOURCE_DIR   # lands a CSV file as a new extract

Ages, the calendar and report windows are taken at ``--date``, by default today (UTC).

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``) come from spark-submit or
spark-defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from starloom import jobs
from starloom.operators.checks import DataTestFailure, raise_on_failure
from starloom.sources.extracts import EXTRACT_SCHEMAS, extract_path, read_seed_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "test"):
        p = sub.add_parser(name)
        p.add_argument("source_dir")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--rows", type=int, default=20)
    land = sub.add_parser("land")
    land.add_argument("extract", choices=sorted(EXTRACT_SCHEMAS))
    land.add_argument("csv")
    land.add_argument("source_dir")
    parser.add_argument("--date", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date())
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starloom-{args.command}").getOrCreate()
    spark.conf.set("spark.starloom.date", args.date.isoformat())
    if args.command == "land":
        # Fails where the extract exists, so that no rows are doubled or replaced.
        read_seed_csv(spark, args.csv, args.extract).write.parquet(extract_path(args.source_dir, args.extract))
        return 0
    if args.command == "build":
        n = jobs.warehouse_build(spark, args.source_dir).count()
        print(f"sales fact: {n} lines")
        return 0
    if args.command == "test":
        report = jobs.warehouse_test(spark, args.source_dir)
        report.show(truncate=False)
        try:
            raise_on_failure(report)
        except DataTestFailure as exc:
            print(exc, file=sys.stderr)
            return 1
        return 0
    getattr(jobs, args.job)(spark, args.source_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
