"""Command line for the batch jobs, e.g. with ``spark-submit``::

    spark-submit gradewise/plans/cli.py report --dataset /data/train.csv --out /data/out \\
        --threshold GoOut,3,false --threshold AttendanceRate,0.8,true --group Romantic --group Race

``report`` writes ``threshold``, ``group`` and ``GPA_by_GoOut``; ``local-report`` the four
outputs of the local variant; ``profile`` the per-column profile and its companions; ``csv-copy`` appends the
rows of a CSV folder to another one.  ``--no-threshold`` extracts all rows, and ``--no-group`` takes all rows as one group.
CSV sources are read with a header line and inferred types; other paths as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gradewise.functions.thresholds import parse_thresholds
from gradewise.plans.ingest import csv_copy
from gradewise.plans.profiling import write_profile
from gradewise.plans.report import DEFAULT_BOUNDS, GROUP_KEYS, local_report_job, report_job
from gradewise.session import build_session
from gradewise.sources.csv import csv_scan


def load(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    return csv_scan(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gradewise")
    parser.add_argument("job", choices=["report", "local-report", "profile", "csv-copy"])
    parser.add_argument("--dataset", required=True, help="CSV file or folder, or a Parquet path")
    parser.add_argument("--out", required=True, help="output folder; job outputs inside it are replaced")
    parser.add_argument("--format", default=None, help="source format (default: by extension)")
    bounded, grouped = parser.add_mutually_exclusive_group(), parser.add_mutually_exclusive_group()
    bounded.add_argument("--threshold", action="append", help="column,value,is_maximum (repeatable)")
    bounded.add_argument("--no-threshold", dest="threshold", action="store_const", const=[], help="no bounds: extract all rows")
    grouped.add_argument("--group", action="append", help="group key column (repeatable)")
    grouped.add_argument("--no-group", dest="group", action="store_const", const=[], help="no keys: one group of all rows")
    parser.add_argument("--measure", default="GPA")
    parser.add_argument("--target", type=float, default=4.0)
    parser.add_argument("--rate-key", default="GoOut")
    parser.add_argument("--app-name", default="gradewise")
    args = parser.parse_args(argv)

    bounds = args.threshold if args.threshold is not None else list(DEFAULT_BOUNDS)
    parse_thresholds(bounds)  # format errors stop the job before a session starts
    spark = build_session(app_name=args.app_name)
    if args.job == "csv-copy":
        copied = csv_copy(spark, args.dataset, args.out)
        copied.preview.show(truncate=False)
        copied.schema.show(truncate=False)
        return
    df = load(spark, args.dataset, args.format)
    if args.job == "report":
        keys = args.group if args.group is not None else list(GROUP_KEYS)
        report_job(spark, df, args.out, bounds, keys, args.measure, args.target, args.rate_key).show(truncate=False)
    elif args.job == "local-report":
        local_report_job(spark, df, args.out).show(truncate=False)
    else:
        write_profile(df, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
