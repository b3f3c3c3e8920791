"""Command-line runner for the jobs in :mod:`lastmile.jobs`."""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from pyspark.sql import SparkSession

from lastmile import jobs


def job_names() -> list[str]:
    """Every runnable job: public functions of lastmile.jobs taking (spark, tables_dir, ...)."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lastmile", description="Run a last-mile delivery report job.")
    parser.add_argument("job", choices=job_names(), help="report job to run")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--day", type=date.fromisoformat, help="report day (YYYY-MM-DD) for day reports")
    parser.add_argument("--out", help="write the report here instead of printing it")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header row instead of Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lastmile-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.day is not None:
        if "day" not in inspect.signature(fn).parameters:
            raise SystemExit(f"{args.job} does not take a report day")
        kwargs["day"] = args.day
    report = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        writer = report.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.csv else writer.parquet(args.out))
    else:
        report.show(args.rows, truncate=False)
    return 0
