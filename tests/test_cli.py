"""The command-line runner writes a report where asked."""

from __future__ import annotations

import os

from lastmile.cli import build_parser, job_names, main


def test_every_registered_job_is_runnable_from_the_command_line():
    names = job_names()
    assert {"hub_summary", "driver_summary", "dispatch_pivot", "stream_latest_status"} <= set(names)
    args = build_parser().parse_args(["hub_summary", "/tables", "--day", "2026-03-20"])
    assert args.day.isoformat() == "2026-03-20"


def test_cli_writes_the_report(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "hub_summary")
    assert main(["hub_summary", sf0001, "--day", "2026-03-16", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[0] == "hub" and written.where("hub = 'Grand Total'").count() == 1


def test_jobs_name_missing_columns(spark, sf0001, scratch_dir):
    import pytest

    from lastmile import jobs
    from lastmile.sources.files import InputError

    tables = os.path.join(scratch_dir, "tables")
    spark.read.parquet(f"{sf0001}/shipments.parquet").drop("status").write.parquet(f"{tables}/shipments.parquet")
    with pytest.raises(InputError, match="status"):
        jobs.hub_summary(spark, tables)


def test_cli_writes_csv_with_header(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "peaks_csv")
    assert main(["peak_buckets", sf0001, "--out", out, "--csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["time_bucket", "bucket_order", "orders", "share"] and back.count() == 17
