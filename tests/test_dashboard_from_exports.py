"""From exported records to all reports, also when keys are missing from the export."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lastmile import config, jobs
from lastmile.plans import drivers, hubs, timeofday
from lastmile.plans.feed import dedupe_feed_records
from lastmile.sources.files import InputError
from lastmile.sources.tables import dashboard_hub, key_accounts, listed_hubs, read_table

from compare import canonical

DAY = config.DEFAULT_REPORT_DAY


def test_reports_are_those_of_the_latest_records(spark, sf0001, scratch_dir):
    found = jobs.dashboard_from_exports(spark, sf0001, out_dir=f"{scratch_dir}/out")
    ships = dedupe_feed_records(read_table(spark, sf0001, "shipment_feed"))
    hub_table, slots = read_table(spark, sf0001, "hubs"), read_table(spark, sf0001, "time_slots")
    accounts = key_accounts(read_table(spark, sf0001, "shippers"))
    expected = {
        "hub_summary": hubs.hub_summary(ships, DAY),
        "driver_summary": drivers.driver_summary(ships, DAY, dashboard_hub(hub_table)),
        "vehicle_utilization": hubs.vehicle_utilization(ships, DAY),
        "dispatch_pivot": timeofday.dispatch_pivot_for_day(ships, DAY, listed_hubs(hub_table), slots),
        "pickup_pivot": timeofday.pickup_pivot_for_day(ships, DAY, accounts, slots),
        "customer_share": timeofday.customer_share_for_day(ships, DAY, accounts, slots),
        "peak_buckets": timeofday.peak_buckets_for_day(ships, DAY, accounts, slots),
    }
    assert canonical(found.collect()) == canonical(expected["hub_summary"].collect())
    for name, report in expected.items():
        assert canonical(spark.read.parquet(f"{scratch_dir}/out/reports/{name}").select(*report.columns).collect()) == canonical(report.collect()), name
    for name in ("dispatch_pivot", "pickup_pivot"):
        assert "6AM-9AM" in spark.read.option("header", True).csv(f"{scratch_dir}/out/reports/{name}_csv").columns


def without_key(spark, folder: str, target: str, key: str) -> None:
    """The tables of ``folder`` under ``target``, with ``key`` renamed in every record of the feed."""
    for name in ("hubs", "shippers", "time_slots"):
        os.symlink(f"{folder}/{name}.parquet", f"{target}/{name}.parquet")
    feed = read_table(spark, folder, "shipment_feed")
    renamed = F.replace("body", F.lit(json.dumps(key)), F.lit('"Other"'))
    feed.withColumn("body", renamed).write.parquet(f"{target}/shipment_feed.parquet")


def test_only_the_dispatch_tables_need_the_first_dispatch(spark, sf0001, scratch_dir):
    without_key(spark, sf0001, scratch_dir, "First Out-For-Delivery on")
    found = jobs.dashboard_from_exports(spark, scratch_dir, out_dir=f"{scratch_dir}/out")
    assert canonical(found.collect()) == canonical(jobs.dashboard_from_exports(spark, sf0001).collect())
    written = {name for name in os.listdir(f"{scratch_dir}/out/reports") if name[0] != "_"}
    assert "pickup_pivot" in written and not any(name.startswith("dispatch") for name in written)


def test_records_without_a_status_stop_the_run(spark, sf0001, scratch_dir):
    without_key(spark, sf0001, scratch_dir, "Status")
    with pytest.raises(InputError, match="Delivery Hub.*Other"):
        jobs.dashboard_from_exports(spark, scratch_dir)


def test_reports_that_need_no_first_dispatch_run_without_the_column(spark, sf0001, scratch_dir):
    for name in ("hubs", "shippers", "time_slots"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    read_table(spark, sf0001, "shipments").drop("first_ofd_at").write.parquet(f"{scratch_dir}/shipments.parquet")
    for job in (jobs.hub_summary, jobs.driver_summary, jobs.vehicle_utilization, jobs.customer_share):
        assert canonical(job(spark, scratch_dir).collect()) == canonical(job(spark, sf0001).collect())
    with pytest.raises(InputError, match="first_ofd_at"):
        jobs.dispatch_distribution(spark, scratch_dir)
    written = {r.report for r in jobs.daily_dashboard(spark, scratch_dir).collect()}
    assert "pickup_pivot_csv" in written and not any(name.startswith("dispatch") for name in written)
