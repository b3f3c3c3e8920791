"""Cross-report properties: histories equal day reports, order and partitioning do not matter, totals agree."""

from __future__ import annotations

from datetime import date
from inspect import signature

import pytest
from pyspark.sql import functions as F

from lastmile import config, jobs
from lastmile.plans import history, hubs, timeofday
from lastmile.plans.feed import dedupe_feed_records
from lastmile.sources.tables import key_accounts, listed_hubs, read_table

from compare import canonical

DAYS = [date(2026, 3, 1), date(2026, 3, 16), date(2026, 3, 31)]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {
        "shipments": read_table(spark, sf001, "shipments"),
        "hubs": read_table(spark, sf001, "hubs"),
        "shippers": read_table(spark, sf001, "shippers"),
        "time_slots": read_table(spark, sf001, "time_slots"),
    }


def _on(df, day):
    return canonical(df.where(F.col("report_date") == F.lit(day)).drop("report_date").collect())


def test_history_equals_day_reports(tables):
    s, slots = tables["shipments"], tables["time_slots"]
    listed, accounts = listed_hubs(tables["hubs"]), key_accounts(tables["shippers"])
    start, end = config.ACTIVITY_START, config.ACTIVITY_END
    summary = history.hub_summary_by_day(s, start, end)
    utilization = history.vehicle_utilization_by_day(s, start, end)
    backlog = history.hub_backlog_by_day(s, start, end)
    vehicles = history.vehicles_per_hub_by_day(s, start, end)
    dispatch = history.dispatch_distribution_by_day(s, listed, slots, start, end)
    pickups = history.pickup_distribution_by_day(s, accounts, slots, start, end)
    for day in DAYS:
        assert _on(summary, day) == canonical(hubs.hub_summary(s, day).collect())
        assert _on(utilization, day) == canonical(hubs.vehicle_utilization(s, day).collect())
        assert _on(backlog, day) == canonical(hubs.hub_backlog(s, day).collect())
        assert _on(vehicles, day) == canonical(hubs.vehicles_per_hub(s, day).collect())
        assert _on(dispatch, day) == canonical(timeofday.dispatch_distribution(s, day, listed, slots).collect())
        day_pickups = timeofday.pickup_distribution(s, day, accounts, slots)
        assert _on(pickups, day) == canonical(day_pickups.collect())
        assert _on(history.customer_share_by_day(pickups), day) == canonical(timeofday.customer_share(day_pickups).collect())
        assert _on(history.peak_buckets_by_day(pickups), day) == canonical(timeofday.peak_buckets(day_pickups).collect())


def test_row_order_and_partitioning_do_not_matter(tables):
    s = tables["shipments"]
    shuffled = s.orderBy(F.rand(11)).repartition(5)
    day = config.DEFAULT_REPORT_DAY
    assert canonical(hubs.hub_summary(shuffled, day).collect()) == canonical(hubs.hub_summary(s, day).collect())
    assert canonical(hubs.vehicle_utilization(shuffled, day).collect()) == canonical(hubs.vehicle_utilization(s, day).collect())


def test_pickup_reports_agree_on_totals(tables):
    s, slots = tables["shipments"], tables["time_slots"]
    accounts = key_accounts(tables["shippers"])
    day = config.DEFAULT_REPORT_DAY
    dist = timeofday.pickup_distribution(s, day, accounts, slots)
    total = dist.agg(F.sum("orders")).first()[0]
    assert timeofday.pickup_pivot(dist).agg(F.sum("total")).first()[0] == total
    assert timeofday.customer_share(dist).agg(F.sum("orders")).first()[0] == total
    assert timeofday.peak_buckets(dist).agg(F.sum("orders")).first()[0] == total
    assert dist.count() == accounts.count() * slots.count()


def test_vehicles_sum_to_active_drivers(tables):
    s = tables["shipments"]
    day = config.DEFAULT_REPORT_DAY
    active = s.where((F.col("latest_ofd_at") >= F.lit(day).cast("timestamp_ntz"))
                     & (F.col("latest_ofd_at") < F.date_add(F.lit(day), 1).cast("timestamp_ntz"))
                     & F.col("driver").isNotNull() & F.col("hub").isNotNull())
    assert hubs.vehicles_per_hub(s, day).agg(F.sum("vehicles")).first()[0] == active.select("driver").distinct().count()


JOB_NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == "lastmile.jobs"
)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_every_job_runs_on_odd_tables(spark, odd_dir, scratch_dir, name):
    job = getattr(jobs, name)
    files = {}
    if "records_path" in signature(job).parameters:
        # This job reads its records from JSON files: the feed's readable ones, a line each.
        feed = read_table(spark, odd_dir, "shipment_feed")
        readable = dedupe_feed_records(feed).select("feed_row_id")
        lines = feed.join(readable, "feed_row_id", "left_semi").select(F.regexp_replace("body", r"[\r\n]+", " "))
        files["records_path"] = f"{scratch_dir}/records"
        lines.write.text(files["records_path"])
    job(spark, tables_dir=odd_dir, **files).collect()


def test_backlog_age_bands_sum_to_backlog(tables):
    s = tables["shipments"]
    start, end = config.ACTIVITY_START, config.ACTIVITY_END
    bands = history.hub_backlog_aging_by_day(s, start, end).groupBy("report_date", "hub").agg(
        F.sum("backlog").cast("long").alias("backlog")
    )
    assert canonical(bands.collect()) == canonical(history.hub_backlog_by_day(s, start, end).collect())
    day = config.DEFAULT_REPORT_DAY
    one_day = history.hub_backlog_aging_by_day(s, start, end).where(F.col("report_date") == F.lit(day)).drop("report_date")
    assert canonical(one_day.collect()) == canonical(hubs.hub_backlog_aging(s, day).collect())


def test_direct_and_long_form_pickup_reports_agree(tables):
    s, slots = tables["shipments"], tables["time_slots"]
    accounts = key_accounts(tables["shippers"])
    for day in DAYS:
        dist = timeofday.pickup_distribution(s, day, accounts, slots)
        assert canonical(timeofday.customer_share_for_day(s, day, accounts, slots).collect()) == canonical(
            timeofday.customer_share(dist).collect()
        )
        assert canonical(timeofday.peak_buckets_for_day(s, day, accounts, slots).collect()) == canonical(
            timeofday.peak_buckets(dist).collect()
        )
        assert canonical(timeofday.pickup_pivot_for_day(s, day, accounts, slots).collect()) == canonical(
            timeofday.pickup_pivot(dist).collect()
        )
