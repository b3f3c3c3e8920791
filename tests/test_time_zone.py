"""Reports read wall-clock times, so the session time zone must not change any answer."""

from __future__ import annotations

import pytest

from lastmile import jobs

from compare import assert_rows_close

REPORTS = [
    "hub_summary",
    "dispatch_distribution",
    "pickup_pivot",
    "delivery_turnaround_by_hub",
    "hub_summary_by_day",
    "update_lag_by_hub",
    "snapshot_as_of",
    "feed_quarantine",
    "ingest_shipment_feed",
    "hub_backlog_by_day",
    "vehicle_utilization_by_day",
    "driver_daily_activity",
    "merge_shipment_updates",
    "pickup_to_dispatch_lag_by_hub",
    "approx_turnaround_quantiles",
    "dispatch_volume_forecast",
    "event_time_buckets",
    "driver_first_attempt_rate",
    "hub_backlog_aging",
]


@pytest.mark.parametrize("name", REPORTS)
def test_answers_do_not_depend_on_session_time_zone(spark, sf001, name):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, name)(spark, sf001).collect()
        # A zone with a daylight-saving change inside the data's month.
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = getattr(jobs, name)(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert_rows_close(shifted, utc)
