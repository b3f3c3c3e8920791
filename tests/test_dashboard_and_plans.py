"""The daily dashboard run writes every table; report plans have the intended shape."""

from __future__ import annotations

import csv
import glob
import io
import contextlib
import os

import pytest

from lastmile import config, jobs
from lastmile.plans.timeofday import SLOT_LABELS


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_daily_dashboard_writes_all_reports(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "dash")
    written = {r.report: r for r in jobs.daily_dashboard(spark, sf0001, out_dir=out).collect()}
    assert set(written) >= {"driver_summary", "hub_summary", "vehicle_utilization", "dispatch_pivot", "pickup_pivot",
                            "customer_share", "peak_buckets", "dispatch_pivot_csv", "pickup_pivot_csv"}
    assert written["dispatch_pivot"].rows == 6 and written["peak_buckets"].rows == 17
    part = glob.glob(os.path.join(out, "dispatch_pivot_csv", "*.csv"))
    with open(part[0], newline="", encoding="utf-8") as fh:
        header = next(csv.reader(fh))
    assert header == ["hub", *SLOT_LABELS]
    # Round trip: every written table equals the report computed on its own.
    from compare import assert_rows_close

    for name in ("driver_summary", "hub_summary", "vehicle_utilization", "dispatch_distribution", "dispatch_pivot",
                 "pickup_distribution", "pickup_pivot", "customer_share", "peak_buckets"):
        kwargs = {"write": False} if name.endswith("_pivot") else {}
        direct = getattr(jobs, name)(spark, sf0001, **kwargs)
        stored = spark.read.parquet(written[name].path)
        assert stored.columns == direct.columns
        assert_rows_close(stored.collect(), direct.collect())


@pytest.mark.parametrize(
    "name",
    ["hub_summary", "driver_summary", "vehicle_utilization", "dispatch_pivot", "pickup_pivot", "hub_backlog_by_day",
     "dispatch_distribution_by_day", "vehicles_per_hub_by_day", "merge_shipment_updates", "snapshot_as_of"],
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_day_reports_push_the_day_into_the_scan(spark, sf0001):
    plan = _plan(jobs.driver_summary(spark, sf0001))
    assert "GreaterThanOrEqual(delivered_at," in plan and "EqualTo(hub,ScalarSubquery" in plan
    assert "ReadSchema: struct<status:string,hub:string,driver:string,vehicle_model:string,delivered_at" in plan


def _shipment_scans(plan: str) -> set[tuple[str, str]]:
    """Distinct scans of the shipments table, by location, pushed filters and columns read."""
    scans, current = set(), None
    for line in plan.splitlines():
        if line.startswith("Location:"):
            current = {"loc": line}
        elif current is not None and line.startswith("PushedFilters:"):
            current["filters"] = line
        elif current is not None and line.startswith("ReadSchema:"):
            if "shipments.parquet" in current["loc"]:
                scans.add((current.get("filters", ""), line))
            current = None
    return scans


def test_history_scorecard_reads_shipments_in_two_passes(spark, sf0001):
    from lastmile.plans import history
    from lastmile.sources.tables import read_table

    ships = read_table(spark, sf0001, "shipments")
    plan = _plan(history.hub_summary_by_day(ships, config.ACTIVITY_START, config.ACTIVITY_END))
    assert len(_shipment_scans(plan)) == 2


def test_pivot_jobs_export_csv_in_report_order(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "pickup_csv")
    table = jobs.pickup_pivot(spark, sf0001, csv_dir=out)
    with open(glob.glob(os.path.join(out, "*.csv"))[0], newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["customer", *SLOT_LABELS, "total"]
    expected = [tuple(str(v) for v in r) for r in table.collect()]
    assert [tuple(line) for line in lines[1:]] == expected
    totals = [int(line[-1]) for line in lines[1:]]
    assert totals == sorted(totals, reverse=True)


def test_merge_is_repeatable_and_history_is_partitioned(spark, sf0001, scratch_dir):
    from compare import assert_rows_close

    first = jobs.merge_shipment_updates(spark, sf0001, out_dir=os.path.join(scratch_dir, "merge1"))
    second = jobs.merge_shipment_updates(spark, sf0001, out_dir=os.path.join(scratch_dir, "merge2"))
    assert_rows_close(first.collect(), second.collect())
    assert first.count() == first.select("shipment_id").distinct().count()

    out = os.path.join(scratch_dir, "history")
    history = jobs.hub_summary_by_day(spark, sf0001, out_dir=out)
    folders = sorted(name for name in os.listdir(out) if name.startswith("report_date="))
    assert folders[0] == "report_date=2026-03-01" and len(folders) == 31
    assert history.where("hub = 'Grand Total'").count() == 31



def test_hub_scorecard_pushes_the_day_into_the_vehicle_scan(spark, sf0001):
    from lastmile.plans import hubs
    from lastmile.sources.tables import read_table

    plan = _plan(hubs.hub_summary(read_table(spark, sf0001, "shipments"), config.DEFAULT_REPORT_DAY))
    scans = _shipment_scans(plan)
    assert len(scans) == 2
    assert any("GreaterThanOrEqual(latest_ofd_at," in filters for filters, _ in scans)
