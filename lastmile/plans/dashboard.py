"""The daily dashboard run and its resumable backfill over report requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lastmile.plans import drivers, hubs, timeofday
from lastmile.plans.feed import latest_records
from lastmile.plans.ledger import Ledger, new_batch_id, read_or_empty
from lastmile.plans.quality import run_request_audit
from lastmile.sources.feed import REQUIRED_KEYS, decode_parsed, parse_bodies
from lastmile.sources.files import InputError, write_csv

BACKFILL_COLUMNS = ["report_date", "hub", *drivers.DRIVER_SUMMARY_COLUMNS]


def daily_dashboard(
    spark: SparkSession,
    shipments: DataFrame,
    listed_hubs: DataFrame,
    customers: DataFrame,
    time_slots: DataFrame,
    day,
    hub: Column | str,
    out_dir: str,
    with_dispatch: bool = True,
) -> DataFrame:
    """Build and write every report of one dashboard day under ``out_dir``.

    The shipments table is scanned once: the rows any report of the day can
    count (an event on the day, or waiting as backlog) and the list of hubs
    are written to ``out_dir/_day_slice`` and ``out_dir/_hubs``, and every
    report is computed from them.  Tables are Parquet; the two wide
    time-of-day tables are also exported as CSV with clock labels in the
    header.  Without ``with_dispatch``, or where the shipments have no column for
    the first dispatch, the two dispatch tables are left out.  Returns (report,
    path, rows).
    """
    if "first_ofd_at" not in shipments.columns:
        shipments, with_dispatch = shipments.withColumn("first_ofd_at", F.lit(None).cast("timestamp_ntz")), False
    used = [
        "shipment_id", "status", "hub", "driver", "vehicle_model", "customer", "picked_at", "first_ofd_at",
        "latest_ofd_at", "delivered_at", "unable_at", "returned_at", "last_attempted_at",
    ]
    day_slice = shipments.where(hubs.day_touch(day)).select(*used)
    day_slice.write.mode("errorifexists").parquet(f"{out_dir}/_day_slice")
    shipments.where(F.col("hub").isNotNull()).select("hub").distinct().write.mode("errorifexists").parquet(
        f"{out_dir}/_hubs"
    )
    day_rows = spark.read.parquet(f"{out_dir}/_day_slice")
    hub_list = spark.read.parquet(f"{out_dir}/_hubs")
    dispatch = timeofday.dispatch_distribution(day_rows, day, listed_hubs, time_slots)
    pickups = timeofday.pickup_distribution(day_rows, day, customers, time_slots)
    reports = {
        "driver_summary": drivers.driver_summary(day_rows, day, hub),
        "hub_summary": hubs.hub_summary(day_rows, day, hub_list=hub_list),
        "vehicle_utilization": hubs.vehicle_utilization(day_rows, day, hub_list=hub_list),
        "dispatch_distribution": dispatch,
        "dispatch_pivot": timeofday.dispatch_pivot(dispatch),
        "pickup_distribution": pickups,
        "pickup_pivot": timeofday.pickup_pivot(pickups),
        "customer_share": timeofday.customer_share(pickups),
        "peak_buckets": timeofday.peak_buckets(pickups),
    }
    if not with_dispatch:
        del reports["dispatch_distribution"], reports["dispatch_pivot"]
    written = []
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append((name, path))
    for name in (n for n in ("dispatch_pivot", "pickup_pivot") if n in reports):
        stored = spark.read.parquet(f"{out_dir}/{name}")
        order = ["hub"] if name == "dispatch_pivot" else [F.col("total").desc(), F.col("customer")]
        path = f"{out_dir}/{name}_csv"
        write_csv(stored.orderBy(*order), path, timeofday.csv_header_names())
        written.append((f"{name}_csv", path))
    counts = [(name, path, spark.read.parquet(path).count() if not name.endswith("_csv") else None) for name, path in written]
    return spark.createDataFrame(counts, "report string, path string, rows long")


def dashboard_from_exports(
    spark: SparkSession,
    feed: DataFrame,
    listed_hubs: DataFrame,
    customers: DataFrame,
    time_slots: DataFrame,
    day,
    hub: Column | str,
    out_dir: str,
) -> DataFrame:
    """Every report of one day straight from exported JSON records; returns the hub scorecard.

    The latest readable record of each shipment counts.  The records are decoded
    once, into ``out_dir/shipments``, and the keys that they carry are noted on the
    way.  Without any ``Status`` there is nothing to report, so the run stops and
    names the keys it found; without any time of first dispatch only the dispatch
    tables are missing.  A key that some records lack is NULL there.
    """
    decoded = decode_parsed(parse_bodies(feed, with_keys=True, distinct=False))
    readable = F.col("outcome") == "ok"
    carried = Observation()
    # Keys that no report knows only serve the message, which a few of them make clear enough.
    has = {key: F.coalesce(F.max(readable & F.array_contains("_keys", key)), F.lit(False)).alias(key) for key in REQUIRED_KEYS}
    example = F.max(F.when(readable, F.array_join(F.array_sort("_keys"), ", "))).alias("example")
    latest_records(decoded.observe(carried, *has.values(), example)).write.mode("errorifexists").parquet(f"{out_dir}/shipments")
    found = carried.get
    if not found.get("Status"):
        known = [key for key in REQUIRED_KEYS if found.get(key)]
        raise InputError(f"no record carries the key Status; keys found: {known}; a record has: {found.get('example')}")
    shipments = spark.read.parquet(f"{out_dir}/shipments")
    with_dispatch = found["First Out-For-Delivery on"]
    daily_dashboard(spark, shipments, listed_hubs, customers, time_slots, day, hub, f"{out_dir}/reports", with_dispatch)
    return spark.read.parquet(f"{out_dir}/reports/hub_summary")


def dashboard_backfill(
    spark: SparkSession,
    shipments: DataFrame,
    requests: DataFrame,
    hub_list: DataFrame,
    state_dir: str,
    start: date,
    end: date,
    days_per_batch: int = 7,
    max_batches: int | None = None,
) -> DataFrame:
    """Driver summaries for every runnable (report_date, hub) request, resumable.

    Requests are classified as in the request audit; each distinct runnable
    pair is computed once and recorded in the ledger.  Pending pairs are
    batched by windows of ``days_per_batch`` consecutive report dates, so one
    Spark job covers all pairs of its window and its scan is limited to those
    days.  Rejected requests are written to ``<state_dir>/rejected`` before any
    batch runs, each request once.
    Returns every committed summary row.
    """
    audit = run_request_audit(requests, hub_list, start, end)
    ledger = Ledger(spark, state_dir, "report_date date, hub string")
    runnable = audit.where(F.col("outcome") == "run").select("report_date", "hub").distinct()
    pending = runnable.join(ledger.done(), ["report_date", "hub"], "left_anti").orderBy("report_date", "hub")
    # Only the pending request keys (bounded by the request table) reach the driver.
    pending_pairs = [(row.report_date, row.hub) for row in pending.collect()]
    windows: dict[int, list] = {}
    for report_date, hub in pending_pairs:
        windows.setdefault((report_date - start).days // days_per_batch, []).append((report_date, hub))
    _report_rejected(spark, audit.where(~F.col("outcome").isin("run", "repeat")), f"{state_dir}/rejected")
    for n, window in enumerate(sorted(windows)):
        if max_batches is not None and n >= max_batches:
            break
        batch = windows[window]
        batch_id = new_batch_id()
        pairs = spark.createDataFrame(batch, "report_date date, hub string")
        bounds = (min(d for d, _ in batch), max(d for d, _ in batch))
        summary = drivers.driver_summary_for_requests(shipments, pairs, bounds, ordered=False)
        summary.write.mode("errorifexists").parquet(f"{state_dir}/summaries/batch_id={batch_id}")
        ledger.commit(pairs, batch_id)
    schema = drivers.driver_summary_for_requests(shipments, runnable.limit(0), ordered=False).schema
    return ledger.read_committed(f"{state_dir}/summaries", schema).select(*BACKFILL_COLUMNS)


def _report_rejected(spark: SparkSession, rejected: DataFrame, path: str) -> None:
    """Append the rejected requests that ``path`` does not hold yet."""
    known = read_or_empty(spark, path, rejected.schema).select("request_id")
    new = rejected.join(known, "request_id", "left_anti")
    if not new.isEmpty():
        new.write.mode("errorifexists").parquet(f"{path}/batch_id={new_batch_id()}")
