"""Runnable jobs: each reads the tables under ``tables_dir`` and returns a report.

These are the entry points a scheduler calls.  Parameters default to the
scheduled run (``lastmile.config``); pass others to report on another day.
The dashboard hub is the hubs row with ``dashboard_rank`` 1, the listed hubs
are those with ``on_dashboard`` set, and the key accounts are the shippers
with ``key_account`` set.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lastmile import config
from lastmile.plans import approx, assignment, dashboard, drivers, eta, hubs, models, paths, quality, service, timeofday
from lastmile.plans import changes as change_plans
from lastmile.plans import conform
from lastmile.plans import feed as feed_plans
from lastmile.plans import history as history_plans
from lastmile.plans import reopened, restated, rounds, segments
from lastmile.sources.files import scan_json_records, validate_input, write_csv
from lastmile.sources.feed import RECORD_SCHEMA, decode_parsed, parse_bodies, quarantine_rows, typed_rows
from lastmile.sources.outputs import run_folder, state_folder
from lastmile.sources.records import shipments_from_records
from lastmile.streaming import alerts as alert_stream
from lastmile.streaming import feed as feed_stream
from lastmile.streaming import history as history_stream
from lastmile.streaming import updates as update_stream
from lastmile.sources.tables import dashboard_hub, key_accounts, listed_hubs, read_table

DAY = config.DEFAULT_REPORT_DAY

# Columns each input table must have for the reports that read it.
REQUIRED_COLUMNS = {
    "shipments": [
        "shipment_id", "status", "hub", "driver", "vehicle_model", "customer", "picked_at", "latest_ofd_at",
        "delivered_at", "unable_at", "returned_at", "last_attempted_at",
    ],
    "hubs": ["hub_name", "on_dashboard", "dashboard_rank"],
    "shippers": ["shipper_name", "key_account"],
    "time_slots": ["bucket_order", "time_bucket", "start_hour", "end_hour"],
    "sla_targets": ["segment", "allowed_hours"],
    "run_requests": ["request_id", "report_date", "hub", "requested_at"],
    "shipment_updates": ["update_id", "shipment_id", "change_type", "updated_at", "received_at", "status", "hub"],
    "shipment_feed": ["feed_row_id", "export_id", "record_no", "exported_at", "body"],
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table and check its columns (schema only, no Spark job)."""
    return validate_input(read_table(spark, tables_dir, name), REQUIRED_COLUMNS.get(name, []))


def _shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "shipments")


def _dispatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments for the reports on first dispatches, whose time not every export carries."""
    return validate_input(_shipments(spark, tables_dir), ["first_ofd_at"])


# Driver reports -----------------------------------------------------------

def out_on_road_by_driver(spark: SparkSession, tables_dir: str, day=DAY, hub_rank: int = 1) -> DataFrame:
    """Shipments of the dashboard hub still out for delivery per driver, last dispatched on the day."""
    hub = dashboard_hub(_table(spark, tables_dir, "hubs"), hub_rank)
    return drivers.out_on_road_by_driver(_shipments(spark, tables_dir), day, hub)


def driver_summary(spark: SparkSession, tables_dir: str, day=DAY, hub_rank: int = 1) -> DataFrame:
    """Per driver and model at the dashboard hub: the day's outcomes and delivery rate, with a total row."""
    hub = dashboard_hub(_table(spark, tables_dir, "hubs"), hub_rank)
    return drivers.driver_summary(_shipments(spark, tables_dir), day, hub)


def driver_summary_all_hubs(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """The driver summary of every hub for the day, each hub with its own total row."""
    return drivers.driver_summary_all_hubs(_shipments(spark, tables_dir), day)


def driver_leaderboard(spark: SparkSession, tables_dir: str, day=DAY, top_n: int = 10) -> DataFrame:
    """Per hub: the drivers with the most deliveries on the day, ranked."""
    return drivers.driver_leaderboard(_shipments(spark, tables_dir), day, top_n)


def driver_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and date: dispatched, delivered and failed shipments and the hubs worked."""
    return drivers.driver_daily_activity(_shipments(spark, tables_dir))


def multi_model_drivers(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Drivers seen with two or more vehicle models on the day (their still-out count repeats in the driver summary)."""
    return drivers.multi_model_drivers(_shipments(spark, tables_dir), day)


# Assignment ---------------------------------------------------------------

def primary_hub_assignment(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Each driver active on the day and the hub where the driver has the most deliveries."""
    return assignment.primary_hub_assignment(_shipments(spark, tables_dir), day)


def primary_hub_model_assignment(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Each driver active on the day and the hub and vehicle model with the most deliveries."""
    return assignment.primary_hub_model_assignment(_shipments(spark, tables_dir), day)


def primary_hub_ties(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Drivers whose primary hub is decided by a tie between hubs."""
    return assignment.primary_hub_ties(_shipments(spark, tables_dir), day)


def grain_conflict_drivers(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Drivers placed at different hubs by the hub and the hub-and-model assignments."""
    return assignment.grain_conflict_drivers(_shipments(spark, tables_dir), day)


# Hub reports --------------------------------------------------------------

def hub_backlog(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Shipments waiting at each hub before the day's 15:00 cutoff and not attempted since the previous day."""
    return hubs.hub_backlog(_shipments(spark, tables_dir), day)


def vehicles_per_hub(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Drivers per primary hub on the day."""
    return hubs.vehicles_per_hub(_shipments(spark, tables_dir), day)


def hub_summary(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """The hub scorecard of the day: vehicles, outcomes, rate labels and backlog per hub, with a total row."""
    return hubs.hub_summary(_shipments(spark, tables_dir), day)


def vehicle_mix(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Bikes and auto rickshaws per hub by their drivers' hub-and-model assignment."""
    return hubs.vehicle_mix(_shipments(spark, tables_dir), day)


def vehicle_utilization(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Vehicle mix, shares and deliveries per vehicle for every hub."""
    return hubs.vehicle_utilization(_shipments(spark, tables_dir), day)


def multi_outcome_shipments(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Per hub: shipments counted in more than one outcome of the day's scorecard."""
    return hubs.multi_outcome_shipments(_shipments(spark, tables_dir), day)


def unattempted_waiting_shipments(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Per hub: waiting shipments never attempted, which the backlog rule leaves out."""
    return hubs.unattempted_waiting_shipments(_shipments(spark, tables_dir), day)


# Time of day --------------------------------------------------------------

def _slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "time_slots")


def dispatch_distribution(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """First dispatches of the day per listed hub and time-of-day slot, zero-filled."""
    listed = listed_hubs(_table(spark, tables_dir, "hubs"))
    return timeofday.dispatch_distribution(_dispatched(spark, tables_dir), day, listed, _slots(spark, tables_dir))


def dispatch_distribution_all_hubs(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """First dispatches of the day per slot for every hub in the table, zero-filled."""
    return timeofday.dispatch_distribution_all_hubs(_dispatched(spark, tables_dir), day, _slots(spark, tables_dir))


def dispatch_pivot(
    spark: SparkSession, tables_dir: str, day=DAY, write: bool = True, csv_dir: str | None = None
) -> DataFrame:
    """Wide first-dispatch table of the listed hubs, also exported as CSV with clock-label headers."""
    listed = listed_hubs(_table(spark, tables_dir, "hubs"))
    table = timeofday.dispatch_pivot_for_day(_dispatched(spark, tables_dir), day, listed, _slots(spark, tables_dir))
    if write:
        write_csv(table, csv_dir or run_folder(spark, "dispatch_pivot"), timeofday.csv_header_names())
    return table


def pickup_distribution(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Pickups of the day per key-account customer and slot, zero-filled."""
    accounts = key_accounts(_table(spark, tables_dir, "shippers"))
    return timeofday.pickup_distribution(_shipments(spark, tables_dir), day, accounts, _slots(spark, tables_dir))


def pickup_distribution_all_customers(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Pickups of the day per slot for every customer text with a pickup, zero-filled."""
    return timeofday.pickup_distribution_all_customers(_shipments(spark, tables_dir), day, _slots(spark, tables_dir))


def pickup_pivot(
    spark: SparkSession, tables_dir: str, day=DAY, write: bool = True, csv_dir: str | None = None
) -> DataFrame:
    """Wide pickup table of the key accounts, also exported as CSV with clock-label headers."""
    accounts = key_accounts(_table(spark, tables_dir, "shippers"))
    table = timeofday.pickup_pivot_for_day(_shipments(spark, tables_dir), day, accounts, _slots(spark, tables_dir))
    if write:
        write_csv(table, csv_dir or run_folder(spark, "pickup_pivot"), timeofday.csv_header_names())
    return table


def customer_share(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Key-account pickups of the day per customer and their percentage share, largest first."""
    accounts = key_accounts(_table(spark, tables_dir, "shippers"))
    return timeofday.customer_share_for_day(_shipments(spark, tables_dir), day, accounts, _slots(spark, tables_dir))


def peak_buckets(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Key-account pickups of the day per time-of-day slot and their share, busiest first."""
    accounts = key_accounts(_table(spark, tables_dir, "shippers"))
    return timeofday.peak_buckets_for_day(_shipments(spark, tables_dir), day, accounts, _slots(spark, tables_dir))


def event_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each lifecycle time falls in each time-of-day slot over the whole snapshot."""
    return timeofday.event_time_buckets(_dispatched(spark, tables_dir), _slots(spark, tables_dir))


# Daily histories ----------------------------------------------------------

START = config.ACTIVITY_START
END = config.ACTIVITY_END


def hub_summary_by_day(
    spark: SparkSession, tables_dir: str, start=START, end=END, write: bool = True, out_dir: str | None = None
) -> DataFrame:
    """Hub scorecards for every date of the span, written as a table partitioned by report_date.

    Returns the written table (read back), so callers do not recompute it.
    """
    history = history_plans.hub_summary_by_day(_shipments(spark, tables_dir), start, end)
    if not write:
        return history
    path = out_dir or run_folder(spark, "hub_summary_by_day")
    history.write.mode("errorifexists").partitionBy("report_date").parquet(path)
    return spark.read.parquet(path).select(*history.columns)


def hub_backlog_by_day(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """The backlog per hub for every date of the span."""
    return history_plans.hub_backlog_by_day(_shipments(spark, tables_dir), start, end)


def vehicles_per_hub_by_day(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Drivers per primary hub for every date of the span."""
    return history_plans.vehicles_per_hub_by_day(_shipments(spark, tables_dir), start, end)


def vehicle_utilization_by_day(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Vehicle mix, shares and productivity per hub for every date of the span."""
    return history_plans.vehicle_utilization_by_day(_shipments(spark, tables_dir), start, end)


def dispatch_distribution_by_day(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """First dispatches per listed hub, date and slot over the span, zero-filled."""
    listed = listed_hubs(_table(spark, tables_dir, "hubs"))
    return history_plans.dispatch_distribution_by_day(
        _dispatched(spark, tables_dir), listed, _slots(spark, tables_dir), start, end
    )


def pickup_distribution_by_day(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Key-account pickups per customer, date and slot over the span, zero-filled."""
    accounts = key_accounts(_table(spark, tables_dir, "shippers"))
    return history_plans.pickup_distribution_by_day(
        _shipments(spark, tables_dir), accounts, _slots(spark, tables_dir), start, end
    )


def customer_share_by_day(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Key-account pickup totals and shares per customer for every date of the span."""
    return history_plans.customer_share_by_day(pickup_distribution_by_day(spark, tables_dir, start, end))


def peak_buckets_by_day(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Key-account pickups and shares per slot for every date of the span."""
    return history_plans.peak_buckets_by_day(pickup_distribution_by_day(spark, tables_dir, start, end))


# Data quality -------------------------------------------------------------

def duplicate_shipment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments the snapshot carries more than once, and whether the copies are identical."""
    return quality.duplicate_shipment_rows(_shipments(spark, tables_dir))


def lifecycle_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose lifecycle times run backwards, with the rules they break."""
    return quality.lifecycle_order_violations(_dispatched(spark, tables_dir))


def status_timestamp_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose status disagrees with their times or is not a known status."""
    return quality.status_timestamp_mismatch(_shipments(spark, tables_dir))


def unlisted_hub_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub values matching no hub name exactly, with their volume and pickup range."""
    return quality.unlisted_hub_activity(_shipments(spark, tables_dir), _table(spark, tables_dir, "hubs"))


def customer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer texts that match a shipper name only after normalising Unicode, case and spaces."""
    return quality.customer_name_variants(_shipments(spark, tables_dir), _table(spark, tables_dir, "shippers"))


def delivery_turnaround_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup-to-delivery hours per hub: exact mean, median and 90th percentile."""
    return quality.delivery_turnaround_by_hub(_shipments(spark, tables_dir))


def run_request_audit(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Each report request classified as run, repeat, unknown hub, missing hub or out of range."""
    return quality.run_request_audit(
        _table(spark, tables_dir, "run_requests"), _table(spark, tables_dir, "hubs"), start, end
    )


def hub_sla_breaches(spark: SparkSession, tables_dir: str, until=config.SNAPSHOT_END) -> DataFrame:
    """Per hub and due date: shipments due, and those not delivered within the hours agreed with their customer."""
    return service.hub_sla_breaches(
        _shipments(spark, tables_dir), _table(spark, tables_dir, "shippers"), _table(spark, tables_dir, "sla_targets"), until
    )


def conform_shipments(spark: SparkSession, tables_dir: str, write: bool = True, out_dir: str | None = None) -> DataFrame:
    """One row per shipment in listed spelling; also writes the texts that could not be resolved."""
    path = out_dir or run_folder(spark, "conform_shipments")
    conformed = _conformed(spark, tables_dir, path)
    if not write:
        return conformed
    conform.unresolved_names(spark.read.parquet(f"{path}/names")).write.mode("errorifexists").parquet(f"{path}/unresolved")
    conformed.write.mode("errorifexists").parquet(f"{path}/shipments")
    return spark.read.parquet(f"{path}/shipments")


def _conformed(spark: SparkSession, tables_dir: str, path: str, fields=tuple(conform.ID_COLUMNS)) -> DataFrame:
    """Conformed shipments; the lookup of names is written to ``path`` first, so each join reads a small table."""
    shipments = _shipments(spark, tables_dir)
    listed = conform.listed_names(_table(spark, tables_dir, "hubs"), _table(spark, tables_dir, "shippers"))
    conform.resolve_names(shipments, listed, fields).write.mode("errorifexists").parquet(f"{path}/names")
    return conform.conform_shipments(shipments, spark.read.parquet(f"{path}/names"), fields)


def shipper_service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, outcomes, punctuality, turnaround and cash for every shipper, over all spellings of its name."""
    conformed = _conformed(spark, tables_dir, run_folder(spark, "shipper_service_report"), ["customer", "status"])
    return service.shipper_service_report(conformed, _table(spark, tables_dir, "shippers"), _table(spark, tables_dir, "sla_targets"))


def failed_attempt_change_by_segment(spark: SparkSession, tables_dir: str, before=config.EARLIER_WEEK, after=config.LATER_WEEK) -> DataFrame:
    """What each hub, customer and vehicle model, alone and combined, added to the change in failed attempts."""
    conformed = _conformed(spark, tables_dir, run_folder(spark, "failed_attempt_change_by_segment"))
    return segments.failed_attempt_change(conformed, before, after)


def dispatch_plan(spark: SparkSession, tables_dir: str, day=config.LAST_FULL_DAY) -> DataFrame:
    """A driver for every shipment waiting at a hub, from the crew that ``day`` shows the hub to have."""
    path = run_folder(spark, "dispatch_plan")
    # Written once, since crews, part sizes and places in line all read these rows.
    rounds.rows_to_plan(_conformed(spark, tables_dir, path, ["hub", "status"]), day).write.mode("errorifexists").parquet(f"{path}/rows")
    return rounds.dispatch_plan(spark.read.parquet(f"{path}/rows"), day)


# Raw feed -----------------------------------------------------------------

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "shipment_feed")


def ingest_shipment_feed(spark: SparkSession, tables_dir: str, write: bool = True, out_dir: str | None = None) -> DataFrame:
    """Decode the whole feed; write the typed table, the quarantine and the per-export checks.

    Returns the typed table as written.
    """
    feed = _feed(spark, tables_dir)
    if not write:
        return feed_plans.ingest_shipment_feed(feed)
    path = out_dir or run_folder(spark, "ingest_shipment_feed")
    decoded = decode_parsed(parse_bodies(feed, with_keys=True)).persist()
    try:
        typed_rows(decoded).write.mode("errorifexists").parquet(f"{path}/typed")
        quarantine_rows(decoded).write.mode("errorifexists").parquet(f"{path}/quarantine")
        feed_plans.validate_parsed(decoded).write.mode("errorifexists").parquet(f"{path}/export_checks")
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{path}/typed")


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records rejected at ingest, with the reason and the offending text."""
    return feed_plans.feed_quarantine(_feed(spark, tables_dir))


def validate_shipment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily export: records, unreadable rows, strict-time failures and required keys missing."""
    return feed_plans.validate_shipment_feed(_feed(spark, tables_dir))


def timestamp_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per time key of the feed: absent, null, empty, valid and unparseable values."""
    return feed_plans.timestamp_parse_audit(_feed(spark, tables_dir))


def dedupe_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fed shipment's record from the latest export that carried it."""
    return feed_plans.dedupe_feed_records(_feed(spark, tables_dir))


# Change stream ------------------------------------------------------------

def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "shipment_updates")


def snapshot_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Shipment states at ``as_of`` (default: the start of the report day)."""
    instant = as_of if as_of is not None else f"{DAY.isoformat()} 00:00:00"
    return change_plans.snapshot_as_of(_updates(spark, tables_dir), instant)


def merge_shipment_updates(
    spark: SparkSession, tables_dir: str, write: bool = True, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change stream into the snapshot and write the merged table."""
    merged = change_plans.merge_shipment_updates(_dispatched(spark, tables_dir), _updates(spark, tables_dir))
    if not write:
        return merged
    path = out_dir or run_folder(spark, "merge_shipment_updates")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def hub_summary_point_in_time(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """The hub scorecard of ``day`` from shipment states as they stood at the end of that day."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    end_of_day = f"{(day + timedelta(days=1)).isoformat()} 00:00:00"
    states = change_plans.snapshot_as_of(_updates(spark, tables_dir), end_of_day)
    return hubs.hub_summary(states, day)


def restated_hub_summaries(spark: SparkSession, tables_dir: str, start=START, end=config.LAST_FULL_DAY) -> DataFrame:
    """Figures of the daily hub scorecards that late records changed after publication, in both versions."""
    path = run_folder(spark, "restated_hub_summaries")
    # Every kind of figure reads the states; kept on disk, they take no memory from the tasks that count.
    states = restated.state_days(_updates(spark, tables_dir), start, end).persist(StorageLevel.DISK_ONLY)
    try:
        restated.changed_figures(states, start, end).write.mode("errorifexists").parquet(path)
    finally:
        states.unpersist()
    return spark.read.parquet(path)


def update_lag_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub: how many change records arrive over an hour late, and the largest lag."""
    return change_plans.update_lag_by_hub(_updates(spark, tables_dir))


# Streaming ----------------------------------------------------------------

def _stream_state(spark: SparkSession, name: str, tables_dir: str, state_dir: str | None) -> str:
    return state_dir or state_folder(spark, name, tables_dir)


def stream_feed_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Catch the typed-feed and quarantine sinks up with the feed; returns the typed sink."""
    typed, _ = feed_stream.stream_feed_ingest(spark, tables_dir, _stream_state(spark, "stream_feed_ingest", tables_dir, state_dir))
    return typed


def stream_latest_status(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep each shipment's latest state current from the change stream; returns the current table."""
    return update_stream.stream_latest_status(
        spark, tables_dir, _stream_state(spark, "stream_latest_status", tables_dir, state_dir)
    )


def stream_hub_outcome_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per hub and date, from the change stream: distinct shipments dispatched, delivered and failed."""
    return update_stream.stream_hub_outcome_counts(
        spark, tables_dir, _stream_state(spark, "stream_hub_outcome_counts", tables_dir, state_dir)
    )


def stream_dispatch_bucket_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per hub, date and slot of first dispatch, from the change stream: distinct shipments."""
    return update_stream.stream_dispatch_bucket_counts(
        spark,
        tables_dir,
        _slots(spark, tables_dir),
        _stream_state(spark, "stream_dispatch_bucket_counts", tables_dir, state_dir),
    )


def stream_pickup_bucket_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per key account, date and slot of pickup, from the change stream: distinct shipments."""
    return update_stream.stream_pickup_bucket_counts(
        spark,
        tables_dir,
        key_accounts(_table(spark, tables_dir, "shippers")),
        _slots(spark, tables_dir),
        _stream_state(spark, "stream_pickup_bucket_counts", tables_dir, state_dir),
    )


def shipment_state_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every state of every shipment with the period it held, brought up to date with the change stream."""
    return history_stream.shipment_state_history(
        spark, tables_dir, _stream_state(spark, "shipment_state_history", tables_dir, state_dir)
    )


def stream_driver_sessions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """When each driver worked without a long break, and what was done then, from the change stream."""
    return history_stream.stream_driver_sessions(
        spark, tables_dir, _stream_state(spark, "stream_driver_sessions", tables_dir, state_dir)
    )


def export_changes(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """What really changed for each shipment from one export to the next."""
    return history_stream.export_changes(spark, tables_dir, _stream_state(spark, "export_changes", tables_dir, state_dir))


def frequent_status_paths(spark: SparkSession, tables_dir: str, percent: float = 1) -> DataFrame:
    """The ways through the statuses that many shipments take, and how many of those end delivered."""
    return paths.frequent_status_paths(_updates(spark, tables_dir), percent)


def reopened_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments that took another status after they were delivered or returned, with who had closed them."""
    return reopened.reopened_shipments(_updates(spark, tables_dir))


def stream_sla_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None, now=config.SNAPSHOT_END) -> DataFrame:
    """Shipments past their agreed delivery time and undelivered by then, as the change stream tells at ``now``."""
    return alert_stream.stream_sla_alerts(
        spark,
        tables_dir,
        _table(spark, tables_dir, "shippers"),
        _table(spark, tables_dir, "sla_targets"),
        _stream_state(spark, "stream_sla_alerts", tables_dir, state_dir),
        now,
    )


# Approximate and predictive ----------------------------------------------

def approx_drivers_per_hub_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct drivers dispatched per hub and day (HyperLogLog++)."""
    return approx.approx_drivers_per_hub_day(_shipments(spark, tables_dir))


def approx_turnaround_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of pickup-to-delivery hours per hub."""
    return approx.approx_turnaround_quantiles(_shipments(spark, tables_dir))


def approx_top_customers(spark: SparkSession, tables_dir: str, top_n: int = 20) -> DataFrame:
    """The customer texts with the most snapshot rows, with their counts."""
    return approx.approx_top_customers(_shipments(spark, tables_dir), top_n)


def failed_attempt_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on finished shipments and score those now out for delivery."""
    return models.failed_attempt_scores(_dispatched(spark, tables_dir))


def delivery_eta_model(spark: SparkSession, tables_dir: str, known_until=config.ETA_KNOWN_UNTIL) -> DataFrame:
    """When each shipment dispatched from ``known_until`` on will arrive, learnt from earlier deliveries."""
    return eta.delivery_eta(_dispatched(spark, tables_dir), known_until)


def dispatch_volume_forecast(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """Forecast the day after ``day`` from the four weeks ending ``day``."""
    return models.dispatch_volume_forecast(_dispatched(spark, tables_dir), _slots(spark, tables_dir), day)


# Dashboard runs and resumable ingest -------------------------------------

def incremental_feed_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest exports not yet processed into the typed and quarantine tables; returns the typed table."""
    state = state_dir or state_folder(spark, "incremental_feed_ingest", tables_dir)
    typed, _ = feed_plans.incremental_feed_ingest(spark, _feed(spark, tables_dir), state)
    return typed


def dashboard_backfill(spark: SparkSession, tables_dir: str, state_dir: str | None = None, start=START, end=END) -> DataFrame:
    """Driver summaries for every runnable requested (date, hub), resuming after a stop."""
    state = state_dir or state_folder(spark, "dashboard_backfill", tables_dir)
    return dashboard.dashboard_backfill(
        spark,
        _shipments(spark, tables_dir),
        _table(spark, tables_dir, "run_requests"),
        _table(spark, tables_dir, "hubs"),
        state,
        start,
        end,
    )


def daily_dashboard(spark: SparkSession, tables_dir: str, day=DAY, hub_rank: int = 1, out_dir: str | None = None) -> DataFrame:
    """Build and write every report of one dashboard day; returns what was written."""
    hubs_table = _table(spark, tables_dir, "hubs")
    return dashboard.daily_dashboard(
        spark,
        _shipments(spark, tables_dir),
        listed_hubs(hubs_table),
        key_accounts(_table(spark, tables_dir, "shippers")),
        _slots(spark, tables_dir),
        day,
        dashboard_hub(hubs_table, hub_rank),
        out_dir or run_folder(spark, "daily_dashboard"),
    )


def dashboard_from_exports(spark: SparkSession, tables_dir: str, day=DAY, hub_rank: int = 1, out_dir: str | None = None) -> DataFrame:
    """Build and write every report of one day from the raw exported records; returns the hub scorecard."""
    hubs_table = _table(spark, tables_dir, "hubs")
    return dashboard.dashboard_from_exports(
        spark,
        _feed(spark, tables_dir),
        listed_hubs(hubs_table),
        key_accounts(_table(spark, tables_dir, "shippers")),
        _slots(spark, tables_dir),
        day,
        dashboard_hub(hubs_table, hub_rank),
        out_dir or run_folder(spark, "dashboard_from_exports"),
    )


def dashboard_from_files(
    spark: SparkSession, records_path: str, tables_dir: str, day=DAY, hub_rank: int = 1, out_dir: str | None = None,
    multiline: bool = False, time_format: str | None = None,
) -> DataFrame:
    """Build and write every report of one day from exported JSON files; returns what was written.

    The files hold one record for each shipment: a line each, or one array for
    each file with ``multiline``.  Lists of hubs, customers and time slots come
    from ``tables_dir``.
    """
    hubs_table = _table(spark, tables_dir, "hubs")
    out_dir = out_dir or run_folder(spark, "dashboard_from_files")
    # The reports read the records several times, so the parsed ones are kept.
    records = scan_json_records(spark, records_path, RECORD_SCHEMA, multiline)
    shipments_from_records(records, time_format).write.mode("errorifexists").parquet(f"{out_dir}/shipments")
    return dashboard.daily_dashboard(
        spark,
        spark.read.parquet(f"{out_dir}/shipments"),
        listed_hubs(hubs_table),
        key_accounts(_table(spark, tables_dir, "shippers")),
        _slots(spark, tables_dir),
        day,
        dashboard_hub(hubs_table, hub_rank),
        out_dir,
    )


# Added operational views -------------------------------------------------

def hub_backlog_aging(spark: SparkSession, tables_dir: str, day=DAY) -> DataFrame:
    """The day's backlog per hub split into age bands of days since pickup."""
    return hubs.hub_backlog_aging(_shipments(spark, tables_dir), day)


def cod_outstanding_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash-on-delivery shipments not yet delivered per hub and the cash they carry."""
    return hubs.cod_outstanding_by_hub(_shipments(spark, tables_dir))


def driver_shift_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and day: first dispatch to last delivery attempt, and the attempts made."""
    return drivers.driver_shift_span(_dispatched(spark, tables_dir))


def driver_first_attempt_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and date of first dispatch: first attempts and how many delivered."""
    return drivers.driver_first_attempt_rate(_dispatched(spark, tables_dir))


def pickup_to_dispatch_lag_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from pickup to first dispatch per hub: exact mean, median and 90th percentile."""
    return quality.pickup_to_dispatch_lag_by_hub(_dispatched(spark, tables_dir))


def driver_idle_days(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Per driver over the span: active days, idle days between first and last activity, longest gap."""
    return history_plans.driver_idle_days(_shipments(spark, tables_dir), start, end)


def hub_capacity_load(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Per hub and day: shipments dispatched per active vehicle against the previous week's load."""
    return history_plans.hub_capacity_load(_shipments(spark, tables_dir), start, end)


def hub_backlog_aging_by_day(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """The backlog age bands per hub for every date of the span."""
    return history_plans.hub_backlog_aging_by_day(_shipments(spark, tables_dir), start, end)


def stream_hub_hourly_changes(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Live view: distinct shipments changed per hub and hour, late records included."""
    return update_stream.stream_hub_hourly_changes(
        spark, tables_dir, _stream_state(spark, "stream_hub_hourly_changes", tables_dir, state_dir)
    )
