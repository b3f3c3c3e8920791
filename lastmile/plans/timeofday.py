"""Time-of-day distributions of first dispatches and pickups.

Counting runs on the facts once: rows of the day are grouped by key and hour
(map-side combined), the hourly counts are matched to the slot table and
summed per slot, and the result is zero-filled against a key x slot grid.
Everything after the first aggregation is a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.config import TIME_BUCKETS, slot_column_name
from lastmile.functions.dates import on_day
from lastmile.operators.aggregate import pivot_wide
from lastmile.operators.grid import cross_grid, densify, slot_hours
from lastmile.operators.ranking import share_of_total, sorted_report

SLOT_LABELS = [label for label, _, _ in TIME_BUCKETS]
SLOT_COLUMNS = [slot_column_name(label) for label in SLOT_LABELS]
LIFECYCLE_EVENTS = (
    "picked_at",
    "first_ofd_at",
    "latest_ofd_at",
    "delivered_at",
    "unable_at",
    "returned_at",
    "last_attempted_at",
)


def count_by_slot(rows: DataFrame, keys: Sequence[str], ts: str, time_slots: DataFrame, name: str = "orders") -> DataFrame:
    """Rows per keys + slot of ``ts`` (NULL keys and times dropped).

    Facts meet the hour -> slot table (at most 24 rows per slot, broadcast by
    Spark's size check) in the scan stage, so one aggregation with map-side
    combine does all the counting.
    """
    cond = F.col(ts).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    facts = rows.where(cond).select(*keys, F.hour(ts).alias("_hour"))
    hours = slot_hours(time_slots)
    matched = facts.join(hours, facts["_hour"] == hours["hour"], "inner")
    return matched.groupBy(*keys, "bucket_order", "time_bucket").agg(F.count(F.lit(1)).alias(name))


def distribution(rows: DataFrame, key: str, ts: str, keys: DataFrame, time_slots: DataFrame) -> DataFrame:
    """Zero-filled long form: one row per (key of ``keys``, slot)."""
    counts = count_by_slot(rows, [key], ts, time_slots)
    grid = cross_grid(keys.select(key), time_slots)
    out = densify(counts, grid, [key, "bucket_order", "time_bucket"], "orders")
    return out.select(key, "time_bucket", F.col("bucket_order").cast("int").alias("bucket_order"), "orders")


def dispatch_distribution(shipments: DataFrame, day, hubs: DataFrame, time_slots: DataFrame) -> DataFrame:
    """(hub, time_bucket, bucket_order, orders): first dispatches on ``day`` per listed hub and slot."""
    rows = shipments.where(on_day("first_ofd_at", day)).join(hubs.select("hub"), "hub", "left_semi")
    return distribution(rows, "hub", "first_ofd_at", hubs, time_slots)


def dispatch_distribution_all_hubs(shipments: DataFrame, day, time_slots: DataFrame) -> DataFrame:
    """As dispatch_distribution, over every non-NULL hub of the table."""
    hubs = shipments.where(F.col("hub").isNotNull()).select("hub").distinct()
    rows = shipments.where(on_day("first_ofd_at", day))
    return distribution(rows, "hub", "first_ofd_at", hubs, time_slots)


def pickup_distribution(shipments: DataFrame, day, customers: DataFrame, time_slots: DataFrame) -> DataFrame:
    """(customer, time_bucket, bucket_order, orders): pickups on ``day`` per listed customer and slot.

    Customer names match exactly; variants in case, spacing or Unicode form
    do not count for the listed customer.
    """
    rows = shipments.where(on_day("picked_at", day)).join(customers.select("customer"), "customer", "left_semi")
    return distribution(rows, "customer", "picked_at", customers, time_slots)


def pickup_distribution_all_customers(shipments: DataFrame, day, time_slots: DataFrame) -> DataFrame:
    """Pickups on ``day`` per slot for every customer text with a pickup that day, zero-filled."""
    rows = shipments.where(on_day("picked_at", day) & F.col("customer").isNotNull())
    counts = count_by_slot(rows, ["customer"], "picked_at", time_slots)
    customers = rows.select("customer").distinct()
    grid = cross_grid(customers, time_slots)
    out = densify(counts, grid, ["customer", "bucket_order", "time_bucket"], "orders")
    return out.select("customer", "time_bucket", F.col("bucket_order").cast("int").alias("bucket_order"), "orders")


def _configured(counts: DataFrame) -> DataFrame:
    """``counts``, with an error for a slot that has no column in the wide tables."""
    label = F.col("time_bucket")
    error = F.raise_error(F.concat(F.lit("time slot without a column: "), label)).cast("string")
    return counts.withColumn("time_bucket", F.when(label.isin(SLOT_LABELS) | label.isNull(), label).otherwise(error))


def to_wide(dist: DataFrame, key: str) -> DataFrame:
    """Long distribution to one row per key and one column per configured slot."""
    return pivot_wide(_configured(dist), key, "time_bucket", "orders", SLOT_LABELS, SLOT_COLUMNS)


def dispatch_pivot(dist: DataFrame) -> DataFrame:
    """Wide dispatch table from the long distribution: one row per listed hub, sorted by hub."""
    return sorted_report(to_wide(dist, "hub"), "hub").select("hub", *SLOT_COLUMNS)


def _with_total(wide: DataFrame) -> DataFrame:
    total = sum((F.col(c) for c in SLOT_COLUMNS[1:]), F.col(SLOT_COLUMNS[0]))
    return wide.withColumn("total", total.cast("long"))


def pickup_pivot(dist: DataFrame) -> DataFrame:
    """Wide pickup table from the long distribution, with a row total, largest first (ties by customer)."""
    wide = _with_total(to_wide(dist, "customer"))
    return sorted_report(wide, F.col("total").desc(), F.col("customer")).select("customer", *SLOT_COLUMNS, "total")


def wide_counts(rows: DataFrame, key: str, ts: str, keys: DataFrame, time_slots: DataFrame) -> DataFrame:
    """One row per key of ``keys`` and one column per configured slot, 0 where empty.

    Counts are pivoted directly and joined to the key list, without building
    the long key x slot grid first.
    """
    wide = pivot_wide(_configured(count_by_slot(rows, [key], ts, time_slots)), key, "time_bucket", "orders", SLOT_LABELS, SLOT_COLUMNS)
    joined = keys.select(key).join(wide, key, "left")
    return joined.fillna(0, subset=SLOT_COLUMNS)


def dispatch_pivot_for_day(shipments: DataFrame, day, hubs: DataFrame, time_slots: DataFrame) -> DataFrame:
    """Wide first-dispatch table of ``day`` for the listed hubs, sorted by hub."""
    rows = shipments.where(on_day("first_ofd_at", day)).join(hubs.select("hub"), "hub", "left_semi")
    wide = wide_counts(rows, "hub", "first_ofd_at", hubs, time_slots)
    return sorted_report(wide, "hub").select("hub", *SLOT_COLUMNS)


def pickup_pivot_for_day(shipments: DataFrame, day, customers: DataFrame, time_slots: DataFrame) -> DataFrame:
    """Wide pickup table of ``day`` for the listed customers, with totals, largest first."""
    rows = shipments.where(on_day("picked_at", day)).join(customers.select("customer"), "customer", "left_semi")
    wide = _with_total(wide_counts(rows, "customer", "picked_at", customers, time_slots))
    return sorted_report(wide, F.col("total").desc(), F.col("customer")).select("customer", *SLOT_COLUMNS, "total")


def csv_header_names() -> dict[str, str]:
    """Slot column -> clock label, for the CSV header of the wide tables."""
    return dict(zip(SLOT_COLUMNS, SLOT_LABELS))


def customer_share(dist: DataFrame) -> DataFrame:
    """(customer, orders, share): pickups per listed customer and share of all listed pickups."""
    totals = dist.groupBy("customer").agg(F.sum("orders").cast("long").alias("orders"))
    return sorted_report(share_of_total(totals, "orders"), F.col("orders").desc(), F.col("customer")).select(
        "customer", "orders", "share"
    )


def _day_pickups(shipments: DataFrame, day, customers: DataFrame, time_slots: DataFrame) -> DataFrame:
    """Key-account pickups of ``day`` with their slot (rows whose hour is in no slot drop out)."""
    rows = (
        shipments.where(on_day("picked_at", day) & F.col("customer").isNotNull())
        .join(customers.select("customer"), "customer", "left_semi")
        .select("customer", F.hour("picked_at").alias("_hour"))
    )
    hours = slot_hours(time_slots)
    return rows.join(hours, rows["_hour"] == hours["hour"], "inner")


def customer_share_for_day(shipments: DataFrame, day, customers: DataFrame, time_slots: DataFrame) -> DataFrame:
    """:func:`customer_share` of ``day`` straight from the pickups, without the long form."""
    counts = _day_pickups(shipments, day, customers, time_slots).groupBy("customer").agg(
        F.count(F.lit(1)).alias("orders")
    )
    totals = customers.select("customer").join(counts, "customer", "left").fillna(0, subset=["orders"])
    return sorted_report(share_of_total(totals, "orders"), F.col("orders").desc(), F.col("customer")).select(
        "customer", "orders", "share"
    )


def peak_buckets_for_day(shipments: DataFrame, day, customers: DataFrame, time_slots: DataFrame) -> DataFrame:
    """:func:`peak_buckets` of ``day`` straight from the pickups, without the long form."""
    counts = _day_pickups(shipments, day, customers, time_slots).groupBy("bucket_order").agg(
        F.count(F.lit(1)).alias("orders")
    )
    totals = (
        time_slots.select("time_bucket", "bucket_order")
        .join(counts, "bucket_order", "left")
        .fillna(0, subset=["orders"])
    )
    return sorted_report(share_of_total(totals, "orders"), F.col("orders").desc(), F.col("bucket_order")).select(
        "time_bucket", F.col("bucket_order").cast("int").alias("bucket_order"), "orders", "share"
    )


def peak_buckets(dist: DataFrame) -> DataFrame:
    """(time_bucket, bucket_order, orders, share): slots by listed-customer pickups, busiest first."""
    totals = dist.groupBy("time_bucket", "bucket_order").agg(F.sum("orders").cast("long").alias("orders"))
    return sorted_report(share_of_total(totals, "orders"), F.col("orders").desc(), F.col("bucket_order")).select(
        "time_bucket", F.col("bucket_order").cast("int").alias("bucket_order"), "orders", "share"
    )


def event_time_buckets(shipments: DataFrame, time_slots: DataFrame) -> DataFrame:
    """(event, time_bucket, bucket_order, events): how often each lifecycle time falls in each slot.

    The seven timestamp columns are unpivoted to (event, hour) with one
    explode and counted together; the 7 x slots grid is generated from the
    slot table, so absent cells are 0.
    """
    pairs = F.array(*[F.struct(F.lit(e).alias("event"), F.hour(e).alias("h")) for e in LIFECYCLE_EVENTS])
    hourly = (
        shipments.select(F.inline(pairs))
        .where(F.col("h").isNotNull())
        .groupBy("event", "h")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    hours = slot_hours(time_slots)
    counts = (
        hourly.join(hours, hourly["h"] == hours["hour"], "inner")
        .groupBy("event", "bucket_order", "time_bucket")
        .agg(F.sum("_n").cast("long").alias("events"))
    )
    grid = time_slots.select(
        F.explode(F.array(*[F.lit(e) for e in LIFECYCLE_EVENTS])).alias("event"), "bucket_order", "time_bucket"
    )
    out = densify(counts, grid, ["event", "bucket_order", "time_bucket"], "events")
    return out.select("event", "time_bucket", F.col("bucket_order").cast("int").alias("bucket_order"), "events")


__all__ = [
    "count_by_slot",
    "customer_share",
    "csv_header_names",
    "dispatch_distribution",
    "dispatch_distribution_all_hubs",
    "dispatch_pivot",
    "event_time_buckets",
    "peak_buckets",
    "pickup_distribution",
    "pickup_distribution_all_customers",
    "pickup_pivot",
]
