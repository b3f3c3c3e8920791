"""Daily histories: the day reports for every date of a span, in one job each.

Running a day report once per date would scan the table once per date, and
pairing every shipment with every date would multiply it by the span.
Instead each shipment is keyed by the date of the event being counted (an
explode of at most four events per row), so one scan and one aggregation
produce every day at once.  Small key x date grids are generated from the
span parameters and zero-filled afterwards.

Backlog has no lower date bound: a waiting shipment counts on every day D
with ``picked_at < D 15:00`` and ``last_attempted_at < D 00:00``, which is
every D from ``first_backlog_date`` on.  It is computed as per-hub counts by
first date followed by a running sum over the (small) hub x date grid.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.dates import day_start, next_day_start
from lastmile.functions.labels import ratio_or_null
from lastmile.operators.grid import cross_grid, densify
from lastmile.operators.ranking import share_of_total
from lastmile.operators.totals import append_group_totals
from lastmile.plans.assignment import HUB_GRAIN, HUB_MODEL_GRAIN, assign_primary
from lastmile.plans.hubs import HUB_SUMMARY_COLUMNS, HUB_SUMMARY_COUNTS, UTILIZATION_COLUMNS, utilization_columns, with_rates
from lastmile.plans.timeofday import count_by_slot


def _span(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end))).alias("report_date")


def ts_in_span(ts: str, start: date, end: date) -> Column:
    """``ts`` falls on a date of the span, as a timestamp range the scan can prune with."""
    return (F.col(ts) >= day_start(start)) & (F.col(ts) < next_day_start(end))


def _in_span(d: Column, start: date, end: date) -> Column:
    return d.between(F.lit(start), F.lit(end))


def with_dates(keys: DataFrame, start: date, end: date) -> DataFrame:
    """Every key row paired with every date of the span."""
    return keys.select(*keys.columns, _span(start, end))


def first_backlog_date(cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR) -> Column:
    """The first report day on which a waiting shipment counts as backlog."""
    picked_limit = F.date_add(
        F.to_date(F.col("picked_at") - F.make_dt_interval(hours=F.lit(cutoff_hour))), 1
    )
    attempt_limit = F.date_add(F.to_date("last_attempted_at"), 1)
    return F.greatest(picked_limit, attempt_limit)


def backlog_by_day(shipments: DataFrame, start: date, end: date, cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR) -> DataFrame:
    """(hub, report_date, backlog) for every hub with waiting shipments and every date, zeros kept."""
    waiting = shipments.where(
        F.col("status").isin(list(config.BACKLOG_STATUSES))
        & F.col("hub").isNotNull()
        & F.col("picked_at").isNotNull()
        & F.col("last_attempted_at").isNotNull()
    ).withColumn("_first", first_backlog_date(cutoff_hour))
    starts = (
        waiting.where(F.col("_first") <= F.lit(end))
        .groupBy("hub", F.greatest(F.col("_first"), F.lit(start)).alias("report_date"))
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    grid = with_dates(starts.select("hub").distinct(), start, end)
    running = Window.partitionBy("hub").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(starts, ["hub", "report_date"], "left")
        .withColumn("backlog", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(running).cast("long"))
        .select("hub", "report_date", "backlog")
    )


def hub_backlog_by_day(shipments: DataFrame, start: date, end: date) -> DataFrame:
    """(report_date, hub, backlog) for hubs with backlog on that date."""
    return (
        backlog_by_day(shipments, start, end)
        .where(F.col("backlog") > 0)
        .select("report_date", "hub", "backlog")
    )


def primary_by_day(shipments: DataFrame, start: date, end: date, grain) -> DataFrame:
    """Primary assignment of every driver active on each date of the span."""
    rows = shipments.where(ts_in_span("latest_ofd_at", start, end)).withColumn(
        "report_date", F.to_date("latest_ofd_at")
    )
    return assign_primary(rows, grain, ["report_date"])


def vehicles_per_hub_by_day(shipments: DataFrame, start: date, end: date) -> DataFrame:
    """(report_date, hub, vehicles) by each day's hub-grain assignment."""
    primary = primary_by_day(shipments, start, end, HUB_GRAIN)
    return (
        primary.groupBy("report_date", "hub")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )


def daily_hub_facts(
    shipments: DataFrame, start: date, end: date, cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR
) -> DataFrame:
    """Per (hub, report_date): outcome counts, new backlog and hub presence, from one pass.

    Each row emits up to six (date, kind) facts: one 'seen' fact so every
    hub of the table appears, the four outcomes on their own dates, and the
    first date on which it counts as backlog (clamped to the span start).
    """
    waiting = (
        F.col("status").isin(list(config.BACKLOG_STATUSES))
        & F.col("picked_at").isNotNull()
        & F.col("last_attempted_at").isNotNull()
    )
    facts = F.array(
        F.struct(F.lit(start).alias("d"), F.lit("seen").alias("k")),
        F.struct(
            F.when(F.col("status") == config.DELIVERED, F.to_date("delivered_at")).alias("d"),
            F.lit("delivered").alias("k"),
        ),
        F.struct(F.to_date("unable_at").alias("d"), F.lit("unable").alias("k")),
        F.struct(F.to_date("returned_at").alias("d"), F.lit("returned").alias("k")),
        F.struct(
            F.when(F.col("status") == config.OUT_FOR_DELIVERY, F.to_date("latest_ofd_at")).alias("d"),
            F.lit("out_on_road").alias("k"),
        ),
        F.struct(
            F.when(waiting, F.greatest(first_backlog_date(cutoff_hour), F.lit(start))).alias("d"),
            F.lit("backlog_start").alias("k"),
        ),
    )
    rows = (
        shipments.where(F.col("hub").isNotNull())
        .select("hub", F.inline(facts))
        .where(_in_span(F.col("d"), start, end))
    )
    kinds = ("delivered", "unable", "returned", "out_on_road", "backlog_start")
    return rows.groupBy("hub", F.col("d").alias("report_date")).agg(
        *[F.count_if(F.col("k") == k).alias(k) for k in kinds]
    )


def hub_summary_by_day(shipments: DataFrame, start: date, end: date) -> DataFrame:
    """The hub scorecard with its 'Grand Total' row for every date of the span.

    Two passes over shipments: :func:`daily_hub_facts` and the daily
    primary-hub assignment.  Everything after them is hubs x dates rows.
    """
    facts = daily_hub_facts(shipments, start, end)
    grid = with_dates(facts.select("hub").distinct(), start, end)
    keys = ["hub", "report_date"]
    running = Window.partitionBy("hub").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    vehicles = vehicles_per_hub_by_day(shipments, start, end)
    rows = (
        grid.join(facts, keys, "left")
        .fillna(0, subset=["delivered", "unable", "returned", "out_on_road", "backlog_start"])
        .withColumn("backlog", F.sum("backlog_start").over(running))
        .join(vehicles, keys, "left")
        .fillna(0, subset=["vehicles"])
        .withColumn(
            "total_orders", F.col("delivered") + F.col("unable") + F.col("returned") + F.col("out_on_road")
        )
    )
    dates = grid.select("report_date").distinct()
    with_totals = append_group_totals(rows, dates, ["report_date"], {"hub": config.GRAND_TOTAL}, HUB_SUMMARY_COUNTS)
    return (
        with_rates(with_totals)
        .select("report_date", *HUB_SUMMARY_COLUMNS)
        .withColumns({c: F.col(c).cast("long") for c in HUB_SUMMARY_COUNTS})
    )


def vehicle_utilization_by_day(shipments: DataFrame, start: date, end: date) -> DataFrame:
    """Vehicle mix, shares and productivity per hub for every date of the span.

    One pass gives every hub of the table and its daily delivered counts; a
    second gives the daily hub-and-model assignment.
    """
    facts = F.array(
        F.struct(F.lit(start).alias("d"), F.lit("seen").alias("k")),
        F.struct(
            F.when(F.col("status") == config.DELIVERED, F.to_date("delivered_at")).alias("d"),
            F.lit("delivered").alias("k"),
        ),
    )
    delivered = (
        shipments.where(F.col("hub").isNotNull())
        .select("hub", F.inline(facts))
        .where(_in_span(F.col("d"), start, end))
        .groupBy("hub", F.col("d").alias("report_date"))
        .agg(F.count_if(F.col("k") == "delivered").alias("delivered"))
    )
    grid = with_dates(delivered.select("hub").distinct(), start, end)
    kept = primary_by_day(shipments, start, end, HUB_MODEL_GRAIN).where(
        F.col("vehicle_model").isin(config.BIKE, config.AUTO_RICKSHAW)
    )
    mix = kept.groupBy("report_date", "hub").agg(
        F.count_if(F.col("vehicle_model") == config.BIKE).alias("bikes"),
        F.count_if(F.col("vehicle_model") == config.AUTO_RICKSHAW).alias("autos"),
    )
    joined = (
        grid.join(delivered, ["hub", "report_date"], "left")
        .withColumn("delivered", F.coalesce(F.col("delivered"), F.lit(0)))
        .join(mix, ["report_date", "hub"], "left")
    )
    return utilization_columns(joined).select("report_date", *UTILIZATION_COLUMNS)


def _slot_grid_by_day(keys: DataFrame, time_slots: DataFrame, start: date, end: date) -> DataFrame:
    return with_dates(cross_grid(keys, time_slots), start, end)


def distribution_by_day(
    rows: DataFrame, key: str, ts: str, keys: DataFrame, time_slots: DataFrame, start: date, end: date
) -> DataFrame:
    """(report_date, key, time_bucket, bucket_order, orders) zero-filled over keys x slots x dates."""
    dated = rows.where(ts_in_span(ts, start, end)).withColumn("report_date", F.to_date(ts))
    counts = count_by_slot(dated, ["report_date", key], ts, time_slots)
    grid = _slot_grid_by_day(keys.select(key), time_slots, start, end)
    out = densify(counts, grid, ["report_date", key, "bucket_order", "time_bucket"], "orders")
    return out.select(
        "report_date", key, "time_bucket", F.col("bucket_order").cast("int").alias("bucket_order"), "orders"
    )


def dispatch_distribution_by_day(
    shipments: DataFrame, hubs: DataFrame, time_slots: DataFrame, start: date, end: date
) -> DataFrame:
    """First dispatches per listed hub, date and slot, zero-filled."""
    rows = shipments.join(hubs.select("hub"), "hub", "left_semi")
    return distribution_by_day(rows, "hub", "first_ofd_at", hubs, time_slots, start, end)


def pickup_distribution_by_day(
    shipments: DataFrame, customers: DataFrame, time_slots: DataFrame, start: date, end: date
) -> DataFrame:
    """Pickups per key-account customer, date and slot, zero-filled."""
    rows = shipments.join(customers.select("customer"), "customer", "left_semi")
    return distribution_by_day(rows, "customer", "picked_at", customers, time_slots, start, end)


def customer_share_by_day(dist: DataFrame) -> DataFrame:
    """(report_date, customer, orders, share) from a daily pickup distribution."""
    totals = dist.groupBy("report_date", "customer").agg(F.sum("orders").cast("long").alias("orders"))
    return (
        share_of_total(totals, "orders", ["report_date"])
        .select("report_date", "customer", "orders", "share")
    )


def peak_buckets_by_day(dist: DataFrame) -> DataFrame:
    """(report_date, time_bucket, bucket_order, orders, share) from a daily pickup distribution."""
    totals = dist.groupBy("report_date", "time_bucket", "bucket_order").agg(
        F.sum("orders").cast("long").alias("orders")
    )
    return (
        share_of_total(totals, "orders", ["report_date"])
        .select("report_date", "time_bucket", F.col("bucket_order").cast("int").alias("bucket_order"), "orders", "share")
    )


def hub_backlog_aging_by_day(
    shipments: DataFrame, start: date, end: date, cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR
) -> DataFrame:
    """(report_date, hub, age_band, band_order, backlog) for every date of the span.

    A waiting shipment is backlog on every day from its first backlog date
    on, and on day D its age is D minus its pickup date, so it sits in each
    age band over one run of consecutive days.  Each shipment therefore
    emits, per band, a +1 on the day it enters the band and a -1 on the day
    it leaves; a running sum per (hub, band) over the span gives every day's
    count.  The work per shipment is fixed (two events per band), whatever
    the length of the span.
    """
    from lastmile.plans.hubs import BACKLOG_AGE_BANDS

    waiting = shipments.where(
        F.col("status").isin(list(config.BACKLOG_STATUSES))
        & F.col("hub").isNotNull()
        & F.col("picked_at").isNotNull()
        & F.col("last_attempted_at").isNotNull()
    ).select("hub", first_backlog_date(cutoff_hour).alias("_first"), F.to_date("picked_at").alias("_picked"))
    events = []
    for order, (label, low, high) in enumerate(BACKLOG_AGE_BANDS, start=1):
        enters = F.greatest(F.col("_first"), F.date_add("_picked", low))
        leaves = None if high is None else F.date_add("_picked", high + 1)
        valid = F.lit(True) if leaves is None else enters < leaves
        events.append(F.struct(F.when(valid, enters).alias("d"), F.lit(order).alias("o"), F.lit(1).alias("delta")))
        if leaves is not None:
            events.append(F.struct(F.when(valid, leaves).alias("d"), F.lit(order).alias("o"), F.lit(-1).alias("delta")))
    changes = (
        waiting.select("hub", F.inline(F.array(*events)))
        .where(F.col("d").isNotNull() & (F.col("d") <= F.lit(end)))
        .groupBy("hub", F.col("o").alias("band_order"), F.greatest(F.col("d"), F.lit(start)).alias("report_date"))
        .agg(F.sum("delta").alias("_delta"))
    )
    grid = with_dates(changes.select("hub", "band_order").distinct(), start, end)
    running = Window.partitionBy("hub", "band_order").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    labels = F.element_at(F.array(*[F.lit(label) for label, _, _ in BACKLOG_AGE_BANDS]), F.col("band_order"))
    return (
        grid.join(changes, ["hub", "band_order", "report_date"], "left")
        .withColumn("backlog", F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(running).cast("long"))
        .where(F.col("backlog") > 0)
        .select("report_date", "hub", labels.alias("age_band"), F.col("band_order").cast("int"), "backlog")
    )


# A hub is overloaded on a day when its load exceeds its usual load by this factor.
OVERLOAD_FACTOR = 1.25


def hub_capacity_load(shipments: DataFrame, start: date, end: date, factor: float = OVERLOAD_FACTOR) -> DataFrame:
    """Per hub and day: shipments dispatched per active vehicle against the previous week's load.

    dispatched counts shipments whose latest out-for-delivery falls on the
    day; vehicles are the drivers whose primary hub it is that day; load is
    their ratio (NULL without vehicles); usual_load averages the defined
    loads of the seven days before; overloaded marks load above ``factor``
    times usual_load.  Hubs appear on every date from their first activity.
    """
    history_start = start - timedelta(days=7)
    dispatched = (
        shipments.where(ts_in_span("latest_ofd_at", history_start, end) & F.col("hub").isNotNull())
        .groupBy("hub", F.to_date("latest_ofd_at").alias("report_date"))
        .agg(F.count(F.lit(1)).alias("dispatched"))
    )
    vehicles = vehicles_per_hub_by_day(shipments, history_start, end)
    grid = with_dates(dispatched.select("hub").distinct(), history_start, end)
    week = Window.partitionBy("hub").orderBy("report_date").rowsBetween(-7, -1)
    daily = (
        grid.join(dispatched, ["hub", "report_date"], "left")
        .join(vehicles, ["report_date", "hub"], "left")
        .fillna(0, subset=["dispatched", "vehicles"])
        .withColumn("load", ratio_or_null(F.col("dispatched"), F.col("vehicles")))
        .withColumn("usual_load", F.avg("load").over(week))
    )
    return daily.where(F.col("report_date") >= F.lit(start)).select(
        "report_date",
        "hub",
        "dispatched",
        F.col("vehicles").cast("long").alias("vehicles"),
        "load",
        "usual_load",
        F.coalesce(F.col("load") > F.lit(factor) * F.col("usual_load"), F.lit(False)).alias("overloaded"),
    )


def driver_idle_days(shipments: DataFrame, start: date, end: date) -> DataFrame:
    """Per driver over the span: active days, idle days between first and last activity, longest gap.

    A driver is active on a day with a shipment last dispatched that day.
    Distinct (driver, day) pairs come from one aggregation; the gap between
    consecutive active days is a window over a driver's active days, which
    are at most the days of the span.
    """
    active = (
        shipments.where(ts_in_span("latest_ofd_at", start, end) & F.col("driver").isNotNull())
        .select("driver", F.to_date("latest_ofd_at").alias("day"))
        .distinct()
    )
    previous = Window.partitionBy("driver").orderBy("day")
    gaps = active.withColumn("_gap", F.datediff("day", F.lag("day").over(previous)) - 1)
    return gaps.groupBy("driver").agg(
        F.min("day").alias("first_active"),
        F.max("day").alias("last_active"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("long").alias("idle_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )
