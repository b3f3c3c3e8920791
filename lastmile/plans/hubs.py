"""Hub reports: backlog, vehicles, the hub scorecard and vehicle utilisation.

Outcome columns use deliberately different rules from the driver summary
(``unable`` and ``returned`` count events *on* the day here, events of any
date there); the reports are kept apart so the two never get merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.dates import as_day, day_cutoff, day_start, on_day
from lastmile.functions.labels import percent_rounded, percent_truncated, round_two_places
from lastmile.operators.aggregate import count_rows, count_where
from lastmile.operators.ranking import sorted_report
from lastmile.operators.totals import append_grand_total
from lastmile.plans.assignment import primary_hub_assignment, primary_hub_model_assignment

HUB_SUMMARY_COUNTS = ["vehicles", "total_orders", "delivered", "unable", "returned", "out_on_road", "backlog"]
HUB_SUMMARY_COLUMNS = [
    "hub",
    "vehicles",
    "total_orders",
    "delivered",
    "unable",
    "returned",
    "out_on_road",
    "attempt_pct",
    "delivered_pct",
    "backlog",
]


def backlog_condition(day, cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR) -> Column:
    """Waiting at the hub: backlog status, picked before the cutoff, last attempt before the day.

    There is no lower date bound, and a shipment never attempted (NULL last
    attempt) is not backlog because the comparison with NULL fails.
    """
    return (
        F.col("status").isin(list(config.BACKLOG_STATUSES))
        & (F.col("picked_at") < day_cutoff(day, cutoff_hour))
        & (F.col("last_attempted_at") < day_start(day))
    )


def outcome_conditions(day) -> dict[str, Column]:
    """The four outcome tests of the hub scorecard for one day."""
    return {
        "delivered": (F.col("status") == config.DELIVERED) & on_day("delivered_at", day),
        "unable": on_day("unable_at", day),
        "returned": on_day("returned_at", day),
        "out_on_road": (F.col("status") == config.OUT_FOR_DELIVERY) & on_day("latest_ofd_at", day),
    }


def hub_backlog(shipments: DataFrame, day, cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR) -> DataFrame:
    """(hub, backlog): waiting shipments per hub; hubs without backlog are absent."""
    return count_rows(shipments.where(backlog_condition(day, cutoff_hour)), ["hub"], "backlog")


def vehicles_per_hub(shipments: DataFrame, day) -> DataFrame:
    """(hub, vehicles): drivers whose primary hub (hub grain) is the hub."""
    return count_rows(primary_hub_assignment(shipments, day), ["hub"], "vehicles")


def with_rates(df: DataFrame) -> DataFrame:
    """Derive total_orders' percent labels (after any total row has been added)."""
    attempted = F.col("delivered") + F.col("unable") + F.col("returned")
    return df.withColumns(
        {
            "attempt_pct": percent_truncated(attempted, F.col("total_orders")),
            "delivered_pct": percent_truncated(F.col("delivered"), F.col("total_orders")),
        }
    )


def day_touch(day, cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR) -> Column:
    """Rows any report of ``day`` can count: an event on the day, or waiting as backlog."""
    touched = None
    for ts in ("picked_at", "first_ofd_at", "latest_ofd_at", "delivered_at", "unable_at", "returned_at"):
        touched = on_day(ts, day) if touched is None else touched | on_day(ts, day)
    return touched | backlog_condition(day, cutoff_hour)


def _over_hubs(counts: DataFrame, hub_list: DataFrame | None, zero: list[str]) -> DataFrame:
    """Counts keyed by hub, extended to every hub of ``hub_list`` (zeros) when one is given."""
    if hub_list is None:
        return counts
    return hub_list.select("hub").join(counts, "hub", "left").fillna(0, subset=zero)


def hub_summary(
    shipments: DataFrame, day, cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR, hub_list: DataFrame | None = None
) -> DataFrame:
    """Per-hub scorecard for ``day`` plus a 'Grand Total' row.

    One row for every non-NULL hub in the input, active or not (or in
    ``hub_list`` when the input is only the day's slice).  The four outcomes
    and the backlog come from one pass with conditional counts; the vehicles
    come from the primary-hub assignment.  A shipment can count in several
    outcomes, and total_orders adds them up.
    """
    conds = outcome_conditions(day)
    conds["backlog"] = backlog_condition(day, cutoff_hour)
    counts = _over_hubs(count_where(shipments, ["hub"], conds), hub_list, list(conds))
    vehicles = vehicles_per_hub(shipments, day)
    rows = counts.join(vehicles, "hub", "left").select(
        "hub",
        F.coalesce(F.col("vehicles"), F.lit(0)).cast("long").alias("vehicles"),
        (F.col("delivered") + F.col("unable") + F.col("returned") + F.col("out_on_road")).alias("total_orders"),
        "delivered",
        "unable",
        "returned",
        "out_on_road",
        "backlog",
    )
    with_total = append_grand_total(rows, {"hub": config.GRAND_TOTAL}, HUB_SUMMARY_COUNTS)
    ordered = sorted_report(with_rates(with_total), (F.col("hub") == config.GRAND_TOTAL).asc(), F.col("hub"))
    return ordered.select(*HUB_SUMMARY_COLUMNS)


def vehicle_mix(shipments: DataFrame, day) -> DataFrame:
    """(hub, bikes, autos) by each driver's primary hub-and-model assignment.

    The model test comes after the choice, so a driver whose kept model is
    another counts as neither; a hub with neither kind is absent.
    """
    kept = primary_hub_model_assignment(shipments, day).where(
        F.col("vehicle_model").isin(config.BIKE, config.AUTO_RICKSHAW)
    )
    return kept.groupBy("hub").agg(
        F.count_if(F.col("vehicle_model") == config.BIKE).alias("bikes"),
        F.count_if(F.col("vehicle_model") == config.AUTO_RICKSHAW).alias("autos"),
    )


UTILIZATION_COLUMNS = ["hub", "bikes", "autos", "total_vehicles", "bike_pct", "auto_pct", "productivity"]


def utilization_columns(df: DataFrame) -> DataFrame:
    """From (hub, delivered, bikes, autos) derive totals, shares and productivity."""
    total = F.col("bikes") + F.col("autos")
    return df.withColumn("total_vehicles", total).withColumns(
        {
            "bike_pct": percent_rounded(F.col("bikes"), F.col("total_vehicles")),
            "auto_pct": percent_rounded(F.col("autos"), F.col("total_vehicles")),
            "productivity": round_two_places(F.col("delivered"), F.col("total_vehicles")),
        }
    )


def vehicle_utilization(shipments: DataFrame, day, hub_list: DataFrame | None = None) -> DataFrame:
    """Per hub: bikes, autos, their shares and deliveries per vehicle; no total row.

    Every non-NULL hub of the input appears.  A hub with neither bikes nor
    autos keeps NULL counts, '0.0%' shares and productivity 0.0 even if it
    delivered.  Productivity divides the scorecard's delivered count by the
    vehicles, so deliveries of drivers that are neither kind still count.
    """
    delivered = count_where(shipments, ["hub"], {"delivered": outcome_conditions(day)["delivered"]})
    delivered = _over_hubs(delivered, hub_list, ["delivered"])
    joined = delivered.join(vehicle_mix(shipments, day), "hub", "left")
    return sorted_report(utilization_columns(joined), "hub").select(*UTILIZATION_COLUMNS)


def multi_outcome_shipments(shipments: DataFrame, day) -> DataFrame:
    """Per hub: rows counted in two or more scorecard outcomes on ``day``."""
    n = sum(F.when(c, 1).otherwise(0) for c in outcome_conditions(day).values())
    kept = shipments.where(F.col("hub").isNotNull()).withColumn("_n", n).where(F.col("_n") >= 2)
    return kept.groupBy("hub").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("shipment_id").alias("shipments"),
        F.sum(F.col("_n") - 1).cast("long").alias("extra_counts"),
    )


def unattempted_waiting_shipments(shipments: DataFrame, day, cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR) -> DataFrame:
    """Per hub (NULL hub included): waiting shipments never attempted, which backlog leaves out."""
    cond = (
        F.col("status").isin(list(config.BACKLOG_STATUSES))
        & (F.col("picked_at") < day_cutoff(day, cutoff_hour))
        & F.col("last_attempted_at").isNull()
    )
    return (
        shipments.where(cond)
        .groupBy("hub")
        .agg(F.count(F.lit(1)).alias("waiting_rows"), F.count_distinct("shipment_id").alias("shipments"))
    )


# Age bands of waiting shipments, in whole days since pickup: (label, lowest age, highest age).
BACKLOG_AGE_BANDS = (
    ("same day", 0, 0),
    ("1 day", 1, 1),
    ("2-3 days", 2, 3),
    ("4-7 days", 4, 7),
    ("8+ days", 8, None),
)


def hub_backlog_aging(shipments: DataFrame, day, cutoff_hour: int = config.BACKLOG_CUTOFF_HOUR) -> DataFrame:
    """(hub, age_band, band_order, backlog): the day's backlog split by days since pickup.

    Uses the backlog rule of :func:`hub_backlog`; the age is the number of
    calendar days from the pickup date to the report day.  Bands without
    shipments are absent.
    """
    age = F.datediff(as_day(day), F.to_date("picked_at"))
    band_label, band_order = None, None
    for i, (label, low, high) in enumerate(BACKLOG_AGE_BANDS, start=1):
        cond = age >= low if high is None else age.between(low, high)
        band_label = F.when(cond, label) if band_label is None else band_label.when(cond, label)
        band_order = F.when(cond, i) if band_order is None else band_order.when(cond, i)
    rows = shipments.where(backlog_condition(day, cutoff_hour) & F.col("hub").isNotNull())
    return (
        rows.groupBy("hub", band_label.alias("age_band"), band_order.alias("band_order"))
        .agg(F.count(F.lit(1)).alias("backlog"))
        .select("hub", "age_band", F.col("band_order").cast("int").alias("band_order"), "backlog")
    )


def cod_outstanding_by_hub(shipments: DataFrame) -> DataFrame:
    """Per hub: cash-on-delivery shipments not yet delivered and the cash they carry.

    Distinct shipments with a positive COD amount, grouped as 'out_for_delivery'
    (status Out-For-Delivery) or 'waiting' (a backlog status).
    """
    group = F.when(F.col("status") == config.OUT_FOR_DELIVERY, "out_for_delivery").when(
        F.col("status").isin(list(config.BACKLOG_STATUSES)), "waiting"
    )
    rows = (
        shipments.select("shipment_id", "hub", "status", "cod_amount")
        .distinct()
        .where(F.col("hub").isNotNull() & (F.col("cod_amount") > 0))
        .withColumn("status_group", group)
        .where(F.col("status_group").isNotNull())
    )
    return rows.groupBy("hub", "status_group").agg(
        F.count(F.lit(1)).alias("cod_shipments"), F.sum("cod_amount").alias("cod_amount")
    )
