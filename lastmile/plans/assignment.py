"""Primary-hub assignment of drivers.

A driver active on a day (a shipment with its latest out-for-delivery on that
day) is assigned to the hub -- or hub and vehicle model -- where the driver
has the most deliveries (non-NULL ``delivered_at`` of any date) among those
shipments, even when that count is 0.  Ties go to the smallest hub, then the
smallest model, in binary text order.  The two grains are kept apart on
purpose: they can place one driver at different hubs.

Work is two aggregations: counts per (driver, hub[, model]) with
map-side combine, then an argmax per driver over those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.dates import on_day
from lastmile.operators.aggregate import count_present
from lastmile.operators.ranking import argmax_per_group

HUB_GRAIN = ("hub",)
HUB_MODEL_GRAIN = ("hub", "vehicle_model")


def dispatched_on(shipments: DataFrame, day) -> DataFrame:
    """Shipments whose latest out-for-delivery falls on ``day``."""
    return shipments.where(on_day("latest_ofd_at", day))


def delivery_counts(rows: DataFrame, grain: Sequence[str], extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deliveries (non-NULL delivered_at) per driver and grain; NULL keys dropped."""
    keys = [*extra_keys, "driver", *grain]
    return count_present(rows, keys, {"deliveries": "delivered_at"})


def assign_primary(rows: DataFrame, grain: Sequence[str], extra_keys: Sequence[str] = ()) -> DataFrame:
    """Each driver's largest group (per ``extra_keys``), ties to the smallest grain values."""
    counts = delivery_counts(rows, grain, extra_keys)
    return argmax_per_group(counts, [*extra_keys, "driver"], "deliveries", list(grain))


def primary_assignment(shipments: DataFrame, day, grain: Sequence[str] = HUB_GRAIN) -> DataFrame:
    """Each active driver's primary group at ``grain`` (("hub",) or ("hub", "vehicle_model"))."""
    return assign_primary(dispatched_on(shipments, day), tuple(grain)).select("driver", *grain, "deliveries")


def primary_hub_assignment(shipments: DataFrame, day) -> DataFrame:
    """(driver, hub, deliveries): each active driver's primary hub on ``day``."""
    return assign_primary(dispatched_on(shipments, day), HUB_GRAIN).select("driver", "hub", "deliveries")


def primary_hub_model_assignment(shipments: DataFrame, day) -> DataFrame:
    """(driver, hub, vehicle_model, deliveries): each active driver's primary hub and model."""
    return assign_primary(dispatched_on(shipments, day), HUB_MODEL_GRAIN).select(
        "driver", "hub", "vehicle_model", "deliveries"
    )


def primary_hub_ties(shipments: DataFrame, day) -> DataFrame:
    """Drivers whose primary hub is decided by a tie between two or more hubs."""
    counts = delivery_counts(dispatched_on(shipments, day), HUB_GRAIN)
    best = counts.groupBy("driver").agg(F.max("deliveries").alias("best"))
    tied = (
        counts.join(best, "driver")
        .where(F.col("deliveries") == F.col("best"))
        .groupBy("driver")
        .agg(F.array_sort(F.collect_list("hub")).alias("tied_hubs"), F.max("deliveries").alias("deliveries"))
        .where(F.size("tied_hubs") >= 2)
    )
    return tied.select("driver", "tied_hubs", "deliveries", F.col("tied_hubs")[0].alias("chosen_hub"))


def grain_conflict_drivers(shipments: DataFrame, day) -> DataFrame:
    """Drivers placed at different hubs by the hub grain and the hub-and-model grain."""
    rows = dispatched_on(shipments, day)
    by_hub = assign_primary(rows, HUB_GRAIN).select("driver", F.col("hub").alias("hub_grain_hub"))
    by_model = assign_primary(rows, HUB_MODEL_GRAIN).select("driver", F.col("hub").alias("model_grain_hub"))
    return by_hub.join(by_model, "driver").where(F.col("hub_grain_hub") != F.col("model_grain_hub"))
