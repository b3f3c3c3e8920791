"""Approximate aggregates for large snapshots.

* Distinct drivers per hub and day: HyperLogLog++ (``approx_count_distinct``)
  with 1% relative standard deviation, a fixed-size sketch per group.
* Turnaround quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with accuracy 10 000, i.e. rank error of at most 0.01% of a hub's rows.
* Top customers: exact counts (a hash aggregation whose partial aggregates
  are one row per customer and task) and a top-k without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.plans.quality import turnaround_hours


def approx_drivers_per_hub_day(shipments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(hub, activity_date, drivers_estimate): distinct drivers dispatched per hub and day."""
    rows = shipments.where(F.col("hub").isNotNull() & F.col("latest_ofd_at").isNotNull())
    return rows.groupBy("hub", F.to_date("latest_ofd_at").alias("activity_date")).agg(
        F.approx_count_distinct("driver", rsd).cast("double").alias("drivers_estimate")
    )


def approx_turnaround_quantiles(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(hub, shipments, p50_hours, p90_hours) of pickup-to-delivery hours."""
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (
        turnaround_hours(shipments)
        .groupBy("hub")
        .agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q"))
        .select("hub", "shipments", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
    )


def approx_top_customers(shipments: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` customer texts with the most rows, with their counts (ties by text)."""
    counts = (
        shipments.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    )
    return counts.orderBy(F.col("rows_estimate").desc(), F.col("customer")).limit(top_n)
