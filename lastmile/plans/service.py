"""Service levels: shipments against the delivery hours agreed with their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.dates import seconds_between
from lastmile.operators.quantiles import exact_percentiles


def allowed_hours(shippers: DataFrame, sla_targets: DataFrame) -> DataFrame:
    """(customer, allowed_hours): the strictest target of the customer's segment."""
    named = shippers.select(F.col("shipper_name").alias("customer"), "segment")
    return named.join(sla_targets, "segment").groupBy("customer").agg(F.min("allowed_hours").alias("allowed_hours"))


def hub_sla_breaches(shipments: DataFrame, shippers: DataFrame, sla_targets: DataFrame, until) -> DataFrame:
    """(hub, due_date, due, breached, undelivered) for shipments that fell due by ``until``.

    A shipment is due its customer's allowed hours after pickup, and breached
    when it was delivered later or not at all.  Cancelled shipments and those of
    customers without a target do not count; repeated rows count once.
    """
    rows = (
        shipments.where(F.col("hub").isNotNull() & F.col("picked_at").isNotNull() & (F.col("status") != config.CANCELLED))
        .select("shipment_id", "hub", "customer", "picked_at", "delivered_at")
        .join(allowed_hours(shippers, sla_targets), "customer")
        .withColumn("due_at", F.col("picked_at") + F.make_dt_interval(hours=F.col("allowed_hours")))
        .where(F.col("due_at") <= F.lit(until).cast("timestamp_ntz"))
        .select("shipment_id", "hub", "due_at", "delivered_at")
        .distinct()
    )
    return rows.groupBy("hub", F.to_date("due_at").alias("due_date")).agg(
        F.count(F.lit(1)).alias("due"),
        F.count_if(F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("due_at"))).alias("breached"),
        F.count_if(F.col("delivered_at").isNull()).alias("undelivered"),
    )


def shipper_service_report(conformed: DataFrame, shippers: DataFrame, sla_targets: DataFrame) -> DataFrame:
    """One row per shipper: volume, outcomes, punctuality, median delivery hours and cash collected.

    ``conformed`` has one row per shipment with the shipper's id.  A shipment can
    have several outcomes.  Shippers without shipments have zeros; ``in_time`` is
    NULL for those whose segment has no agreed hours.
    """
    rows = conformed.where("shipper_id is not null").select("shipper_id", "status", "picked_at", "delivered_at", "unable_at", "returned_at", "cod_amount")
    targets = sla_targets.groupBy("segment").agg(F.min("allowed_hours").alias("allowed_hours"))
    terms = shippers.select("shipper_id", "shipper_name", "segment").join(targets, "segment", "left").drop("segment")
    delivered = (F.col("status") == config.DELIVERED) & F.col("delivered_at").isNotNull()
    due_at = F.col("picked_at") + F.make_dt_interval(hours=F.col("allowed_hours"))
    counts = (
        rows.join(terms.select("shipper_id", "allowed_hours"), "shipper_id")
        .groupBy("shipper_id")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(delivered).alias("delivered"),
            F.count("unable_at").alias("failed"),
            F.count("returned_at").alias("returned"),
            F.count_if(delivered & (F.col("delivered_at") <= due_at)).alias("in_time"),
            F.sum(F.when(delivered, F.col("cod_amount"))).alias("cash_collected"),
        )
    )
    hours = rows.where(delivered & (F.col("delivered_at") >= F.col("picked_at"))).select(
        "shipper_id", (seconds_between("picked_at", "delivered_at") / 3600).alias("hours")
    )
    medians = exact_percentiles(hours, "shipper_id", "hours", [0.5], ["median_hours"]).select("shipper_id", "median_hours")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (
        terms.join(counts, "shipper_id", "left")
        .join(medians, "shipper_id", "left")
        .select(
            "shipper_id",
            "shipper_name",
            *map(zero, ("shipments", "delivered", "failed", "returned")),
            F.when(F.col("allowed_hours").isNotNull(), F.coalesce("in_time", F.lit(0))).alias("in_time"),
            "median_hours",
            F.coalesce("cash_collected", F.lit(0.0)).alias("cash_collected"),
        )
    )
