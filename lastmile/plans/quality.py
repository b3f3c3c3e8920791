"""Data-quality diagnostics of the shipment snapshot and report requests.

Each explains a way the snapshot departs from what the reports assume:
repeated rows, unlisted or misspelt hubs and customers, times that run
backwards and statuses that disagree with the times.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.dates import seconds_between
from lastmile.functions.text import normalize_name
from lastmile.operators.quantiles import exact_percentiles


def duplicate_shipment_rows(shipments: DataFrame) -> DataFrame:
    """(shipment_id, copies, identical) for shipments carried on two or more rows.

    One aggregation by id: rows are compared by a 128-bit digest of all their
    columns (NULL equal to NULL), so no wide column is shuffled.
    """
    # Hashing skips NULLs, so their places are part of what is hashed.
    row = [*[F.col(f"`{c}`") for c in shipments.columns], *[F.col(f"`{c}`").isNull() for c in shipments.columns]]
    digests = shipments.select("shipment_id", F.xxhash64(*row).alias("_a"), F.xxhash64(F.lit("second"), *row).alias("_b"))
    same = (F.min("_a") == F.max("_a")) & (F.min("_b") == F.max("_b"))
    return (
        digests.groupBy("shipment_id")
        .agg(F.count(F.lit(1)).alias("copies"), same.alias("identical"))
        .where(F.col("copies") >= 2)
    )


# Lifecycle rules: name -> (later event, earlier event); a rule fires when the
# later event is strictly before the earlier one.
LIFECYCLE_RULES = {
    "ofd_before_pickup": ("first_ofd_at", "picked_at"),
    "latest_before_first": ("latest_ofd_at", "first_ofd_at"),
    "delivered_before_pickup": ("delivered_at", "picked_at"),
    "returned_before_pickup": ("returned_at", "picked_at"),
    "attempt_before_pickup": ("last_attempted_at", "picked_at"),
}


def lifecycle_order_violations(shipments: DataFrame) -> DataFrame:
    """(shipment_id, violations) for distinct rows whose lifecycle times run backwards."""
    fired = F.array_compact(
        F.array(*[F.when(F.col(late) < F.col(early), F.lit(name)) for name, (late, early) in LIFECYCLE_RULES.items()])
    )
    times = ["picked_at", "first_ofd_at", "latest_ofd_at", "delivered_at", "returned_at", "last_attempted_at"]
    return (
        shipments.select("shipment_id", *times)
        .distinct()
        .select("shipment_id", F.array_sort(fired).alias("violations"))
        .where(F.size("violations") > 0)
    )


def status_timestamp_mismatch(shipments: DataFrame) -> DataFrame:
    """(shipment_id, issue, status) for distinct rows whose status disagrees with their times."""
    issues = F.array_compact(
        F.array(
            F.when((F.col("status") == config.DELIVERED) & F.col("delivered_at").isNull(), F.lit("delivered_without_time")),
            F.when(
                (F.col("status") == config.OUT_FOR_DELIVERY) & F.col("latest_ofd_at").isNull(), F.lit("out_without_time")
            ),
            F.when(~F.coalesce(F.col("status").isin(list(config.KNOWN_STATUSES)), F.lit(False)), F.lit("unknown_status")),
        )
    )
    return (
        shipments.select("shipment_id", "status", "delivered_at", "latest_ofd_at")
        .distinct()
        .select("shipment_id", "status", F.explode(issues).alias("issue"))
        .select("shipment_id", "issue", "status")
        .distinct()
    )


def unlisted_hub_activity(shipments: DataFrame, hubs: DataFrame) -> DataFrame:
    """Hub values (NULL included) that equal no hub name exactly, with volume and pickup range."""
    names = hubs.select(F.col("hub_name").alias("hub")).where(F.col("hub").isNotNull()).distinct()
    per_hub = shipments.groupBy("hub").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("picked_at").alias("first_picked_at"),
        F.max("picked_at").alias("last_picked_at"),
    )
    return per_hub.join(names, "hub", "left_anti")


def customer_name_variants(shipments: DataFrame, shippers: DataFrame) -> DataFrame:
    """Customer texts matching a shipper name only after normalising Unicode, case and spaces.

    A customer qualifies when it equals no shipper name exactly and its
    normalised form equals that of exactly one shipper.  Rows are first
    counted per distinct customer text, so the Python normalisation runs once
    per distinct name rather than once per row.
    """
    named = shippers.where(F.col("shipper_name").isNotNull()).select("shipper_name")
    names = named.distinct()
    per_norm = (
        named.groupBy("shipper_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_norm", normalize_name(F.col("shipper_name")))
        .groupBy("_norm")
        .agg(F.sum("_rows").alias("_shippers"), F.min("shipper_name").alias("shipper_name"))
        .where(F.col("_shippers") == 1)
        .drop("_shippers")
    )
    customers = (
        shipments.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(names.withColumnRenamed("shipper_name", "customer"), "customer", "left_anti")
        .withColumn("_norm", normalize_name(F.col("customer")))
    )
    return customers.join(per_norm, "_norm").select("customer", "shipper_name", "rows")


def delivery_turnaround_by_hub(shipments: DataFrame) -> DataFrame:
    """Per hub: exact mean, median and 90th percentile of pickup-to-delivery hours.

    Percentiles interpolate linearly at position p x (n - 1) of the sorted
    hours; they are computed by distributed ranking, so a hub holding most
    of the rows is still spread over many tasks.
    """
    rows = turnaround_hours(shipments)
    means = rows.groupBy("hub").agg(F.avg("hours").alias("mean_hours"))
    quantiles = exact_percentiles(rows, "hub", "hours", [0.5, 0.9], ["median_hours", "p90_hours"])
    return quantiles.join(means, "hub").select(
        "hub", F.col("n").alias("shipments"), "mean_hours", "median_hours", "p90_hours"
    )


def turnaround_rows(shipments: DataFrame) -> DataFrame:
    """Distinct delivered rows with a hub, pickup and delivery time in order.

    Copies of a shipment repeat every column, so de-duplicating the few
    columns used (with the id) equals de-duplicating whole rows, with a far
    narrower shuffle.
    """
    cols = ["shipment_id", "status", "hub", "picked_at", "delivered_at"]
    return shipments.select(*cols).distinct().where(
        (F.col("status") == config.DELIVERED)
        & F.col("hub").isNotNull()
        & F.col("picked_at").isNotNull()
        & F.col("delivered_at").isNotNull()
        & (F.col("delivered_at") >= F.col("picked_at"))
    ).select("hub", "picked_at", "delivered_at")


def turnaround_hours(shipments: DataFrame) -> DataFrame:
    """(hub, hours) of the turnaround population."""
    hours = seconds_between("picked_at", "delivered_at") / F.lit(3600.0)
    return turnaround_rows(shipments).select("hub", hours.alias("hours"))


def run_request_audit(requests: DataFrame, hubs: DataFrame, start: date, end: date) -> DataFrame:
    """Classify each report request: no_hub, unknown_hub, out_of_range, repeat or run."""
    names = hubs.select(F.col("hub_name").alias("_name")).where(F.col("_name").isNotNull()).distinct()
    flagged = requests.join(names, requests["hub"] == names["_name"], "left").withColumn(
        "_known", F.col("_name").isNotNull()
    )
    in_range = F.col("report_date").between(F.lit(start), F.lit(end))
    valid = F.col("hub").isNotNull() & F.col("_known") & in_range
    first = Window.partitionBy("report_date", "hub", valid.alias("_v")).orderBy("requested_at", "request_id")
    ranked = flagged.withColumn("_valid", valid).withColumn("_pos", F.row_number().over(first))
    outcome = (
        F.when(F.col("hub").isNull(), "no_hub")
        .when(~F.col("_known"), "unknown_hub")
        .when(~in_range, "out_of_range")
        .when(F.col("_pos") > 1, "repeat")
        .otherwise("run")
    )
    return ranked.select("request_id", "report_date", "hub", outcome.alias("outcome"))


def pickup_to_dispatch_lag_by_hub(shipments: DataFrame) -> DataFrame:
    """Per hub: hours from pickup to first out-for-delivery, exact mean, median and 90th percentile.

    Distinct shipments with both times and dispatch not before pickup;
    percentiles by distributed ranking as in :func:`delivery_turnaround_by_hub`.
    """
    cols = ["shipment_id", "hub", "picked_at", "first_ofd_at"]
    rows = (
        shipments.select(*cols)
        .distinct()
        .where(
            F.col("hub").isNotNull()
            & F.col("picked_at").isNotNull()
            & F.col("first_ofd_at").isNotNull()
            & (F.col("first_ofd_at") >= F.col("picked_at"))
        )
        .withColumn("hours", seconds_between("picked_at", "first_ofd_at") / F.lit(3600.0))
    )
    means = rows.groupBy("hub").agg(F.avg("hours").alias("mean_hours"))
    quantiles = exact_percentiles(rows, "hub", "hours", [0.5, 0.9], ["median_hours", "p90_hours"])
    return quantiles.join(means, "hub").select(
        "hub", F.col("n").alias("shipments"), "mean_hours", "median_hours", "p90_hours"
    )
