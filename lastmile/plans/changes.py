"""The shipment change stream: current state, state as of an instant, and merges.

Each update row is the full state of a shipment right after one change.  The
winning update of a shipment is the one with the greatest ``updated_at``,
then ``received_at``, then ``update_id``, so arrival order and late records
do not matter.  Winners are found with a ``max_by`` per shipment, partially
aggregated before the shuffle; as the rows hold text, Spark sorts them by
shipment for it, on both sides of the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.dates import seconds_between

STATE_COLUMNS = [
    "status",
    "hub",
    "driver",
    "vehicle_model",
    "customer",
    "picked_at",
    "first_ofd_at",
    "latest_ofd_at",
    "delivered_at",
    "unable_at",
    "returned_at",
    "last_attempted_at",
]
SNAPSHOT_COLUMNS = ["shipment_id", *STATE_COLUMNS, "updated_at"]
TARGET_ONLY_COLUMNS = ["awb", "weight_grams", "cod_amount", "drop_address"]
MERGED_COLUMNS = ["shipment_id", "awb", *STATE_COLUMNS, *TARGET_ONLY_COLUMNS[1:]]


def winner_order() -> Column:
    """Ordering key of updates: later event time wins, then later arrival, then larger id."""
    return F.struct("updated_at", "received_at", "update_id")


def _instant(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def winning_updates(updates: DataFrame, as_of=None) -> DataFrame:
    """Per shipment, its winning update (optionally among those with updated_at <= ``as_of``).

    Columns: shipment_id, change_type, the state columns, updated_at.
    Repeated deliveries of one update count once (they cannot change a max).
    """
    rows = updates if as_of is None else updates.where(F.col("updated_at") <= _instant(as_of))
    payload = F.struct("change_type", *STATE_COLUMNS, "updated_at")
    return rows.groupBy("shipment_id").agg(F.max_by(payload, winner_order()).alias("_w")).select(
        "shipment_id", "_w.*"
    )


def snapshot_as_of(updates: DataFrame, as_of) -> DataFrame:
    """Every shipment's state at ``as_of`` by event time; deleted shipments are absent."""
    return winning_updates(updates, as_of).where(F.col("change_type") != "delete").select(*SNAPSHOT_COLUMNS)


def merge_shipment_updates(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the change stream into the snapshot: one current row per shipment.

    A shipment whose winning update is a delete disappears; otherwise its
    state comes from the winner and awb, weight, COD and address from the
    snapshot row (NULL for a new shipment).  Shipments without updates keep
    their snapshot row.  The result is a pure function of both inputs, so
    re-running with the same updates gives the same table.
    """
    target = shipments.dropDuplicates(["shipment_id"]).select(
        "shipment_id", *STATE_COLUMNS, *TARGET_ONLY_COLUMNS
    )
    winners = winning_updates(updates).select(
        "shipment_id", "change_type", *[F.col(c).alias(f"_u_{c}") for c in STATE_COLUMNS]
    )
    merged = target.join(winners, "shipment_id", "full").where(
        F.col("change_type").isNull() | (F.col("change_type") != "delete")
    )
    has_update = F.col("change_type").isNotNull()
    return merged.select(
        "shipment_id",
        "awb",
        *[F.when(has_update, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in STATE_COLUMNS],
        "weight_grams",
        "cod_amount",
        "drop_address",
    )


def update_lag_by_hub(updates: DataFrame) -> DataFrame:
    """Per hub: distinct updates, those arriving over an hour late, and the largest lag (seconds)."""
    lag = seconds_between("updated_at", "received_at")
    return (
        updates.dropDuplicates(["update_id"])
        .where(F.col("hub").isNotNull())
        .withColumn("_lag", lag)
        .groupBy("hub")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count_if(F.col("_lag") > 3600).alias("late_updates"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )
