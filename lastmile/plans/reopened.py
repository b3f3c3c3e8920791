"""Shipments that moved on after they were closed, which mostly means a wrong scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile import config
from lastmile.streaming.history import state_periods


def reopened_shipments(updates: DataFrame) -> DataFrame:
    """One row for each time that a delivered or returned shipment took another status.

    ``hub`` and ``driver`` are those that closed it at ``closed_at``.  Updates
    that repeat the status, and deletes, reopen nothing; nor does a shipment
    entered again after a delete.
    """
    history = Window.partitionBy("shipment_id").orderBy("updated_at")
    used = updates.select("shipment_id", "change_type", "status", "hub", "driver", "updated_at", "received_at", "update_id")
    states = state_periods(used).withColumn("state", F.when(F.col("change_type") != "delete", F.col("status")))
    turns = states.withColumn("_last", F.lag("state").over(history)).where(~F.col("state").eqNullSafe(F.col("_last")))
    closed = turns.withColumn("_closed", F.lag(F.struct("state", "hub", "driver", "updated_at")).over(history))
    return closed.where(F.col("_closed.state").isin(*config.CLOSED_STATUSES) & F.col("state").isNotNull()).select(
        "shipment_id",
        "_closed.hub",
        "_closed.driver",
        F.col("_closed.state").alias("closed_status"),
        F.col("_closed.updated_at").alias("closed_at"),
        F.col("state").alias("reopened_status"),
        F.col("updated_at").alias("reopened_at"),
    )
