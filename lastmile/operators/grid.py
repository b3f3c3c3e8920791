"""Time-of-day slots from the ``time_slots`` table and dense key x slot grids.

Slots are ``(bucket_order, time_bucket, start_hour, end_hour)`` rows; a time
is in a slot when ``start_hour <= hour < end_hour``.  Facts are matched to
slots by an equi-join on the hour against the slot table expanded to one row
per hour (at most 24 rows per slot, a fixed dimension that Spark broadcasts),
and grids are generated per key by exploding the slot list, which Spark
evaluates once as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot_hours(time_slots: DataFrame) -> DataFrame:
    """One row per (hour of day, slot) with ``hour, bucket_order, time_bucket``."""
    valid = time_slots.where(
        (F.col("start_hour") < F.col("end_hour")) & (F.col("start_hour") >= 0) & (F.col("end_hour") <= 24)
    )
    return valid.select(
        F.explode(F.sequence(F.col("start_hour"), F.col("end_hour") - 1)).alias("hour"),
        "bucket_order",
        "time_bucket",
    )


def assign_slot(df: DataFrame, ts: str, time_slots: DataFrame) -> DataFrame:
    """Attach ``bucket_order`` and ``time_bucket`` of ``ts``; rows whose hour is in no slot drop out."""
    hours = slot_hours(time_slots)
    with_hour = df.withColumn("_hour", F.hour(F.col(ts)))
    return with_hour.join(hours, with_hour["_hour"] == hours["hour"], "inner").drop("_hour", "hour")


def slot_struct_array(time_slots: DataFrame) -> Column:
    """All slots as one array of ``struct(bucket_order, time_bucket)``, in clock order."""
    return time_slots.select(
        F.array_sort(F.collect_list(F.struct("bucket_order", "time_bucket")))
    ).scalar()


def cross_grid(keys: DataFrame, time_slots: DataFrame) -> DataFrame:
    """Every key row paired with every slot (``keys`` columns + bucket_order, time_bucket)."""
    cols = keys.columns
    return keys.select(*cols, F.explode(slot_struct_array(time_slots)).alias("_slot")).select(
        *cols, F.col("_slot.bucket_order").alias("bucket_order"), F.col("_slot.time_bucket").alias("time_bucket")
    )


def densify(counts: DataFrame, grid: DataFrame, on: Sequence[str], measure: str) -> DataFrame:
    """Grid left-joined to counts: gaps become 0, keys outside the grid vanish."""
    joined = grid.join(counts.select(*on, measure), list(on), "left")
    return joined.withColumn(measure, F.coalesce(F.col(measure), F.lit(0)).cast("long"))
