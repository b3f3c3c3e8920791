"""When will a shipment that has just left its hub arrive?

Deliveries of the past give the usual hours from first dispatch to delivery, per
hub and hour of the day.  The measure is the median, which a few lost days do not
move and which keeps the mean absolute error low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.dates import seconds_between


def _usual_hours(learnt: DataFrame, *keys: str) -> DataFrame:
    """(keys, hours, n) of the past deliveries; the median comes from a sketch that tasks merge."""
    name = "_".join(keys)
    return learnt.groupBy(*keys).agg(F.percentile_approx("hours", 0.5, 10_000).alias(f"{name}_hours"), F.count("*").alias(f"{name}_n"))


def _leaning(name: str, expected: Column, strength: float) -> Column:
    """The group's median, pulled towards ``expected`` as if by that many more deliveries; that alone without a group."""
    n = F.coalesce(f"{name}_n", F.lit(0))
    return (n * F.coalesce(f"{name}_hours", F.lit(0.0)) + strength * expected) / (n + strength)


def delivery_eta(shipments: DataFrame, known_until, strength: float = 20.0) -> DataFrame:
    """(shipment_id, first_ofd_at, predicted_at) for every shipment first dispatched from ``known_until`` on.

    Only deliveries before that instant teach the model, and only the hub and the
    time of dispatch enter a prediction.  A hub at one hour leans on what the hub
    and the hour have taken each for themselves, so places and times with few
    deliveries get sensible answers too.  Without any past delivery ``predicted_at``
    is NULL.
    """
    until = F.lit(known_until).cast("timestamp_ntz")
    known = shipments.select("shipment_id", "status", "hub", "first_ofd_at", "delivered_at").where("first_ofd_at is not null")
    # Copies of a row agree in everything, also in these few columns.
    rows = known.distinct().withColumn("hour", F.hour("first_ofd_at"))
    finished = (F.col("status") == config.DELIVERED) & (F.col("delivered_at") >= F.col("first_ofd_at")) & (F.col("delivered_at") < until)
    learnt = rows.where(finished).select("hub", "hour", (seconds_between("first_ofd_at", "delivered_at") / 3600).alias("hours"))
    overall = learnt.agg(F.percentile_approx("hours", 0.5, 10_000).alias("overall"))

    asked = rows.where(F.col("first_ofd_at") >= until).select("shipment_id", "hub", "hour", "first_ofd_at")
    for keys in (["hub"], ["hour"], ["hub", "hour"]):
        asked = asked.join(_usual_hours(learnt, *keys), keys, "left")
    usual = overall.scalar()
    by_hub, by_hour = _leaning("hub", usual, strength), _leaning("hour", usual, strength)
    seconds = F.round(3600 * _leaning("hub_hour", by_hub + by_hour - usual, strength))
    wait = F.make_dt_interval(secs=F.when(seconds < 0, 0).otherwise(seconds).cast("decimal(18,6)"))
    return asked.select("shipment_id", "first_ofd_at", (F.col("first_ofd_at") + wait).alias("predicted_at"))
