"""The next delivery rounds: which driver takes which of the shipments waiting at a hub.

Each hub's shipments are lined up by postcode and the line is cut into one
stretch for each driver.  Loads then differ by one at most, and a postcode is
shared only where a cut falls inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.dates import on_day
from lastmile.plans.assignment import primary_hub_assignment


def postcode_of(address) -> Column:
    """The digits that directly follow the first 'PIN ' with any, else NULL."""
    return F.nullif(F.regexp_extract(address, "PIN ([0-9]+)", 1), F.lit(""))


def rows_to_plan(shipments: DataFrame, day) -> DataFrame:
    """The shipments that a plan depends on: those waiting at a hub, and those that show the crews of ``day``."""
    rows = shipments.where(F.col("hub").isNotNull() & (F.col("status").isin(list(config.BACKLOG_STATUSES)) | on_day("latest_ofd_at", day)))
    return rows.select("shipment_id", "hub", "status", "driver", "latest_ofd_at", "delivered_at", "drop_address")


def dispatch_plan(shipments: DataFrame, day, parts: int = 1024) -> DataFrame:
    """(shipment_id, hub, postcode, driver) for every shipment waiting at a hub.

    ``shipments`` has one row per shipment.  A hub's crew are the drivers whose
    primary hub it was on ``day``; without a crew the driver is NULL.

    No hub or postcode is put in order by one task: the shipments of each
    postcode are dealt into ``parts`` by their id, and a shipment's place is its
    place in the part after all earlier parts, of which only the sizes are summed.
    """
    waiting = shipments.where(F.col("hub").isNotNull() & F.col("status").isin(list(config.BACKLOG_STATUSES))).select(
        "shipment_id", "hub", postcode_of("drop_address").alias("postcode"), F.pmod(F.xxhash64("shipment_id"), F.lit(parts)).alias("part")
    )
    keys = ["hub", "postcode", "part"]
    crew = primary_hub_assignment(shipments, day).select("hub", "driver")
    seats = crew.withColumn("seat", F.row_number().over(Window.partitionBy("hub").orderBy("driver")) - 1)
    line = Window.partitionBy("hub").orderBy("postcode", "part")
    sizes = (
        waiting.groupBy(*keys)
        .agg(F.count("*").alias("size"))
        .withColumns({
            "before": F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
            "waiting": F.sum("size").over(Window.partitionBy("hub")),
        })
        .join(crew.groupBy("hub").agg(F.count("*").alias("drivers")), "hub", "left")
    )
    placed = waiting.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("shipment_id")) - 1).alias("w")
    same_part = (F.col("w.hub") == F.col("s.hub")) & F.col("w.postcode").eqNullSafe(F.col("s.postcode")) & (F.col("w.part") == F.col("s.part"))
    seat = F.expr("(before + place) * drivers div waiting").cast("int")
    return (
        placed.join(sizes.alias("s"), same_part)
        .select("shipment_id", "w.hub", "w.postcode", seat.alias("seat"))
        .join(seats, ["hub", "seat"], "left")
        .select("shipment_id", "hub", "postcode", "driver")
    )
