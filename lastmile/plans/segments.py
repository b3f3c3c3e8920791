"""Why the share of failed delivery attempts changed between two periods, by hub, customer and vehicle model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.dates import day_start, next_day_start

SEGMENT_COLUMNS = ("hub", "customer", "vehicle_model")
Period = tuple[date, date]


def failed_attempt_change(shipments: DataFrame, before: Period, after: Period, columns: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Attempts of both periods and the part in the change, for every combination of values of ``columns``.

    ``fixed_by`` names the columns that a segment fixes, joined by '+'; in those
    NULL is a value like others.  ``effect`` is the segment's failures over all
    attempts of the later period, less the same of the earlier, so the effects
    of one ``fixed_by`` add up to the whole change.  A shipment that failed and
    was delivered in one period made two attempts there.

    Shipments are first counted per full combination, and only these counts
    enter the cube of all segments.
    """
    measures = {}
    for name, (first, last) in (("before", before), ("after", after)):
        within = lambda ts: F.coalesce((F.col(ts) >= day_start(first)) & (F.col(ts) < next_day_start(last)), F.lit(False))
        failed = within("unable_at").cast("int")
        measures[f"failed_{name}"] = failed
        measures[f"attempts_{name}"] = failed + ((F.col("status") == config.DELIVERED) & within("delivered_at")).cast("int")
    names = list(measures)
    counts = shipments.groupBy(*columns).agg(*[F.sum(n).alias(name) for name, n in measures.items()]).where("attempts_before + attempts_after > 0")

    share = lambda name: F.coalesce(F.try_divide(F.col(f"failed_{name}"), F.col(f"all.{name}")), F.lit(0.0))
    everything = counts.select(F.struct(F.sum("attempts_before").alias("before"), F.sum("attempts_after").alias("after"))).scalar()
    fixed = [F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]
    cube = counts.cube(*columns).agg(F.concat_ws("+", *fixed).alias("fixed_by"), *[F.sum(n).alias(n) for n in names])
    return cube.withColumn("all", everything).select("fixed_by", *columns, *names, (share("after") - share("before")).alias("effect"))
