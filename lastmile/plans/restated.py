"""Hub scorecards that late change records have made wrong.

The scorecard of a day is published at the midnight that ends it, from the
records that have arrived.  Later arrivals can tell of earlier changes.  Both
versions of all days come from one pass: every update holds for a range of
report days in each version, from the day it is known until a later change is.
An event counts on its own date if its update holds on that date, so no
shipment is repeated for each day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile import config
from lastmile.plans.assignment import HUB_GRAIN, assign_primary
from lastmile.plans.changes import winner_order
from lastmile.plans.history import first_backlog_date, with_dates

OUTCOMES = ("delivered", "unable", "returned", "out_on_road")


def _first_day(known_at: Column, start: date) -> Column:
    """The first report day whose closing midnight is not before ``known_at``."""
    return F.greatest(F.to_date(known_at - F.expr("INTERVAL '0.000001' SECOND")), F.lit(start))


def _facts() -> dict[str, Column]:
    """What a scorecard takes from a shipment's state: its hub (none once deleted), its driver, and the dates it counts on."""
    status = F.col("status")
    waiting = status.isin(list(config.BACKLOG_STATUSES)) & F.col("picked_at").isNotNull() & F.col("last_attempted_at").isNotNull()
    return {
        "hub": F.when(F.col("change_type") != "delete", F.col("hub")),
        "driver": F.col("driver"),
        "dispatched": F.to_date("latest_ofd_at"),
        "delivered_at": F.to_date("delivered_at"),
        "delivered": F.when(status == config.DELIVERED, F.to_date("delivered_at")),
        "unable": F.to_date("unable_at"),
        "returned": F.to_date("returned_at"),
        "out_on_road": F.when(status == config.OUT_FOR_DELIVERY, F.to_date("latest_ofd_at")),
        "waits_from": F.when(waiting, first_backlog_date()),
    }


def state_days(updates: DataFrame, start: date, end: date) -> DataFrame:
    """The facts of shipment states with ``restated``, and the report days [``since``, ``until``) on which each holds.

    Published states (``restated`` false) come from updates that had arrived by
    the end of the day.  Of the updates that become known on the same days only
    the last can hold, which leaves a bounded number per shipment to order.
    Only the facts are shuffled, as whole states with their texts and times
    take several times the room.  States without a hub are left out.
    """
    after = end + timedelta(days=1)
    happened = _first_day(F.col("updated_at"), start)
    arrived = F.least(_first_day(F.greatest("updated_at", "received_at"), start), F.lit(after))
    facts = _facts()
    last = (
        updates.select(
            "shipment_id",
            happened.alias("_happened"),
            arrived.alias("_arrived"),
            F.struct(winner_order().alias("_order"), *[fact.alias(name) for name, fact in facts.items()]).alias("_state"),
        )
        .where(F.col("_happened") <= F.lit(end))
        .groupBy("shipment_id", "_happened", "_arrived")
        .agg(F.max("_state").alias("_state"))
        .select("shipment_id", "_happened", "_arrived", "_state.*")
    )
    later = Window.partitionBy("shipment_id").orderBy(F.desc("_order")).rowsBetween(Window.unboundedPreceding, -1)
    until = {c: F.coalesce(F.min(c).over(later), F.lit(after)) for c in ("_happened", "_arrived")}
    versions = F.array(
        F.struct(F.lit(True).alias("restated"), F.col("_happened").alias("since"), F.col("_happened_until").alias("until")),
        F.struct(F.lit(False).alias("restated"), F.col("_arrived").alias("since"), F.col("_arrived_until").alias("until")),
    )
    return (
        last.withColumns({f"{c}_until": day for c, day in until.items()})
        .where("hub is not null")
        .select(*facts, F.inline(versions))
        .where("since < until")
    )


def _events(states: DataFrame) -> DataFrame:
    """(hub, report_date, measure, restated, n): outcomes on their dates, and backlog as it begins and ends."""
    holds = lambda day: F.when((day >= F.col("since")) & (day < F.col("until")), day)
    begins = F.greatest("waits_from", "since")
    waits = F.col("waits_from").isNotNull() & (begins < F.col("until"))
    fact = lambda measure, day, n: F.struct(F.lit(measure).alias("measure"), day.alias("report_date"), F.lit(n).alias("n"))
    facts = [fact(measure, holds(F.col(measure)), 1) for measure in OUTCOMES]
    facts += [fact("backlog", F.when(waits, begins), 1), fact("backlog", F.when(waits, F.col("until")), -1)]
    return states.select("hub", "restated", F.inline(F.array(*facts))).where("report_date is not null")


def restated_hub_summaries(updates: DataFrame, start: date, end: date) -> DataFrame:
    """(report_date, hub, measure, published, restated) for every scorecard figure that late records changed.

    Covers the days from ``start`` to ``end``.  Repeated updates count once;
    shipments without a hub do not count; a hub absent from one version has 0 there.
    """
    return changed_figures(state_days(updates, start, end), start, end)


def changed_figures(states: DataFrame, start: date, end: date) -> DataFrame:
    """:func:`restated_hub_summaries` over the output of :func:`state_days`, which it reads several times."""
    keys = ["hub", "report_date", "measure"]
    sides = [F.sum(F.when(F.col("restated") == side, F.col("n")).otherwise(0)).alias(name) for name, side in (("published", False), ("restated_n", True))]
    counts = _events(states).groupBy(*keys).agg(*sides)

    # Each outcome is a figure of its own and part of the day's orders.
    named = F.explode(F.array("measure", F.lit("total_orders"))).alias("measure")
    outcomes = (
        counts.where(F.col("measure").isin(*OUTCOMES))
        .select("hub", "report_date", named, "published", "restated_n")
        .groupBy(*keys)
        .agg(F.sum("published").alias("published"), F.sum("restated_n").alias("restated_n"))
    )
    changes = counts.where("measure = 'backlog'")
    so_far = Window.partitionBy("hub").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    backlog = (
        with_dates(states.select("hub", F.lit("backlog").alias("measure")).distinct(), start, end)
        .join(changes, keys, "left")
        .select(*keys, *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("published", "restated_n")])
    )
    day = F.col("dispatched")
    active = states.where((day >= F.col("since")) & (day < F.col("until"))).withColumn("report_date", day)
    vehicles = (
        assign_primary(active, HUB_GRAIN, ["restated", "report_date"])
        .select("hub", "report_date", F.lit("vehicles").alias("measure"), "restated", F.lit(1).alias("n"))
        .groupBy(*keys)
        .agg(*sides)
    )
    figures = outcomes.unionByName(backlog).unionByName(vehicles)
    return figures.where("published <> restated_n").select(
        "report_date", "hub", "measure", F.col("published").cast("long").alias("published"), F.col("restated_n").cast("long").alias("restated")
    )
