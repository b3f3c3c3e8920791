"""Driver reports: still-out counts, the driver summary and driver activity.

The driver summary keeps the dashboard's rules: rows are the hub's shipments
delivered on the day (any status); ``unable`` and ``returned`` count such
rows with those times present, of any date; ``out_on_road`` is joined on the
driver alone, so a driver seen with two models shows the full count on both
rows and the total counts it twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.dates import as_day, as_day_value, day_start, next_day_start, on_day, seconds_between
from lastmile.functions.labels import percent_truncated
from lastmile.operators.ranking import sorted_report, top_n_per_group
from lastmile.operators.totals import append_grand_total, append_group_totals

DRIVER_COUNTS = ["total_orders", "delivered", "unable", "returned", "out_on_road"]
DRIVER_SUMMARY_COLUMNS = ["driver", "vehicle_model", *DRIVER_COUNTS, "delivered_pct"]


def _hub_matches(hub) -> Column:
    return F.col("hub") == (hub if isinstance(hub, Column) else F.lit(hub))


def out_on_road_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Still-out rows (status Out-For-Delivery) per keys + driver; NULL keys dropped."""
    cond = F.col("status") == config.OUT_FOR_DELIVERY
    for k in [*keys, "driver"]:
        cond = cond & F.col(k).isNotNull()
    return rows.where(cond).groupBy(*keys, "driver").agg(F.count(F.lit(1)).alias("out_on_road"))


def out_on_road_by_driver(shipments: DataFrame, day, hub) -> DataFrame:
    """(driver, out_on_road): shipments of ``hub`` still out, last dispatched on ``day``."""
    rows = shipments.where(_hub_matches(hub) & on_day("latest_ofd_at", day))
    return out_on_road_counts(rows, [])


def driver_rows(delivered_rows: DataFrame, out_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per keys + driver + model: outcome counts joined to the driver's still-out count."""
    cond = F.col("driver").isNotNull() & F.col("vehicle_model").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    grouped = (
        delivered_rows.where(cond)
        .groupBy(*keys, "driver", "vehicle_model")
        .agg(
            F.count_if(F.col("status") == config.DELIVERED).alias("delivered"),
            F.count("unable_at").alias("unable"),
            F.count("returned_at").alias("returned"),
        )
    )
    joined = grouped.join(out_counts, [*keys, "driver"], "left").withColumn(
        "out_on_road", F.coalesce(F.col("out_on_road"), F.lit(0)).cast("long")
    )
    return joined.withColumn(
        "total_orders", F.col("delivered") + F.col("unable") + F.col("returned") + F.col("out_on_road")
    )


def _labelled(df: DataFrame, keys: Sequence[str], ordered: bool = True) -> DataFrame:
    out = df.withColumn("delivered_pct", percent_truncated(F.col("delivered"), F.col("total_orders")))
    if ordered:
        is_total = (F.col("driver") == config.GRAND_TOTAL) & (F.col("vehicle_model") == "")
        out = sorted_report(out, *keys, is_total.asc(), "driver", "vehicle_model")
    return out.select(*keys, *DRIVER_SUMMARY_COLUMNS)


def driver_summary(shipments: DataFrame, day, hub) -> DataFrame:
    """Per driver and model at ``hub`` on ``day``, plus a 'Grand Total' row (model '')."""
    at_hub = shipments.where(_hub_matches(hub))
    delivered_rows = at_hub.where(on_day("delivered_at", day))
    out_counts = out_on_road_counts(at_hub.where(on_day("latest_ofd_at", day)), [])
    rows = driver_rows(delivered_rows, out_counts, [])
    with_total = append_grand_total(rows, {"driver": config.GRAND_TOTAL, "vehicle_model": ""}, DRIVER_COUNTS)
    return _labelled(with_total, [])


def driver_summary_for_requests(
    shipments: DataFrame, requests: DataFrame, date_bounds=None, ordered: bool = True
) -> DataFrame:
    """Driver summaries for many (report_date, hub) pairs in one job.

    ``requests`` holds distinct (report_date, hub) pairs.  Each pair gets its
    driver rows and its own 'Grand Total' (zeros when nothing was delivered),
    computed together: shipments are keyed by the date of the relevant event
    and semi-joined to the requested pairs, so the table is scanned once for
    any number of requests.  ``date_bounds`` (first, last report date), when
    the caller knows them, are pushed into the scan as a literal range;
    otherwise the earliest requested day is pushed as a scalar subquery.
    ``ordered=False`` leaves the rows unsorted and partitioned, for outputs
    that grow with the number of requests.
    """
    pairs = requests.select(F.col("report_date").cast("date").alias("report_date"), "hub").distinct()
    if date_bounds is not None:
        first, last = date_bounds
        lower, upper = day_start(first), next_day_start(last)
    else:
        # One scalar subquery, which the scan can push down.  (A second bound
        # would be merged with it into one struct-valued subquery, which is no
        # longer pushable.)
        lower = pairs.select(F.min("report_date").cast("timestamp_ntz")).scalar()
        upper = None

    def requested(ts: str) -> DataFrame:
        cond = F.col(ts) >= lower if upper is None else (F.col(ts) >= lower) & (F.col(ts) < upper)
        keyed = shipments.where(cond).withColumn("report_date", F.to_date(ts))
        return keyed.join(pairs, ["report_date", "hub"], "left_semi")

    delivered_rows = requested("delivered_at")
    dispatched = requested("latest_ofd_at")
    keys = ["report_date", "hub"]
    rows = driver_rows(delivered_rows, out_on_road_counts(dispatched, keys), keys)
    with_totals = append_group_totals(
        rows, pairs, keys, {"driver": config.GRAND_TOTAL, "vehicle_model": ""}, DRIVER_COUNTS
    )
    return _labelled(with_totals, keys, ordered)


def driver_summary_all_hubs(shipments: DataFrame, day) -> DataFrame:
    """The driver summary of every non-NULL hub of the table for ``day``, each with its total.

    Rows are grouped by hub, driver and model at once, so a busy hub is
    combined before the shuffle; the list of hubs only adds the total rows.
    """
    at_hubs = shipments.where(F.col("hub").isNotNull())
    out_counts = out_on_road_counts(at_hubs.where(on_day("latest_ofd_at", day)), ["hub"])
    rows = driver_rows(at_hubs.where(on_day("delivered_at", day)), out_counts, ["hub"])
    labels = {"driver": config.GRAND_TOTAL, "vehicle_model": ""}
    with_totals = append_group_totals(rows, at_hubs.select("hub").distinct(), ["hub"], labels, DRIVER_COUNTS)
    return _labelled(with_totals, ["hub"], ordered=False)


def driver_leaderboard(shipments: DataFrame, day, top_n: int = 10) -> DataFrame:
    """Per hub: the ``top_n`` drivers with the most deliveries on ``day``, ranked 1..n."""
    delivered = (
        shipments.where(
            (F.col("status") == config.DELIVERED)
            & on_day("delivered_at", day)
            & F.col("hub").isNotNull()
            & F.col("driver").isNotNull()
        )
        .groupBy("hub", "driver")
        .agg(F.count(F.lit(1)).alias("delivered"))
    )
    ranked = top_n_per_group(delivered, ["hub"], [F.col("delivered").desc(), F.col("driver").asc()], top_n)
    return ranked.select("hub", F.col("rank").cast("int").alias("rank"), "driver", "delivered")


def driver_daily_activity(shipments: DataFrame) -> DataFrame:
    """Per driver and date: dispatched, delivered and failed rows and the hubs worked.

    Each row contributes up to three (date, kind) events, produced by one
    explode and counted in a single aggregation keyed by (driver, date).
    """
    events = F.array(
        F.struct(F.to_date("latest_ofd_at").alias("d"), F.lit("dispatched").alias("k")),
        F.struct(
            F.when(F.col("status") == config.DELIVERED, F.to_date("delivered_at")).alias("d"),
            F.lit("delivered").alias("k"),
        ),
        F.struct(F.to_date("unable_at").alias("d"), F.lit("unable").alias("k")),
    )
    exploded = (
        shipments.where(F.col("driver").isNotNull())
        .select("driver", "hub", F.inline(events))
        .where(F.col("d").isNotNull())
    )
    return exploded.groupBy("driver", F.col("d").alias("activity_date")).agg(
        F.count_if(F.col("k") == "dispatched").alias("dispatched"),
        F.count_if(F.col("k") == "delivered").alias("delivered"),
        F.count_if(F.col("k") == "unable").alias("unable"),
        F.array_sort(F.collect_set("hub")).alias("hubs"),
    )


def multi_model_drivers(shipments: DataFrame, day) -> DataFrame:
    """Drivers seen with two or more vehicle models on ``day`` (delivered or dispatched)."""
    rows = shipments.where(
        (on_day("delivered_at", day) | on_day("latest_ofd_at", day))
        & F.col("driver").isNotNull()
        & F.col("vehicle_model").isNotNull()
    )
    per_model = rows.groupBy("driver", "vehicle_model").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_model.groupBy("driver")
        .agg(F.array_sort(F.collect_list("vehicle_model")).alias("models"), F.sum("n").cast("long").alias("rows"))
        .where(F.size("models") >= 2)
    )


def driver_first_attempt_rate(shipments: DataFrame) -> DataFrame:
    """Per driver and date of first dispatch: first attempts made, delivered, and the rate label.

    A first attempt is made when the shipment was delivered or failed; it
    succeeded when the shipment was delivered with no failed attempt (a
    failure cannot follow a delivery, so any failure means the first attempt
    failed).
    """
    attempted = F.col("delivered_at").isNotNull() | F.col("unable_at").isNotNull()
    succeeded = F.col("delivered_at").isNotNull() & F.col("unable_at").isNull()
    rows = shipments.where(F.col("driver").isNotNull() & F.col("first_ofd_at").isNotNull() & attempted)
    rows = rows.select("shipment_id", "driver", "first_ofd_at", "delivered_at", "unable_at").distinct()
    return (
        rows.groupBy("driver", F.to_date("first_ofd_at").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("first_attempts"), F.count_if(succeeded).alias("delivered_first"))
        .withColumn("first_attempt_pct", percent_truncated(F.col("delivered_first"), F.col("first_attempts")))
    )


def driver_shift_span(shipments: DataFrame) -> DataFrame:
    """Per driver and day: first dispatch, last delivery attempt, hours between, and attempts.

    Dispatches are first and latest out-for-delivery times, attempts are
    delivery and failure times, each counted on its own calendar day.  Days
    with dispatches but no attempt (or the reverse) keep the missing end NULL.
    """
    events = F.array(
        F.struct(F.col("first_ofd_at").alias("t"), F.lit(True).alias("dispatch")),
        F.struct(F.col("latest_ofd_at").alias("t"), F.lit(True).alias("dispatch")),
        F.struct(F.col("delivered_at").alias("t"), F.lit(False).alias("dispatch")),
        F.struct(F.col("unable_at").alias("t"), F.lit(False).alias("dispatch")),
    )
    rows = (
        shipments.where(F.col("driver").isNotNull())
        .select("shipment_id", "driver", "first_ofd_at", "latest_ofd_at", "delivered_at", "unable_at")
        .distinct()
        .select("driver", F.inline(events))
        .where(F.col("t").isNotNull())
    )
    spans = rows.groupBy("driver", F.to_date("t").alias("activity_date")).agg(
        F.min(F.when(F.col("dispatch"), F.col("t"))).alias("first_dispatch_at"),
        F.max(F.when(~F.col("dispatch"), F.col("t"))).alias("last_attempt_at"),
        F.count_if(~F.col("dispatch")).alias("attempts"),
    )
    hours = seconds_between("first_dispatch_at", "last_attempt_at") / F.lit(3600.0)
    return spans.withColumn("shift_hours", F.when(hours >= 0, hours))
