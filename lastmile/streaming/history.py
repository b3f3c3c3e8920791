"""Records that follow shipments and drivers through time, kept current as exports and changes arrive.

* State history: every state of a shipment and how long it held.
* Driver sessions: when each driver was at work without a long break.
* Export changes: what really changed between one export of a shipment and the next.

Late and repeated records are harmless: see :mod:`lastmile.streaming.versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastmile.plans.changes import STATE_COLUMNS
from lastmile.sources.feed import ID_KEYS, TEXT_KEYS, TIME_KEYS, TYPED_COLUMNS, decode_parsed, parse_bodies, typed_rows
from lastmile.sources.tables import read_table
from lastmile.streaming.io import stream_table
from lastmile.streaming.versions import VersionedTable

HISTORY_COLUMNS = ["shipment_id", *STATE_COLUMNS, "valid_from", "valid_to"]
UPDATE_COLUMNS = ["shipment_id", "change_type", *STATE_COLUMNS, "updated_at", "received_at", "update_id"]


def state_periods(updates: DataFrame) -> DataFrame:
    """``updates`` that count, with the period from each one to the shipment's next.

    Of several with one ``updated_at`` the last to arrive counts.  The periods of
    deleted shipments are rows too, with change_type ``delete``.
    """
    at_once = Window.partitionBy("shipment_id", "updated_at").orderBy(F.desc("received_at"), F.desc("update_id"))
    counting = updates.withColumn("_place", F.row_number().over(at_once)).where("_place = 1").drop("_place")
    following = F.lead("updated_at").over(Window.partitionBy("shipment_id").orderBy("updated_at"))
    return counting.select("*", F.col("updated_at").alias("valid_from"), following.alias("valid_to"))


def history_table(state_dir: str, complete_every: int = 20) -> VersionedTable:
    return VersionedTable(state_dir, "shipment_id", UPDATE_COLUMNS, state_periods, complete_every)


def shipment_state_history(spark: SparkSession, tables_dir: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Take in all change records not seen yet; returns every state with the period in which it held.

    The rows with ``valid_from`` <= T and ``valid_to`` NULL or later than T are
    the shipments as they stood at T.  Times without a row are those after a
    delete.
    """
    table = history_table(state_dir)
    table.catch_up(stream_table(spark, tables_dir, "shipment_updates", files_per_trigger))
    return table.current(read_table(spark, tables_dir, "shipment_updates")).where("change_type <> 'delete'").select(*HISTORY_COLUMNS)


#: A driver who does nothing for so long has ended the session.
BREAK = "INTERVAL 4 HOURS"


def driver_activity(updates: DataFrame) -> DataFrame:
    """(driver, at, kind, shipment_id) for every dispatch, delivery and failed attempt that an update names."""
    times = {"dispatched": "latest_ofd_at", "delivered": "delivered_at", "unable": "unable_at"}
    facts = F.array(*[F.struct(F.col(c).alias("at"), F.lit(kind).alias("kind")) for kind, c in times.items()])
    named = updates.where("driver is not null").select("driver", F.inline(facts), "shipment_id")
    return named.where("at is not null")


def with_session(activity: DataFrame) -> DataFrame:
    """Distinct activity with ``session_start``, the first time since the driver's last long break."""
    driver = Window.partitionBy("driver").orderBy("at")
    before = F.lag("at").over(driver)
    begins = before.isNull() | (F.col("at") >= before + F.expr(BREAK))
    marked = activity.distinct().withColumn("_start", F.when(begins, F.col("at")))
    start = F.last("_start", ignorenulls=True).over(driver.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.select("*", start.alias("session_start")).drop("_start")


def stream_driver_sessions(spark: SparkSession, tables_dir: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per driver and stretch of work: its first and last time and the distinct shipments in it.

    A late record can join two sessions, or bring a new one into the past.
    """
    table = VersionedTable(state_dir, "driver", ["driver", "at", "kind", "shipment_id"], with_session)
    table.catch_up(driver_activity(stream_table(spark, tables_dir, "shipment_updates", files_per_trigger)))
    rows = table.current(driver_activity(read_table(spark, tables_dir, "shipment_updates")))
    distinct = lambda kind: F.count_distinct(F.when(F.col("kind") == kind, F.col("shipment_id"))).alias(kind)
    measures = [F.max("at").alias("session_end"), F.count_distinct("shipment_id").alias("shipments"), distinct("delivered"), distinct("unable")]
    return rows.groupBy("driver", "session_start").agg(*measures)


COMPARED = sorted([ID_KEYS["AWB No"], *TEXT_KEYS.values(), *TIME_KEYS.values()])


def record_changes(records: DataFrame) -> DataFrame:
    """Distinct export records with ``change``: ``new``, ``changed``, or NULL if all is as in the shipment's record before.

    Copies of a record follow one another in their shipment's order, so they
    are dropped there and need no shuffle of their own.
    """
    order = Window.partitionBy("shipment_id").orderBy("exported_at", "export_id", "record_no", "feed_row_id")
    before = F.lag(F.struct("feed_row_id", *COMPARED)).over(order)
    first_copy = F.col("_before").isNull() | (F.col("_before.feed_row_id") != F.col("feed_row_id"))
    rows = records.withColumn("_before", before).where(first_copy)
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in COMPARED]))
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(differing)
    change = F.when(F.col("_before").isNull(), "new").when(F.size("changed") > 0, "changed")
    return rows.withColumn("changed", changed).withColumn("change", change).drop("_before")


def export_changes(spark: SparkSession, tables_dir: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Take in all exports not seen yet; returns a row for every record that says something new of its shipment.

    An export holds only shipments touched that day, so one that is absent has
    not changed.  Records that cannot be read or name no shipment are left out.
    """
    decoded = lambda feed: typed_rows(decode_parsed(parse_bodies(feed, distinct=False)), keep_meta=True).where("shipment_id is not null")
    table = VersionedTable(state_dir, "shipment_id", [*TYPED_COLUMNS, "record_no", "exported_at"], record_changes)
    table.catch_up(decoded(stream_table(spark, tables_dir, "shipment_feed", files_per_trigger)))
    rows = table.current(decoded(read_table(spark, tables_dir, "shipment_feed"))).where("change is not null")
    return rows.select("feed_row_id", "export_id", "shipment_id", "change", "changed", *TYPED_COLUMNS[3:])
