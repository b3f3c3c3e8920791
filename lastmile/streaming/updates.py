"""Streaming jobs over the shipment change stream.

* Latest status: a streaming ``max_by`` per shipment over the winner
  ordering (event time, then arrival, then update id).  Late records with an
  older event time can never win, repeats cannot change a max, and deletes
  are applied when the table is read.
* Counters: each update is turned into (key, shipment) facts, de-duplicated
  in streaming state and counted, so repeats and late records are counted
  once, whatever the batch boundaries.

Aggregation state lives in the checkpoint (use the RocksDB state store
provider on a cluster); results are upserted through the change log of
:mod:`lastmile.streaming.io`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import config
from lastmile.operators.grid import slot_hours
from lastmile.plans.changes import SNAPSHOT_COLUMNS, STATE_COLUMNS, winner_order
from lastmile.streaming.io import append_to_change_log, latest_per_key, run_until_caught_up, stream_table


def _run(aggregated: DataFrame, state_dir: str, available_now: bool = True):
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(append_to_change_log(f"{state_dir}/log"))
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_status_stream(updates: DataFrame) -> DataFrame:
    """Streaming winner per shipment (as a struct column ``_w``)."""
    payload = F.struct("change_type", *STATE_COLUMNS, "updated_at", "received_at", "update_id")
    return updates.groupBy("shipment_id").agg(F.max_by(payload, winner_order()).alias("_w"))


def stream_latest_status(
    spark: SparkSession, tables_dir: str, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each shipment's latest state current; returns the current table (deletes applied)."""
    updates = stream_table(spark, tables_dir, "shipment_updates", files_per_trigger)
    query = _run(latest_status_stream(updates), state_dir)
    run_until_caught_up(query)
    log = spark.read.parquet(f"{state_dir}/log")
    current = log.groupBy("shipment_id").agg(
        F.max_by(F.col("_w"), F.struct("_w.updated_at", "_w.received_at", "_w.update_id")).alias("_w")
    )
    return current.where(F.col("_w.change_type") != "delete").select(
        "shipment_id", *[F.col(f"_w.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]]
    )


def hub_outcome_facts(updates: DataFrame) -> DataFrame:
    """(hub, activity_date, kind, shipment_id) facts of dispatch, delivery and failure."""
    events = F.array(
        F.struct(F.to_date("first_ofd_at").alias("activity_date"), F.lit("dispatched").alias("kind")),
        F.struct(
            F.when(F.col("status") == config.DELIVERED, F.to_date("delivered_at")).alias("activity_date"),
            F.lit("delivered").alias("kind"),
        ),
        F.struct(F.to_date("unable_at").alias("activity_date"), F.lit("unable").alias("kind")),
    )
    return (
        updates.where(F.col("hub").isNotNull())
        .select("hub", "shipment_id", F.inline(events))
        .where(F.col("activity_date").isNotNull())
    )


def count_distinct_shipments(facts: DataFrame, keys: Sequence[str], measures: dict | None = None) -> DataFrame:
    """Distinct shipments per key, via streaming de-duplication then counting."""
    dedup_keys = [*keys, "shipment_id"] + (["kind"] if measures else [])
    unique = facts.dropDuplicates(dedup_keys)
    if measures:
        return unique.groupBy(*keys).agg(*[F.count_if(F.col("kind") == k).alias(n) for n, k in measures.items()])
    return unique.groupBy(*keys).agg(F.count(F.lit(1)).alias("shipments"))


def stream_hub_outcome_counts(
    spark: SparkSession, tables_dir: str, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Per hub and date: distinct shipments dispatched, delivered and failed."""
    facts = hub_outcome_facts(stream_table(spark, tables_dir, "shipment_updates", files_per_trigger))
    counts = count_distinct_shipments(
        facts, ["hub", "activity_date"], {"dispatched": "dispatched", "delivered": "delivered", "unable": "unable"}
    )
    run_until_caught_up(_run(counts, state_dir))
    return latest_per_key(
        spark, f"{state_dir}/log", ["hub", "activity_date"], ["hub", "activity_date", "dispatched", "delivered", "unable"]
    )


def slot_facts(updates: DataFrame, key: str, ts: str, time_slots: DataFrame) -> DataFrame:
    """(key, activity_date, bucket_order, time_bucket, shipment_id) for updates with key and time."""
    rows = updates.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, "shipment_id", F.to_date(ts).alias("activity_date"), F.hour(ts).alias("_hour")
    )
    hours = slot_hours(time_slots)
    return rows.join(hours, rows["_hour"] == hours["hour"], "inner").drop("_hour", "hour")


def _slot_counts(spark: SparkSession, facts: DataFrame, key: str, state_dir: str) -> DataFrame:
    keys = [key, "activity_date", "bucket_order", "time_bucket"]
    run_until_caught_up(_run(count_distinct_shipments(facts, keys), state_dir))
    current = latest_per_key(spark, f"{state_dir}/log", keys, [*keys, "shipments"])
    return current.select(key, "activity_date", "time_bucket", F.col("bucket_order").cast("int"), "shipments")


def stream_dispatch_bucket_counts(spark: SparkSession, tables_dir: str, time_slots: DataFrame, state_dir: str) -> DataFrame:
    """Per hub, date and slot of first dispatch: distinct shipments."""
    facts = slot_facts(stream_table(spark, tables_dir, "shipment_updates"), "hub", "first_ofd_at", time_slots)
    return _slot_counts(spark, facts, "hub", state_dir)


def stream_pickup_bucket_counts(
    spark: SparkSession, tables_dir: str, customers: DataFrame, time_slots: DataFrame, state_dir: str
) -> DataFrame:
    """Per key-account customer, date and slot of pickup: distinct shipments."""
    updates = stream_table(spark, tables_dir, "shipment_updates").join(
        customers.select("customer"), "customer", "left_semi"
    )
    facts = slot_facts(updates, "customer", "picked_at", time_slots)
    return _slot_counts(spark, facts, "customer", state_dir)


def hub_hour_facts(updates: DataFrame) -> DataFrame:
    """(hub, hour_start, shipment_id) for every change with a hub and a time."""
    hour_start = F.make_timestamp_ntz(
        F.year("updated_at"), F.month("updated_at"), F.dayofmonth("updated_at"), F.hour("updated_at"), F.lit(0), F.lit(0)
    )
    known = updates.where(F.col("hub").isNotNull() & F.col("updated_at").isNotNull())
    return known.select("hub", hour_start.alias("hour_start"), "shipment_id")


def stream_hub_hourly_changes(
    spark: SparkSession, tables_dir: str, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Per hub and hour of change, up to the newest record: distinct shipments, late records included."""
    keys = ["hub", "hour_start"]
    facts = hub_hour_facts(stream_table(spark, tables_dir, "shipment_updates", files_per_trigger))
    run_until_caught_up(_run(count_distinct_shipments(facts, keys), state_dir))
    return latest_per_key(spark, f"{state_dir}/log", keys, [*keys, "shipments"])
