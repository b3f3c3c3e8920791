"""Alerts for shipments that pass their agreed delivery time undelivered.

The change stream keeps each shipment's latest state.  Every run then compares
all deadlines that have passed with the alerts already given, and writes only
the difference: an alert is raised once its time has come, although nothing more
was heard of the shipment, and withdrawn if a late record shows that it was
delivered in time, cancelled or never due.  The difference to what is stored is
empty after a run that was repeated, so a stop neither loses nor doubles alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import config
from lastmile.plans.ledger import read_or_empty
from lastmile.plans.service import allowed_hours
from lastmile.streaming.updates import stream_latest_status

ALERT_COLUMNS = ["shipment_id", "hub", "driver", "customer", "due_at", "delivered_at"]
_LOG = (
    "shipment_id long, hub string, driver string, customer string, due_at timestamp_ntz, delivered_at timestamp_ntz, "
    "open boolean, run long"
)


def overdue(states: DataFrame, shippers: DataFrame, sla_targets: DataFrame, now) -> DataFrame:
    """Shipments due by ``now`` and not delivered by then or only after their time."""
    due = (
        states.where((F.col("status") != config.CANCELLED) & F.col("picked_at").isNotNull())
        .join(allowed_hours(shippers, sla_targets), "customer")
        .withColumn("due_at", F.col("picked_at") + F.make_dt_interval(hours=F.col("allowed_hours")))
    )
    late = F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("due_at"))
    return due.where((F.col("due_at") <= F.lit(now).cast("timestamp_ntz")) & late).select(*ALERT_COLUMNS)


def _standing(spark: SparkSession, path: str) -> DataFrame:
    """The last word on every shipment that ever had an alert."""
    log = read_or_empty(spark, path, spark.createDataFrame([], _LOG).schema)
    return log.groupBy("shipment_id").agg(F.max_by(F.struct(*ALERT_COLUMNS[1:], "open"), "run").alias("w")).select("shipment_id", "w.*")


def publish(spark: SparkSession, current: DataFrame, path: str) -> None:
    """Append to the log at ``path`` what ``current`` raises, changes or withdraws."""
    last = read_or_empty(spark, path, spark.createDataFrame([], _LOG).schema).agg(F.max("run")).first()[0]
    before = _standing(spark, path).where("open").select(*ALERT_COLUMNS)
    raised = current.exceptAll(before).withColumn("open", F.lit(True))
    withdrawn = before.join(current, "shipment_id", "left_anti").withColumn("open", F.lit(False))
    changes = raised.unionByName(withdrawn).withColumn("run", F.lit((last or 0) + 1).cast("long"))
    changes.write.mode("append").parquet(path)


def stream_sla_alerts(
    spark: SparkSession, tables_dir: str, shippers: DataFrame, sla_targets: DataFrame, state_dir: str, now, files_per_trigger: int | None = None
) -> DataFrame:
    """Catch up with the change stream and the clock; returns the alerts that stand at ``now``.

    Schedule it as often as alerts should appear.  ``<state_dir>/alerts`` logs
    every alert raised (``open``) and withdrawn, numbered by the run that changed something.
    """
    states = stream_latest_status(spark, tables_dir, f"{state_dir}/states", files_per_trigger)
    publish(spark, overdue(states, shippers, sla_targets, now), f"{state_dir}/alerts")
    return _standing(spark, f"{state_dir}/alerts").where("open").select(*ALERT_COLUMNS)
