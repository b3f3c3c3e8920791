"""A small hand-built shipment table whose report answers were worked out by hand.

All names and times are made up for the tests.  Each row exercises one rule
(bucket edges, ties, NULL keys, repeated out-on-road counts, backlog edges).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lastmile.config import TIME_BUCKETS

DAY = date(2024, 1, 15)
SCHEMA = (
    "shipment_id bigint, status string, hub string, driver string, vehicle_model string, customer string, "
    "picked_at timestamp_ntz, first_ofd_at timestamp_ntz, latest_ofd_at timestamp_ntz, delivered_at timestamp_ntz, "
    "unable_at timestamp_ntz, returned_at timestamp_ntz, last_attempted_at timestamp_ntz"
)


def t(text: str | None) -> datetime | None:
    """'15 05:59' -> 2024-01-15 05:59."""
    if not text:
        return None
    day, clock = text.split()
    hour, minute = clock.split(":")
    return datetime(2024, 1, int(day), int(hour), int(minute))


# id, status, hub, driver, model, customer, picked, first_ofd, latest_ofd, delivered, unable, returned, last_attempted
ROWS = [
    (1, "Delivered", "A", "d1", "Bike", "c1", "15 05:59", "15 08:59", "15 08:59", "15 10:00", None, None, "15 10:00"),
    (2, "Delivered", "A", "d1", "Bike", "c1", "14 10:00", "14 12:00", "15 09:00", "15 11:00", "14 18:00", None, "15 11:00"),
    (3, "Delivered", "A", "d1", "Auto Rickshaw", "c2", "15 06:00", "15 09:00", "15 09:00", "15 12:00", None, None, "15 12:00"),
    (4, "Out-For-Delivery", "A", "d1", "Bike", "c2", "15 08:00", "15 13:00", "15 13:00", None, None, None, None),
    (5, "Out-For-Delivery", "A", "d2", "Auto Rickshaw", "c1", "15 09:00", "15 23:59", "15 23:59", None, None, None, None),
    (6, "Delivered", "A", "d3", "Bike", "c1", "15 00:00", "15 00:00", "15 00:00", "15 01:00", None, None, "15 01:00"),
    (7, "Delivered", "B", "d3", "Bike", "c3", "15 10:00", "15 11:00", "15 11:00", "15 13:00", None, None, "15 13:00"),
    (8, "Delivered", "A", "d4", "Bike", "c1", "14 20:00", "15 07:00", "15 07:00", "15 08:00", None, None, "15 08:00"),
    (9, "Delivered", "B", "d4", "Bike", "c2", "14 20:00", "15 10:00", "15 10:00", "15 11:00", None, None, "15 11:00"),
    (10, "Delivered", "B", "d4", "Auto Rickshaw", "c2", "14 20:00", "15 21:00", "15 21:00", "16 00:00", None, None, "16 00:00"),
    (11, "Returned", "A", "d5", "Van", "c1", "14 08:00", "15 06:00", "15 06:00", "15 09:00", None, "16 10:00", "15 09:00"),
    (12, "Delivered", "A", "d6", None, "c2", "14 08:00", "15 10:00", "15 10:00", "15 12:00", None, None, "15 12:00"),
    (13, "At-Hub", "B", None, None, "c1", "15 14:59", None, None, None, None, None, "14 23:59"),
    (14, "At-Hub", "B", None, None, "c2", "15 15:00", None, None, None, None, None, "14 23:59"),
    (15, "Picked", "C", None, None, "c1", "13 09:00", None, None, None, None, None, None),
    (16, "Returned-To-Hub", "B", "d7", "Bike", "c2", "14 09:00", "14 22:00", "14 22:00", None, "15 00:00", "15 02:00", "15 00:00"),
    (17, "Delivered", None, "d8", "Bike", "c1", "15 07:00", "15 09:00", "15 09:00", "15 10:00", None, None, "15 10:00"),
    (18, "Delivered", "X", "d9", "Van", None, "15 07:00", "15 09:00", "15 09:00", "15 10:00", None, None, "15 10:00"),
    (19, "Cancelled", "A", "d0", "Bike", "c2", "14 07:00", "14 09:00", "14 09:00", "15 10:00", None, None, "15 10:00"),
    (20, "Out-For-Delivery", "B", "d7", "Auto Rickshaw", "c3", "14 07:00", "15 16:00", "15 16:00", None, None, None, None),
]


def shipments(spark: SparkSession) -> DataFrame:
    rows = [(*r[:6], *[t(x) for x in r[6:]]) for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def time_slots(spark: SparkSession) -> DataFrame:
    rows = [(i, label, start, end) for i, (label, start, end) in enumerate(TIME_BUCKETS, start=1)]
    return spark.createDataFrame(rows, "bucket_order int, time_bucket string, start_hour int, end_hour int")


def keys(spark: SparkSession, name: str, values) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} string")
