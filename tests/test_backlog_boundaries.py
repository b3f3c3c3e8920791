"""Backlog history at the exact cutoff and midnight boundaries, against the day rule date by date."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from lastmile.plans import history, hubs

from compare import canonical

START, END = date(2024, 1, 10), date(2024, 1, 20)


def test_backlog_history_matches_day_rule_at_boundaries(spark):
    # Made-up waiting shipments placed on the rule's edges.
    rows = [
        (1, "At-Hub", "A", datetime(2024, 1, 14, 15, 0), datetime(2024, 1, 13, 10, 0)),      # picked exactly at cutoff
        (2, "At-Hub", "A", datetime(2024, 1, 14, 14, 59, 59), datetime(2024, 1, 13, 10, 0)),  # one second before
        (3, "Picked", "A", datetime(2024, 1, 12, 9, 0), datetime(2024, 1, 14, 0, 0)),         # attempted at midnight
        (4, "Returned-To-Hub", "B", datetime(2024, 1, 1, 9, 0), datetime(2024, 1, 2, 0, 0)),  # waiting since before the span
        (5, "Returned-To-Hub", "B", datetime(2024, 1, 19, 23, 0), datetime(2024, 1, 19, 23, 30)),
        (6, "At-Hub", "B", datetime(2024, 1, 25, 9, 0), datetime(2024, 1, 25, 10, 0)),        # after the span
        (7, "Delivered", "A", datetime(2024, 1, 11, 9, 0), datetime(2024, 1, 11, 10, 0)),     # not a waiting status
        (8, "At-Hub", None, datetime(2024, 1, 11, 9, 0), datetime(2024, 1, 11, 10, 0)),       # no hub
        (9, "At-Hub", "A", datetime(2024, 1, 11, 9, 0), None),                                 # never attempted
    ]
    ships = spark.createDataFrame(
        rows, "shipment_id long, status string, hub string, picked_at timestamp_ntz, last_attempted_at timestamp_ntz"
    )
    got = canonical(history.hub_backlog_by_day(ships, START, END).collect())
    expected = []
    day = START
    while day <= END:
        expected += [(day, *r) for r in hubs.hub_backlog(ships, day).collect()]
        day += timedelta(days=1)
    assert got == canonical(expected)
    assert ("2024-01-15", "A", 3) in got and ("2024-01-14", "A", 1) in got
    assert ships.where(F.col("shipment_id") == 6).count() == 1
