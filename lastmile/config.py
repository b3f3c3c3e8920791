"""Business vocabulary and default parameters of the delivery reports.

Values here are matched exactly (case- and space-sensitive) against the
shipment snapshot; any other value is legal and simply does not match.
"""

from __future__ import annotations

from datetime import date

# Shipment statuses that the reports test for.
DELIVERED = "Delivered"
OUT_FOR_DELIVERY = "Out-For-Delivery"
CANCELLED = "Cancelled"
# Statuses after which a shipment should not move again.
CLOSED_STATUSES = (DELIVERED, "Returned")
# Statuses of a shipment waiting at its hub (the backlog set).
BACKLOG_STATUSES = ("Picked", "At-Hub", "Returned-To-Hub")
# Every status the tracking system is known to emit.
KNOWN_STATUSES = (
    "Delivered",
    "Out-For-Delivery",
    "Picked",
    "At-Hub",
    "Returned-To-Hub",
    "Returned",
    "Cancelled",
    "Lost",
)

# Vehicle models counted by the vehicle-mix reports.
BIKE = "Bike"
AUTO_RICKSHAW = "Auto Rickshaw"

# Pickups before this hour of the report day still count as backlog.
BACKLOG_CUTOFF_HOUR = 15

# Label of the appended total row.
GRAND_TOTAL = "Grand Total"

# The 17 time-of-day slots of the dashboard: (label, start hour, end hour),
# a time being in a slot when start <= hour < end.  Reports read the slots
# from the time_slots table; this list fixes the column order of the wide
# (pivoted) reports and backs the time_bucket() column function.
TIME_BUCKETS = (
    ("12AM-1AM", 0, 1),
    ("1AM-2AM", 1, 2),
    ("2AM-3AM", 2, 3),
    ("3AM-4AM", 3, 4),
    ("4AM-5AM", 4, 5),
    ("5AM-6AM", 5, 6),
    ("6AM-9AM", 6, 9),
    ("9AM-11AM", 9, 11),
    ("11AM-1PM", 11, 13),
    ("1PM-3PM", 13, 15),
    ("3PM-4PM", 15, 16),
    ("4PM-5PM", 16, 17),
    ("5PM-6PM", 17, 18),
    ("6PM-7PM", 18, 19),
    ("7PM-9PM", 19, 21),
    ("9PM-11PM", 21, 23),
    ("11PM-12AM", 23, 24),
)

# Default parameters of the scheduled jobs: the report day and the span of
# daily history that the backfill-style reports cover.
DEFAULT_REPORT_DAY = date(2026, 3, 16)
ACTIVITY_START = date(2026, 3, 1)
ACTIVITY_END = date(2026, 3, 31)
LAST_FULL_DAY = date(2026, 3, 30)
# The two weeks that the failed-attempt comparison sets side by side.
EARLIER_WEEK = (date(2026, 3, 16), date(2026, 3, 22))
LATER_WEEK = (date(2026, 3, 23), date(2026, 3, 29))
# Deliveries before this instant teach the arrival forecast; later dispatches are predicted.
ETA_KNOWN_UNTIL = "2026-03-24 00:00:00"
# When the snapshot was taken; nothing later is known.
SNAPSHOT_END = "2026-03-31 04:00:00"


def slot_column_name(label: str) -> str:
    """Column name of a slot in the wide reports: ``6AM-9AM`` -> ``slot_6am_9am``."""
    return "slot_" + label.lower().replace("-", "_")
