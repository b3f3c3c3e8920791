"""Calendar-day predicates over wall-clock (TIMESTAMP_NTZ) columns.

A report day may be a Python ``date`` (one report) or a DATE column (one row
per report day, as in the daily histories).  With a literal day the test is
written as a half-open timestamp range so that Catalyst pushes it into the
Parquet scan; with a column it compares calendar dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DayLike = "date | str | Column"


def as_day(day) -> Column:
    """The report day as a DATE column."""
    if isinstance(day, Column):
        return day.cast("date")
    if isinstance(day, str):
        day = date.fromisoformat(day)
    return F.lit(day)


def as_day_value(day) -> date:
    """A literal report day (``date`` or ISO text) as a ``date``."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def _ntz_literal(day: date, hour: int = 0) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{day.isoformat()} {hour:02d}:00:00'")


def day_start(day) -> Column:
    """Midnight that opens the day, as TIMESTAMP_NTZ."""
    if isinstance(day, Column):
        return day.cast("date").cast("timestamp_ntz")
    if isinstance(day, str):
        day = date.fromisoformat(day)
    return _ntz_literal(day)


def next_day_start(day) -> Column:
    """Midnight that closes the day, as TIMESTAMP_NTZ."""
    if isinstance(day, Column):
        return F.date_add(day.cast("date"), 1).cast("timestamp_ntz")
    if isinstance(day, str):
        day = date.fromisoformat(day)
    return _ntz_literal(day + timedelta(days=1))


def day_cutoff(day, hours: int) -> Column:
    """Midnight of the day plus ``hours`` hours, as TIMESTAMP_NTZ."""
    if isinstance(day, Column):
        return day.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hours))
    if isinstance(day, str):
        day = date.fromisoformat(day)
    return _ntz_literal(day, hours)


def on_day(ts, day) -> Column:
    """True when the calendar date of ``ts`` is ``day``; NULL never matches.

    A NULL time gives NULL, which a filter and ``count_if`` treat as false;
    the bare range keeps the predicate pushable into the Parquet scan.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if isinstance(day, Column):
        return F.to_date(ts) == day.cast("date")
    return (ts >= day_start(day)) & (ts < next_day_start(day))


def _second_of_day(ts: Column) -> Column:
    return (
        F.hour(ts).cast("decimal(18,6)") * 3600
        + F.minute(ts).cast("decimal(18,6)") * 60
        + F.date_part(F.lit("SECOND"), ts).cast("decimal(18,6)")
    )


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` as double, on the wall clock.

    Built from calendar fields (whole days between the dates plus the change
    in second of day, in exact decimals), so no time zone is consulted:
    timestamp arithmetic on TIMESTAMP_NTZ would otherwise pass through the
    session zone and shift wall-clock times that fall in a daylight-saving gap.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("decimal(18,6)")
    return (days * 86400 + _second_of_day(end) - _second_of_day(start)).cast("double")
