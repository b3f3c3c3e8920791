"""Time-of-day slots.

Reports read slot definitions from the ``time_slots`` table (see
``lastmile.operators.grid``); these column functions map a timestamp to the
configured slots directly, for callers without that table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastmile.config import TIME_BUCKETS


def _chain(ts: Column, value_of) -> Column:
    hour = F.hour(ts)
    expr = None
    for i, (label, start, end) in enumerate(TIME_BUCKETS, start=1):
        cond = (hour >= start) & (hour < end)
        expr = F.when(cond, value_of(i, label)) if expr is None else expr.when(cond, value_of(i, label))
    return expr


def time_bucket(ts) -> Column:
    """Label of the slot holding the hour of ``ts``; NULL stays NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _chain(ts, lambda i, label: F.lit(label))


def time_bucket_order(ts) -> Column:
    """1-based clock order of the slot holding ``ts``; NULL stays NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _chain(ts, lambda i, label: F.lit(i))
