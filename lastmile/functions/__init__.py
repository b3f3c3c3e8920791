"""Column-level (scalar) functions: date tests, labels, slots, parsing."""

from lastmile.functions.dates import as_day, as_day_value, day_cutoff, day_start, next_day_start, on_day, seconds_between
from lastmile.functions.labels import (
    percent_rounded,
    percent_truncated,
    round_two_places,
    row_total,
    safe_ratio,
    share_one_decimal,
)
from lastmile.functions.buckets import time_bucket, time_bucket_order
from lastmile.functions.timestamps import parse_feed_time, parse_timestamp_lenient, parse_timestamp_strict

__all__ = [
    "as_day",
    "as_day_value",
    "seconds_between",
    "day_cutoff",
    "day_start",
    "next_day_start",
    "on_day",
    "percent_rounded",
    "percent_truncated",
    "round_two_places",
    "row_total",
    "safe_ratio",
    "share_one_decimal",
    "time_bucket",
    "time_bucket_order",
    "parse_feed_time",
    "parse_timestamp_lenient",
    "parse_timestamp_strict",
]
