"""Equi-joins between aggregated report parts.

Both sides are already aggregated when these run, so adaptive execution can
switch to a broadcast join from runtime sizes; no side is forced to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def left_enrich(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Attach measures from ``right``, keeping every left row."""
    return left.join(right, list(on), "left")


def outer_combine(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Combine two keyed tables, keeping keys found on either side."""
    return left.join(right, list(on), "full")
