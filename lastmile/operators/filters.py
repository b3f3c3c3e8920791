"""Row filters and projections.  NULL never satisfies a filter."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.dates import on_day


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_on_date(df: DataFrame, ts, day) -> DataFrame:
    """Rows whose timestamp falls on ``day`` (a range test the scan can push down)."""
    return df.where(on_day(ts, day))


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value exactly."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == (value if isinstance(value, Column) else F.lit(value)))
    return df.where(cond)


def filter_in(df: DataFrame, col, values: Iterable) -> DataFrame:
    """Rows whose column is one of ``values``."""
    return df.where(_col(col).isin(list(values)))


def filter_before(df: DataFrame, ts, cutoff: Column) -> DataFrame:
    """Rows strictly before ``cutoff``."""
    return df.where(_col(ts) < cutoff)


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{source: target}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Missing counts become 0, as longs."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in cols})
