"""Grouped counts and sums.

All of them are single hash aggregations with map-side partial aggregation,
so a hot key (one hub with a third of the rows) is combined inside each task
before the shuffle.  Grouping drops rows with a NULL key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def count_rows(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per group."""
    return _non_null_keys(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_present(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Non-NULL values per group: ``{output name: column}``."""
    return _non_null_keys(df, keys).groupBy(*keys).agg(*[F.count(c).alias(n) for n, c in cols.items()])


def count_where(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]) -> DataFrame:
    """Several named conditional counts in one aggregation."""
    return _non_null_keys(df, keys).groupBy(*keys).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(n) for n, cond in conditions.items()]
    )


def count_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact distinct non-NULL values per group."""
    return _non_null_keys(df, keys).groupBy(*keys).agg(F.count_distinct(col).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], measure: str, name: str | None = None) -> DataFrame:
    """Sum of a measure per group."""
    return _non_null_keys(df, keys).groupBy(*keys).agg(F.sum(measure).cast("long").alias(name or measure))


def column_totals(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row of column sums; 0 on empty input."""
    return df.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures])


def pivot_wide(
    df: DataFrame,
    key: str,
    column: str,
    measure: str,
    values: Sequence,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Long to wide in a fixed column order; absent cells are 0.

    Written as conditional sums so that the output schema is fixed at plan
    time and no job runs to discover the pivot values.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    aggs = [
        F.coalesce(F.sum(F.when(F.col(column) == F.lit(v), F.col(measure))), F.lit(0)).cast("long").alias(n)
        for v, n in zip(values, names)
    ]
    return df.groupBy(key).agg(*aggs)
