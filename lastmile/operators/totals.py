"""Total rows appended to a report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_grand_total(df: DataFrame, labels: Mapping[str, str], measures: Sequence[str]) -> DataFrame:
    """Append one total row: ``measures`` summed (0 when empty), ``labels`` as given.

    Rates must be derived after this call so the total's rates are recomputed
    from the summed counts rather than summed.
    """
    totals = df.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures])
    totals = totals.select(*[F.lit(v).alias(k) for k, v in labels.items()], *measures)
    return df.unionByName(totals, allowMissingColumns=True)


def append_group_totals(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    labels: Mapping[str, str],
    measures: Sequence[str],
) -> DataFrame:
    """Append one total row per group of ``groups`` (zeros for a group without rows)."""
    sums = df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    totals = groups.select(*keys).join(sums, list(keys), "left")
    totals = totals.select(
        *keys,
        *[F.lit(v).alias(k) for k, v in labels.items()],
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures],
    )
    return df.unionByName(totals, allowMissingColumns=True)
