"""Argmax, top-k, shares and orderings over aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def argmax_per_group(df: DataFrame, keys: Sequence[str], measure: str, tie_break: Sequence[str]) -> DataFrame:
    """The one row with the largest ``measure`` per group; ties go to the smallest ``tie_break``.

    ``min_by`` over a descending-measure ordering key finds the winner with
    partial aggregation before the shuffle.  The ordering key is unique within a group, which makes the choice deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    order_key = F.struct((-F.col(measure)).alias("_m"), *[F.col(c) for c in tie_break])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*others), order_key).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n per group by ``order`` (ranks unique)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def share_of_total(df: DataFrame, measure: str, partition_by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Each row's percentage of its partition's total, one decimal, halves to even.

    Meant for aggregated input: the window holds one row per report key.
    """
    from lastmile.functions.labels import share_one_decimal

    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return df.withColumn(name, share_one_decimal(F.col(measure), F.sum(measure).over(w)))


def sort_by_measure(df: DataFrame, measure: str, tie_break: Sequence) -> DataFrame:
    """Descending by ``measure``, ties by ``tie_break`` ascending."""
    return sorted_report(df, F.col(measure).desc(), *tie_break)


def sorted_report(df: DataFrame, *order) -> DataFrame:
    """A small report in display order.

    Report outputs are bounded by dimension sizes (hubs, key accounts, the
    drivers of one hub), so they are gathered into one partition by a plain
    shuffle and sorted there, which spares the sampling job of a global
    range-partitioned sort.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def order_by_domain(df: DataFrame, col: str, labels: Sequence[str], name: str = "label_order") -> DataFrame:
    """Order rows by the position of ``col`` in ``labels`` (clock order, not alphabetical)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(col))
    return df.withColumn(name, pos.cast("int")).orderBy(name)
