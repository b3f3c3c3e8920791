"""Exact percentiles per key without gathering a key's values into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a key holding a third of the rows would land in a
single task.  Here the values are range-partitioned by (key, value) -- the
range partitioner splits a hot key across many tasks -- and sorted within
partitions.  That layout is checkpointed once (into the cluster's checkpoint
folder) so that counting and ranking see the same partitions.  Per-partition
counts per key (a table of at most keys + partitions rows) give each
partition's rank offset; a row's global rank is its offset plus its position
in the partition.  Only the rows at the wanted ranks are then joined to the
small target table, and the percentile is interpolated linearly at position
p x (n - 1) of the sorted values (0-based), as Spark's and SQL's continuous
percentiles are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.sources.outputs import ensure_checkpoint_dir


def exact_percentiles(
    df: DataFrame, key: str, value: str, probs: Sequence[float], names: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """(key, n, <names>...) with exact interpolated percentiles of ``value`` per ``key``.

    NULL keys and values are ignored.  ``partitions`` sets the range
    partitioning (default: the session's shuffle partitions).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = df.select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_v")).where(
        F.col("_k").isNotNull() & F.col("_v").isNotNull()
    )
    laid_out = data.repartitionByRange(parts, "_k", "_v").sortWithinPartitions("_k", "_v").checkpoint(eager=True)
    positioned = laid_out.select(
        "_k", "_v", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_id")
    )

    per_part = positioned.groupBy("_k", "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_id").alias("_first"))
    before = Window.partitionBy("_k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    totals = per_part.groupBy("_k").agg(F.sum("_c").alias("n"))

    targets = totals.select(
        "_k",
        "n",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p"),
    ).withColumn("_pos", F.col("_p") * (F.col("n") - 1))
    targets = targets.withColumns(
        {"_lo": F.floor("_pos"), "_hi": F.ceil("_pos"), "_frac": F.col("_pos") - F.floor("_pos")}
    )
    wanted = targets.select("_k", F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()

    ranked = positioned.join(offsets.select("_k", "_pid", "_offset", "_first"), ["_k", "_pid"]).select(
        "_k", "_v", (F.col("_offset") + F.col("_id") - F.col("_first")).alias("_rank")
    )
    picked = ranked.join(wanted, ["_k", "_rank"])
    lo = picked.select("_k", F.col("_rank").alias("_lo"), F.col("_v").alias("_v_lo"))
    hi = picked.select("_k", F.col("_rank").alias("_hi"), F.col("_v").alias("_v_hi"))
    values = (
        targets.join(lo, ["_k", "_lo"])
        .join(hi, ["_k", "_hi"])
        .withColumn("_q", F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo")))
    )
    wide = values.groupBy("_k", "n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )
    return wide.withColumnRenamed("_k", key)
