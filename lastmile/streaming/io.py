"""Streaming sources and an idempotent upsert sink.

Sources stream a table's Parquet files with the table's own schema (read
from the file footers, never inferred from data).

The upsert sink is a change log: every micro-batch appends its updated rows
tagged with the batch id, and readers take, per key, the row of the latest
batch.  A batch replayed after a failure appends identical rows again, which
changes no key's latest row, so the sink is exactly-once in effect without
ever deleting or rewriting files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.sources.tables import table_path

BATCH_COLUMN = "_batch_id"


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` (a file or a folder of part files)."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A glob makes the file source accept a single-file table as well as a folder.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def append_to_change_log(path: str):
    """A ``foreachBatch`` function appending each batch's rows, tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current table of a change log: per key, the row written by the latest batch."""
    log = spark.read.parquet(path)
    others = [c for c in columns if c not in keys]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col(BATCH_COLUMN)).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])
    )


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
