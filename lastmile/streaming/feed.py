"""Streaming ingest of the raw feed into a typed table and a quarantine.

Two queries read the same feed stream, each with its own checkpoint and a
Parquet file sink.  The file sink commits each micro-batch's files in its
metadata log, and the checkpoint records the source files consumed, so a
stop at any point followed by a restart neither duplicates nor loses rows.
Copies of a feed row are dropped with a streaming de-duplication on
``feed_row_id`` (its state lives in the checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.sources.feed import decode_feed, quarantine_rows, typed_rows
from lastmile.streaming.io import run_until_caught_up, stream_table


def start_feed_ingest(
    spark: SparkSession, tables_dir: str, state_dir: str, available_now: bool = True, files_per_trigger: int | None = None
):
    """Start the typed and quarantine queries; returns them (already running)."""
    decoded = decode_feed(stream_table(spark, tables_dir, "shipment_feed", files_per_trigger))
    queries = []
    for name, rows in (("typed", typed_rows(decoded)), ("quarantine", quarantine_rows(decoded))):
        writer = (
            rows.writeStream.format("parquet")
            .option("path", f"{state_dir}/{name}")
            .option("checkpointLocation", f"{state_dir}/_checkpoints/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def stream_feed_ingest(spark: SparkSession, tables_dir: str, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """Bring both sinks up to date with the feed; returns (typed, quarantine) as stored."""
    for query in start_feed_ingest(spark, tables_dir, state_dir):
        run_until_caught_up(query)
    return spark.read.parquet(f"{state_dir}/typed"), spark.read.parquet(f"{state_dir}/quarantine")
