"""Resumable jobs: stopping, crashing between steps and restarting give the full result once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lastmile.plans import feed as feed_plans
from lastmile.plans.dashboard import dashboard_backfill
from lastmile.plans.ledger import Ledger
from lastmile.sources.feed import decode_feed, typed_rows
from lastmile.sources.tables import read_table
from lastmile.streaming.feed import start_feed_ingest
from lastmile.streaming.io import run_until_caught_up
from lastmile import config

from compare import canonical


def _ids(df):
    return sorted(r[0] for r in df.select("feed_row_id").collect())


def test_incremental_ingest_survives_stop_and_crash(spark, sf0001, scratch_dir):
    feed = read_table(spark, sf0001, "shipment_feed")
    full = typed_rows(decode_feed(feed))
    state = os.path.join(scratch_dir, "incremental")

    typed, _ = feed_plans.incremental_feed_ingest(spark, feed, state, exports_per_batch=5, max_batches=1)
    first = _ids(typed)
    assert 0 < len(first) < full.count()

    # A run that died after writing its data but before committing it.
    orphan = full.limit(7)
    orphan.write.parquet(os.path.join(state, "typed", "batch_id=bdead"))

    typed, quarantine = feed_plans.incremental_feed_ingest(spark, feed, state, exports_per_batch=5)
    assert canonical(typed.collect()) == canonical(full.collect())
    assert len(_ids(typed)) == len(set(_ids(typed)))
    assert quarantine.count() == feed_plans.feed_quarantine(feed).count()

    again, _ = feed_plans.incremental_feed_ingest(spark, feed, state, exports_per_batch=5)
    assert _ids(again) == _ids(typed)
    ledger = Ledger(spark, state, "export_id bigint").done()
    assert ledger.count() == ledger.select("export_id").distinct().count() == feed.select("export_id").distinct().count()


def test_incremental_ingest_takes_rows_that_land_late_in_a_known_export(spark, sf0001, scratch_dir):
    feed = read_table(spark, sf0001, "shipment_feed")
    state = os.path.join(scratch_dir, "late")
    early, _ = feed_plans.incremental_feed_ingest(spark, feed.where("record_no % 3 <> 0"), state, exports_per_batch=50)
    full = typed_rows(decode_feed(feed))
    assert early.count() < full.count()
    typed, quarantine = feed_plans.incremental_feed_ingest(spark, feed, state, exports_per_batch=50)
    assert canonical(typed.collect()) == canonical(full.collect())
    assert quarantine.count() == feed_plans.feed_quarantine(feed).count()


def test_incremental_ingest_takes_a_long_backlog_in_few_batches(spark, scratch_dir):
    # Made up for the test: 100 daily exports of two records each, the second one unreadable.
    exports = spark.range(100).withColumnRenamed("id", "export_id")
    feed = exports.select(
        "export_id",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("record_no"),
        F.lit("2026-03-01 23:30:00").cast("timestamp_ntz").alias("exported_at"),
        F.lit("part00.json").alias("source_file"),
    ).select(
        (F.col("export_id") * 2 + F.col("record_no")).alias("feed_row_id"),
        "*",
        F.when(F.col("record_no") == 0, F.lit('{"Shipment Id": "7", "Status": "Delivered"}')).otherwise("{").alias("body"),
    )
    state = os.path.join(scratch_dir, "backlog")
    typed, quarantine = feed_plans.incremental_feed_ingest(spark, feed, state)
    assert _ids(typed) == list(range(0, 200, 2))
    assert _ids(quarantine) == list(range(1, 200, 2))
    ledger = Ledger(spark, state, "export_id bigint, feed_rows bigint").done().collect()
    assert sorted((row.export_id, row.feed_rows) for row in ledger) == [(e, 2) for e in range(100)]
    assert 1 < len({row.batch_id for row in ledger}) <= 8


def test_backfill_resumes_without_redoing(spark, sf0001, scratch_dir):
    shipments = read_table(spark, sf0001, "shipments")
    requests = read_table(spark, sf0001, "run_requests")
    hubs = read_table(spark, sf0001, "hubs")
    state = os.path.join(scratch_dir, "backfill")
    args = (spark, shipments, requests, hubs, state, config.ACTIVITY_START, config.ACTIVITY_END)

    partial = dashboard_backfill(*args, days_per_batch=5, max_batches=1)
    done_dates = [r[0] for r in partial.select("report_date").distinct().collect()]
    assert done_dates and max(done_dates) < config.ACTIVITY_START.replace(day=6)

    complete = dashboard_backfill(*args, days_per_batch=5)
    ledger = Ledger(spark, state, "report_date date, hub string").done()
    assert ledger.count() == ledger.select("report_date", "hub").distinct().count()
    totals = complete.where(F.col("driver") == "Grand Total")
    assert totals.count() == totals.select("report_date", "hub").distinct().count() == ledger.count()

    rerun = dashboard_backfill(*args, days_per_batch=5)
    assert canonical(rerun.collect()) == canonical(complete.collect())


def test_streaming_ingest_restarts_without_duplicates(spark, sf0001, scratch_dir):
    feed = read_table(spark, sf0001, "shipment_feed")
    tables = os.path.join(scratch_dir, "tables")
    feed_dir = os.path.join(tables, "shipment_feed.parquet")
    exports = sorted(r.export_id for r in feed.select("export_id").distinct().collect())
    half = exports[: len(exports) // 2]
    feed.where(F.col("export_id").isin(half)).repartition(3).write.parquet(feed_dir)

    state = os.path.join(scratch_dir, "stream")
    for query in start_feed_ingest(spark, tables, state, files_per_trigger=1):
        run_until_caught_up(query)
    first = spark.read.parquet(os.path.join(state, "typed")).count()
    assert first > 0

    # More exports arrive (copies of some rows included); the restarted queries pick up only new files.
    feed.where(~F.col("export_id").isin(half)).repartition(2).write.mode("append").parquet(feed_dir)
    feed.where(F.col("export_id").isin(half[:2])).write.mode("append").parquet(feed_dir)
    for query in start_feed_ingest(spark, tables, state, files_per_trigger=2):
        run_until_caught_up(query)

    typed = spark.read.parquet(os.path.join(state, "typed"))
    quarantine = spark.read.parquet(os.path.join(state, "quarantine"))
    assert canonical(typed.collect()) == canonical(typed_rows(decode_feed(feed)).collect())
    assert quarantine.count() == feed_plans.feed_quarantine(feed).count()


def test_change_stream_jobs_over_many_batches_and_a_restart(spark, sf0001, scratch_dir):
    from lastmile.plans.report_sql import report_statements
    from lastmile.streaming.updates import stream_hub_outcome_counts, stream_latest_status

    from compare import assert_same

    updates = read_table(spark, sf0001, "shipment_updates")
    tables = os.path.join(scratch_dir, "tables")
    target = os.path.join(tables, "shipment_updates.parquet")
    # Arrival order: the earliest-received half first, in several files, then the rest.
    cut = updates.approxQuantile("update_id", [0.5], 0.0)[0]
    updates.where(F.col("update_id") <= cut).repartition(4).write.parquet(target)

    status_state = os.path.join(scratch_dir, "latest")
    counts_state = os.path.join(scratch_dir, "counts")
    stream_latest_status(spark, tables, status_state, files_per_trigger=1)
    stream_hub_outcome_counts(spark, tables, counts_state, files_per_trigger=1)

    later = updates.where(F.col("update_id") > cut)
    later.repartition(3).write.mode("append").parquet(target)
    updates.limit(50).write.mode("append").parquet(target)  # a repeated delivery of old records
    latest = stream_latest_status(spark, tables, status_state, files_per_trigger=2)
    counts = stream_hub_outcome_counts(spark, tables, counts_state, files_per_trigger=2)

    # The SQL statements of the final results, over the original table.
    sql = report_statements()
    assert_same(latest, sf0001, sql["stream_latest_status"])
    assert_same(counts, sf0001, sql["stream_hub_outcome_counts"])
