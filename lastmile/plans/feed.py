"""Feed reports: ingest, quarantine, per-export validation, time audit and dedupe."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.timestamps import parse_feed_time
from lastmile.sources.feed import (
    REQUIRED_KEYS,
    STRICT_TIME_KEYS,
    TIME_KEYS,
    TYPED_COLUMNS,
    decode_feed,
    decode_parsed,
    parse_bodies,
    quarantine_rows,
    typed_rows,
)

# An ingest batch holds a week of daily exports, or more of them if a backlog would otherwise take more batches.
EXPORTS_PER_BATCH = 7
BACKLOG_BATCHES = 8


def ingest_shipment_feed(feed: DataFrame) -> DataFrame:
    """Typed, normalised shipments from the feed; unreadable records left out."""
    return typed_rows(decode_feed(feed))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Rejected feed records: reason 'bad_json' or 'bad_time', failing key and text."""
    return quarantine_rows(decode_feed(feed))


def validate_shipment_feed(feed: DataFrame) -> DataFrame:
    """Per export: records, unreadable and strict-time failures, and required keys it lacks."""
    return validate_parsed(decode_parsed(parse_bodies(feed, with_keys=True)))


def validate_parsed(decoded: DataFrame) -> DataFrame:
    """:func:`validate_shipment_feed` over feed rows already parsed with their keys and decoded."""
    # Without an export id there is no export that could carry the keys.
    checkable = (F.col("outcome") != "bad_json") & F.col("export_id").isNotNull()
    carried = {k: F.max(checkable & F.array_contains("_keys", k)) for k in REQUIRED_KEYS}
    missing = F.array(*[F.when(~F.coalesce(found, F.lit(False)), F.lit(k)) for k, found in carried.items()])
    return (
        decoded.groupBy("export_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("outcome") == "bad_json").alias("bad_json"),
            F.count_if(F.col("outcome") == "bad_time").alias("bad_strict"),
            F.array_sort(F.array_compact(missing)).alias("missing_keys"),
        )
        .withColumn("valid", (F.col("records") > F.col("bad_json")) & (F.size("missing_keys") == 0))
    )


def timestamp_parse_audit(feed: DataFrame) -> DataFrame:
    """Per time key: absent, JSON null, empty, valid and unparseable values over JSON records."""
    parsed = parse_bodies(feed, with_keys=True).where(F.col("is_object"))
    cells = F.array(
        *[
            F.struct(
                F.lit(key).alias("feed_key"),
                F.array_contains("_keys", key).alias("present"),
                F.col("_r").getField(key).alias("value"),
            )
            for key in TIME_KEYS
        ]
    )
    per_cell = parsed.select(F.inline(cells))
    value = F.col("value")
    return per_cell.groupBy("feed_key").agg(
        F.count_if(~F.col("present")).alias("absent"),
        F.count_if(F.col("present") & value.isNull()).alias("null_value"),
        F.count_if(value == "").alias("empty_text"),
        F.count_if(parse_feed_time(value).isNotNull()).alias("parsed"),
        F.count_if(value.isNotNull() & (value != "") & parse_feed_time(value).isNull()).alias("unparseable"),
    )


def dedupe_feed_records(feed: DataFrame) -> DataFrame:
    """Each fed shipment's record from the latest export that carried it.

    Latest means greatest exported_at, then export_id, then record_no; found
    with a ``max_by`` per shipment, which leaves one row per task before the
    shuffle (Spark sorts by shipment for it, as the rows hold text).
    Copies of a feed row are identical, so they cannot change the winner and
    are not removed first (that would be a shuffle of its own).
    """
    return latest_records(decode_parsed(parse_bodies(feed, distinct=False)))


def latest_records(decoded: DataFrame) -> DataFrame:
    """:func:`dedupe_feed_records` over decoded feed rows."""
    rows = typed_rows(decoded, keep_meta=True).where(F.col("shipment_id").isNotNull())
    order = F.struct("exported_at", "export_id", "record_no", "feed_row_id")
    others = [c for c in TYPED_COLUMNS if c != "shipment_id"]
    return (
        rows.groupBy("shipment_id")
        .agg(F.max_by(F.struct(*others), order).alias("_w"))
        .select(*[F.col(f"_w.{c}").alias(c) if c != "shipment_id" else F.col(c) for c in TYPED_COLUMNS])
    )


__all__ = [
    "STRICT_TIME_KEYS",
    "dedupe_feed_records",
    "feed_quarantine",
    "ingest_shipment_feed",
    "timestamp_parse_audit",
    "validate_shipment_feed",
]


def incremental_feed_ingest(
    spark,
    feed: DataFrame,
    state_dir: str,
    exports_per_batch: int | None = None,
    max_batches: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Ingest only feed rows not yet processed; returns the (typed, quarantine) tables so far.

    Units of work are exports (copies of a feed row share its export, so
    de-duplication stays exact within a batch).  The ledger records how many
    distinct rows of each export were taken in; an export that has grown since
    is opened again for its new rows.  The list of pending export ids, one per
    daily export, is the only thing brought to the driver.

    Every batch costs a scan of the feed, several Spark jobs and new files,
    however few rows it holds.  By default a batch is therefore a week of
    exports or an eighth of the backlog, whichever is more: a stop loses at
    most that much work, and the number of batches stays bounded however long
    the backlog is.  ``exports_per_batch`` sets another size, and
    ``max_batches`` bounds one run, so a caller can spread a large backlog
    over several runs.
    """
    from lastmile.plans.ledger import Ledger, chunks, new_batch_id
    from lastmile.sources.feed import decode_feed, quarantine_rows, typed_rows

    ledger = Ledger(spark, state_dir, "export_id bigint, feed_rows bigint")
    typed_schema = typed_rows(decode_feed(feed)).schema
    quarantine_schema = quarantine_rows(decode_feed(feed)).schema

    def tables() -> tuple[DataFrame, DataFrame]:
        return (
            ledger.read_committed(f"{state_dir}/typed", typed_schema),
            ledger.read_committed(f"{state_dir}/quarantine", quarantine_schema),
        )

    row_counts = F.count_distinct("feed_row_id").alias("feed_rows")
    taken = ledger.done().groupBy("export_id").agg(F.sum("feed_rows").alias("taken"))
    pending = feed.groupBy("export_id").agg(row_counts).join(taken, "export_id", "left")
    pending = pending.where(F.col("export_id").isNotNull() & (F.col("feed_rows") > F.coalesce("taken", F.lit(0))))
    pending = pending.orderBy("export_id").collect()
    size = exports_per_batch or max(EXPORTS_PER_BATCH, math.ceil(len(pending) / BACKLOG_BATCHES))
    for n, batch in enumerate(chunks(pending, size)):
        if max_batches is not None and n >= max_batches:
            break
        batch_id = new_batch_id()
        part = _of_exports(feed, [row.export_id for row in batch])
        grown = [row.export_id for row in batch if row.taken]
        if grown:
            known = [_of_exports(t, grown).select("feed_row_id") for t in tables()]
            part = part.join(known[0].union(known[1]), "feed_row_id", "left_anti")
        decoded = decode_feed(part).persist()
        try:
            typed_rows(decoded).write.mode("errorifexists").parquet(f"{state_dir}/typed/batch_id={batch_id}")
            quarantine_rows(decoded).write.mode("errorifexists").parquet(f"{state_dir}/quarantine/batch_id={batch_id}")
            # Decoded rows are distinct, so counting them needs no second look at the feed.
            ledger.commit(decoded.groupBy("export_id").agg(F.count("feed_row_id").alias("feed_rows")), batch_id)
        finally:
            decoded.unpersist()
    return tables()


def _of_exports(rows: DataFrame, export_ids: list) -> DataFrame:
    """The rows of some exports, given in ascending order; their range lets the scan skip other files."""
    wanted = rows.sparkSession.createDataFrame([(e,) for e in export_ids], rows.select("export_id").schema)
    in_range = rows.where(F.col("export_id").between(export_ids[0], export_ids[-1]))
    return in_range.join(F.broadcast(wanted), "export_id", "left_semi")
