"""State history and overdue alerts over several runs, with late records, deletes and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from lastmile.plans import feed as feed_plans
from lastmile.plans.changes import snapshot_as_of
from lastmile.plans.ledger import new_batch_id
from lastmile.plans.paths import frequent_status_paths
from lastmile.plans.report_sql import report_sql
from lastmile.sources.tables import read_table
from lastmile.streaming import history
from lastmile.streaming.alerts import stream_sla_alerts
from lastmile.streaming.versions import VersionedTable

from compare import assert_same, canonical

UPDATES = (
    "update_id long, shipment_id long, change_type string, status string, hub string, driver string, vehicle_model string, "
    "customer string, picked_at timestamp_ntz, first_ofd_at timestamp_ntz, latest_ofd_at timestamp_ntz, delivered_at timestamp_ntz, "
    "unable_at timestamp_ntz, returned_at timestamp_ntz, last_attempted_at timestamp_ntz, updated_at timestamp_ntz, received_at timestamp_ntz"
)


def at(hour: float) -> datetime:
    return datetime(2024, 1, 15, int(hour), round(hour % 1 * 60))


def update(number: int, shipment: int, hour: float, status: str, change: str = "update", delivered: float | None = None, customer: str = "c") -> tuple:
    """A made-up change record; records arrive in the order of their numbers."""
    none = [None] * 3
    return (number, shipment, change, status, "A", "d", "Bike", customer, at(1), None, None, at(delivered) if delivered else None, *none, at(hour), at(number))


def test_history_grows_to_what_one_full_build_gives(spark, sf0001, scratch_dir):
    updates = read_table(spark, sf0001, "shipment_updates")
    target, state = f"{scratch_dir}/shipment_updates.parquet", f"{scratch_dir}/state"
    cut = updates.approxQuantile("update_id", [0.5], 0.0)[0]
    # The second run brings earlier changes too, and records that the first one had.
    updates.where((F.col("update_id") > cut) | (F.col("update_id") % 3 == 0)).repartition(3).write.parquet(target)
    history.shipment_state_history(spark, scratch_dir, state, files_per_trigger=1)
    updates.where(f"update_id <= {cut + 50}").repartition(2).write.mode("append").parquet(target)
    # A run that stopped before it was complete left rows that no reader may see.
    history.state_periods(updates.limit(5).select(*history.UPDATE_COLUMNS)).write.parquet(f"{state}/rows/batch_id={new_batch_id()}")
    found = history.shipment_state_history(spark, scratch_dir, state, files_per_trigger=1)
    assert_same(found, sf0001, report_sql("shipment_state_history"))
    assert canonical(history.shipment_state_history(spark, scratch_dir, state).collect()) == canonical(found.collect())
    for instant in ("2026-03-10 00:00:00", "2026-03-20 13:30:00"):
        held = found.where(f"valid_from <= timestamp_ntz'{instant}' and (valid_to is null or valid_to > timestamp_ntz'{instant}')")
        snapshot = snapshot_as_of(updates, instant)
        assert canonical(held.drop("valid_from", "valid_to").collect()) == canonical(snapshot.drop("updated_at").collect())


@pytest.mark.parametrize("complete_every", [1, 2, 20])
def test_periods_around_deletes_ties_and_late_records(spark, scratch_dir, complete_every):
    batches = [
        [update(1, 7, 1, "Picked", "insert"), update(2, 7, 5, "Delivered"), update(3, 8, 2, "Picked", "insert")],
        [update(4, 7, 3, "At-Hub"), update(5, 7, 5, "Returned"), update(5, 7, 5, "Returned")],
        [update(6, 7, 4, "Cancelled", "delete")],
    ]
    table = history.history_table(scratch_dir, complete_every)
    for version, rows in enumerate(batches):
        for _ in range(2):  # Spark may repeat a batch after a stop.
            table.take_in(spark.createDataFrame(rows, UPDATES), version)
    rows = table.current(spark.createDataFrame([], UPDATES)).where("change_type <> 'delete'").collect()
    assert sorted((r.shipment_id, r.status, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in rows) == [
        (7, "At-Hub", 3, 4), (7, "Picked", 1, 3), (7, "Returned", 5, None), (8, "Picked", 2, None)
    ]


def test_newer_batches_replace_whole_keys_and_a_missing_key_is_one_too(spark, scratch_dir):
    # Made-up readings: only the missing key comes in every batch.
    table = VersionedTable(scratch_dir, "k", ["k", "n"], lambda rows: rows.distinct())
    batches = [[("a", 1), ("b", 1), (None, 1)], [(None, 2), ("c", 2)], [("d", 3), (None, 3), (None, 3)]]
    for version, rows in enumerate(batches):
        table.take_in(spark.createDataFrame(rows, "k string, n int"), version)
    found = table.current(spark.createDataFrame([], "k string, n int")).collect()
    assert sorted((r.k or "", r.n) for r in found) == [("", 3), ("a", 1), ("b", 1), ("c", 2), ("d", 3)]


def test_a_complete_batch_is_read_without_a_shuffle(spark, scratch_dir, capsys):
    table = history.history_table(scratch_dir)
    table.take_in(spark.createDataFrame([update(1, 7, 1, "Picked", "insert")], UPDATES), 0)
    capsys.readouterr()
    table.current(spark.createDataFrame([], UPDATES)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_export_records_are_shuffled_once_and_copies_are_no_change(spark, capsys):
    # Made-up records of one shipment: two equal ones, a new status, and a text that goes missing; all come twice.
    columns = "shipment_id long, feed_row_id long, export_id long, record_no long, exported_at timestamp_ntz, "
    columns += ", ".join(f"{c} string" for c in history.COMPARED)
    rest = [None] * (len(history.COMPARED) - 2)
    rows = [(7, n, n, 1, at(n), text, text, *rest) for n, text in enumerate(["x", "x", "y", None], 1)]
    found = history.record_changes(spark.createDataFrame(rows + rows, columns))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    first_two = history.COMPARED[:2]
    assert [(r.feed_row_id, r.change, r.changed) for r in sorted(found.collect(), key=lambda r: r.feed_row_id)] == [
        (1, "new", []), (2, None, []), (3, "changed", first_two), (4, "changed", first_two)
    ]


def test_a_late_record_joins_two_sessions(spark, scratch_dir):
    target, state = f"{scratch_dir}/shipment_updates.parquet", f"{scratch_dir}/state"

    def sessions(*rows: tuple) -> list[tuple]:
        spark.createDataFrame(rows, UPDATES).write.mode("append").parquet(target)
        found = history.stream_driver_sessions(spark, scratch_dir, state).collect()
        return sorted((r.session_start.hour, r.session_end.hour, r.shipments, r.delivered, r.unable) for r in found)

    first = update(1, 1, 3, "Delivered", delivered=3), update(2, 2, 8, "Delivered", delivered=8), update(3, 3, 12, "Delivered", delivered=12)
    # Four hours apart are two sessions, anything less is one.
    assert sessions(*first) == [(3, 3, 1, 1, 0), (8, 8, 1, 1, 0), (12, 12, 1, 1, 0)]
    assert sessions(update(4, 2, 6, "Delivered", delivered=6), first[0]) == [(3, 8, 2, 2, 0), (12, 12, 1, 1, 0)]


def test_export_changes_over_two_runs(spark, sf0001, scratch_dir):
    feed = read_table(spark, sf0001, "shipment_feed")
    target, state = f"{scratch_dir}/shipment_feed.parquet", f"{scratch_dir}/state"
    # Exports arrive out of order, some rows twice.
    feed.where("export_id % 3 <> 0").repartition(2).write.parquet(target)
    history.export_changes(spark, scratch_dir, state)
    feed.where("export_id % 3 = 0 or record_no < 5").write.mode("append").parquet(target)
    found = history.export_changes(spark, scratch_dir, state)
    assert found.columns[:5] == ["feed_row_id", "export_id", "shipment_id", "change", "changed"]

    when = {r.feed_row_id: (r.exported_at, r.export_id, r.record_no, r.feed_row_id) for r in feed.drop("body").collect()}
    typed = feed_plans.ingest_shipment_feed(feed).where("shipment_id is not null").collect()
    expected, last = [], {}
    for r in sorted(typed, key=lambda r: when[r.feed_row_id]):
        before, now = last.get(r.shipment_id), r.asDict()
        changed = sorted(c for c in history.COMPARED if before and before[c] != now[c])
        if changed or not before:
            expected.append((r.feed_row_id, r.export_id, r.shipment_id, "changed" if before else "new", changed, *r[3:]))
        last[r.shipment_id] = now
    assert canonical(found.collect()) == canonical(expected)


@pytest.mark.parametrize("percent", [1, 20])
def test_frequent_paths_equal_all_subsequences(spark, sf0001, odd_dir, percent):
    for folder in (sf0001, odd_dir):
        updates = read_table(spark, folder, "shipment_updates")
        own: dict[int, dict] = {}
        for r in sorted(updates.collect(), key=lambda r: (r.received_at, r.update_id)):
            own.setdefault(r.shipment_id, {})[r.updated_at] = r.status
        followers, delivered = Counter(), Counter()
        for states in own.values():
            course = [status for status, _ in groupby(states[t] for t in sorted(states))]
            paths = {path for n in range(1, len(course) + 1) for path in combinations(course, n)}
            followers.update(paths)
            delivered.update(paths if course[-1] == "Delivered" else ())
        expected = [(p, n, n / len(own), delivered[p]) for p, n in followers.items() if 100 * n >= percent * len(own)]
        assert canonical(frequent_status_paths(updates, percent).collect()) == canonical(expected)


def test_alerts_come_with_the_clock_and_go_with_late_records(spark, scratch_dir):
    shippers = spark.createDataFrame([("c", "x"), ("free", None)], "shipper_name string, segment string")
    targets = spark.createDataFrame([("x", 4), ("x", 9)], "segment string, allowed_hours int")
    target, state = f"{scratch_dir}/shipment_updates.parquet", f"{scratch_dir}/state"

    def run(rows: list[tuple], hour: float) -> list[int]:
        if rows:
            spark.createDataFrame(rows, UPDATES).write.mode("append").parquet(target)
        alerts = stream_sla_alerts(spark, scratch_dir, shippers, targets, state, at(hour).isoformat(sep=" "))
        return sorted(r.shipment_id for r in alerts.collect())

    # All were picked up at one o'clock and are due at five.
    first = [update(i, i, 2, "Out-For-Delivery", "insert") for i in range(1, 5)] + [update(5, 5, 2, "Picked", customer="free"), update(6, 6, 3, "Cancelled")]
    assert run(first, 4) == []
    assert run([], 5) == [1, 2, 3, 4]
    assert run([], 5) == [1, 2, 3, 4]
    # One was delivered in time after all, one too late, and one is deleted.
    assert run([update(7, 1, 4.5, "Delivered", delivered=4.5), update(8, 2, 6, "Delivered", delivered=6), update(9, 3, 6, "Lost", "delete")], 7) == [2, 4]
    log = spark.read.parquet(f"{state}/alerts").collect()
    assert sorted((r.run, r.shipment_id, r.open) for r in log) == [
        (1, 1, True), (1, 2, True), (1, 3, True), (1, 4, True), (2, 1, False), (2, 2, True), (2, 3, False)
    ]
