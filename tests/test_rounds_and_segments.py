"""Dispatch rounds, changes in failed attempts, and restated scorecards: their laws, and plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lastmile import config, jobs
from lastmile.plans import restated
from lastmile.plans.restated import restated_hub_summaries
from lastmile.plans.rounds import dispatch_plan
from lastmile.plans.segments import SEGMENT_COLUMNS
from lastmile.sources.tables import read_table

from compare import assert_rows_close


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def check_rounds(plan: list, crews: dict[str, set]) -> None:
    """Even loads, few shared postcodes, and no driver from another hub."""
    by_hub = defaultdict(list)
    for r in plan:
        by_hub[r.hub].append(r)
    for hub, rows in by_hub.items():
        crew = crews.get(hub)
        if not crew:
            assert {r.driver for r in rows} == {None}
            continue
        loads = Counter({driver: 0 for driver in crew})
        loads.update(r.driver for r in rows)
        assert set(loads) == crew and max(loads.values()) - min(loads.values()) <= 1
        assert len({(r.driver, r.postcode) for r in rows}) <= len({r.postcode for r in rows}) + len(crew) - 1


def test_every_waiting_shipment_has_a_round(spark, folder, scratch_dir):
    conformed = jobs.conform_shipments(spark, folder, out_dir=f"{scratch_dir}/out").collect()
    deliveries = defaultdict(Counter)
    for r in conformed:
        if r.hub is not None and r.driver is not None and r.latest_ofd_at and r.latest_ofd_at.date() == config.LAST_FULL_DAY:
            deliveries[r.driver][r.hub] += r.delivered_at is not None
    crews = defaultdict(set)
    for driver, hubs in deliveries.items():
        crews[min(hubs, key=lambda h: (-hubs[h], h.encode()))].add(driver)

    plan = jobs.dispatch_plan(spark, folder).collect()
    postcode = lambda address: (re.findall(r"PIN ([0-9]+)", address or "") or [None])[0]
    waiting = [(r.shipment_id, r.hub, postcode(r.drop_address)) for r in conformed if r.hub is not None and r.status in config.BACKLOG_STATUSES]
    assert sorted((r.shipment_id, r.hub) for r in plan) == sorted(w[:2] for w in waiting)
    assert {r.shipment_id: r.postcode for r in plan} == {w[0]: w[2] for w in waiting}
    check_rounds(plan, crews)


@pytest.mark.parametrize("parts", [1, 7])
@pytest.mark.parametrize("drivers", [0, 1, 3, 40])
def test_rounds_of_one_postcode_or_many(spark, drivers, parts):
    # Made-up hub: most shipments have no postcode, a few have one of their own.
    waiting = spark.range(30).select(
        F.col("id").alias("shipment_id"), F.lit("H").alias("hub"), F.lit("At-Hub").alias("status"), F.lit(None).cast("string").alias("driver"),
        F.when(F.col("id") % 4 == 0, F.concat(F.lit("1 Road, PIN "), F.col("id"))).alias("drop_address"),
        F.lit(None).cast("timestamp_ntz").alias("latest_ofd_at"), F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
    )
    out = spark.range(100, 100 + drivers).select(
        F.col("id"), F.lit("H"), F.lit("Delivered"), F.concat(F.lit("d"), F.col("id")), F.lit(None), F.expr("TIMESTAMP_NTZ'2024-01-15 09:00:00'"), F.lit(None)
    )
    plan = dispatch_plan(waiting.union(out), date(2024, 1, 15), parts).collect()
    assert len(plan) == 30
    check_rounds(plan, {"H": {f"d{i}" for i in range(100, 100 + drivers)}})


def test_segments_explain_the_whole_change(spark, folder, scratch_dir):
    counts, whole = defaultdict(lambda: [0, 0, 0, 0]), [0, 0]
    for r in jobs.conform_shipments(spark, folder, out_dir=f"{scratch_dir}/out").collect():
        for i, (first, last) in enumerate((config.EARLIER_WEEK, config.LATER_WEEK)):
            within = lambda t: t is not None and first <= t.date() <= last
            failed = int(within(r.unable_at))
            attempts = failed + (r.status == "Delivered" and within(r.delivered_at))
            whole[i] += attempts
            for fixed in (f for n in range(4) for f in combinations(SEGMENT_COLUMNS, n)):
                if attempts:
                    segment = counts["+".join(fixed), *[r[c] if c in fixed else None for c in SEGMENT_COLUMNS]]
                    segment[2 * i] += failed
                    segment[2 * i + 1] += attempts
    share = lambda n, i: n / whole[i] if whole[i] else 0.0
    expected = [(*key, *n, share(n[2], 1) - share(n[0], 0)) for key, n in counts.items()]
    found = jobs.failed_attempt_change_by_segment(spark, folder).collect()
    assert_rows_close(found, expected)
    effects = defaultdict(float)
    for r in found:
        effects[r.fixed_by] += r.effect
    assert effects == pytest.approx({fixed: effects[""] for fixed in effects})


def test_records_that_arrive_at_once_change_no_scorecard(spark, folder):
    updates = read_table(spark, folder, "shipment_updates")
    span = config.ACTIVITY_START, config.LAST_FULL_DAY
    assert restated_hub_summaries(updates.withColumn("received_at", F.col("updated_at")), *span).isEmpty()
    assert not restated_hub_summaries(updates, *span).isEmpty()


def made_up_updates(spark, rows):
    columns = "update_id long, shipment_id long, change_type string, status string, hub string, driver string, vehicle_model string, customer string, "
    columns += ", ".join(f"{c} string" for c in ("picked_at", "first_ofd_at", "latest_ofd_at", "delivered_at", "unable_at", "returned_at", "last_attempted_at", "updated_at", "received_at"))
    updates = spark.createDataFrame(rows, columns)
    return updates.withColumns({c: F.col(c).cast("timestamp_ntz") for c in updates.columns if c.endswith("_at")})


def test_a_late_delivery_restates_its_day_only(spark):
    # Made-up changes: the delivery of the 2nd is known on the 4th, and one record arrives at midnight sharp.
    sent, done = "2024-01-02 08:00:00", "2024-01-02 12:00:00"
    rows = [
        (1, 1, "insert", "Out-For-Delivery", "H", "d", "Bike", "c", sent, sent, sent, None, None, None, None, sent, "2024-01-03 00:00:00"),
        (2, 1, "update", "Delivered", "H", "d", "Bike", "c", sent, sent, sent, done, None, None, done, done, "2024-01-04 09:00:00"),
    ]
    updates = made_up_updates(spark, rows + rows[1:])
    found = restated_hub_summaries(updates, date(2024, 1, 1), date(2024, 1, 5)).collect()
    assert sorted(tuple(r) for r in found) == [(date(2024, 1, 2), "H", "delivered", 0, 1), (date(2024, 1, 2), "H", "out_on_road", 1, 0)]


def test_late_records_of_deleted_homeless_and_driverless_shipments(spark):
    # Made-up changes: all happened on the 2nd or 3rd and arrived on the 4th, save for the first record of shipment 1.
    day2, day3, late = "2024-01-02 08:00:00", "2024-01-03 08:00:00", "2024-01-04 09:00:00"
    sent = lambda hub, driver: ("Out-For-Delivery", hub, driver, None, None, day2, day2, day2, None, None, None, None)
    waits = ("At-Hub", "W", None, None, None, day2, None, None, None, None, None, day2)
    rows = [
        (1, 1, "insert", *sent("H", "d"), day2, day2),
        (2, 1, "delete", *sent("H", "d"), "2024-01-02 09:00:00", late),
        (3, 2, "insert", *sent(None, "e"), day2, late),
        (4, 3, "insert", *sent("N", None), day2, late),
        (5, 4, "insert", *waits, day2, late),
        (6, 4, "delete", *waits, "2024-01-05 08:00:00", "2024-01-05 08:00:00"),
    ]
    found = restated_hub_summaries(made_up_updates(spark, rows), date(2024, 1, 1), date(2024, 1, 5)).collect()
    second = date(2024, 1, 2)
    assert sorted(tuple(r) for r in found) == [
        (second, "H", "out_on_road", 1, 0),
        (second, "H", "total_orders", 1, 0),
        (second, "H", "vehicles", 1, 0),
        (second, "N", "out_on_road", 0, 1),
        (second, "N", "total_orders", 0, 1),
        (date(2024, 1, 3), "W", "backlog", 0, 1),
    ]


def test_restating_reads_few_columns_and_orders_the_changes_once(spark, folder, capsys, monkeypatch):
    kept = []
    figures = restated.changed_figures
    monkeypatch.setattr(restated, "changed_figures", lambda states, *span: kept.append(states.is_cached) or figures(states, *span))
    jobs.restated_hub_summaries(spark, folder)
    assert kept == [True]
    capsys.readouterr()
    restated.state_days(read_table(spark, folder, "shipment_updates"), config.ACTIVITY_START, config.LAST_FULL_DAY).explain()
    plan = capsys.readouterr().out
    assert "hub" in plan and "customer" not in plan and "vehicle_model" not in plan
