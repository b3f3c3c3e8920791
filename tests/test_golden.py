"""Reports on the hand-built fixture match answers worked out by hand."""

from __future__ import annotations

import pytest

from lastmile.plans import assignment, drivers, hubs, timeofday

import fixtures
from fixtures import DAY


@pytest.fixture(scope="module")
def ships(spark):
    return fixtures.shipments(spark)


@pytest.fixture(scope="module")
def slots(spark):
    return fixtures.time_slots(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_out_on_road_by_driver(ships):
    assert sorted(rows(drivers.out_on_road_by_driver(ships, DAY, "A"))) == [("d1", 1), ("d2", 1)]


def test_vehicles_and_backlog(ships):
    assert sorted(rows(hubs.vehicles_per_hub(ships, DAY))) == [("A", 5), ("B", 2), ("X", 1)]
    assert rows(hubs.hub_backlog(ships, DAY)) == [("B", 1)]
    assert sorted(rows(hubs.vehicle_mix(ships, DAY))) == [("A", 3, 1), ("B", 0, 1)]


def test_primary_assignment_grains(ships):
    by_hub = dict((d, h) for d, h, _ in rows(assignment.primary_hub_assignment(ships, DAY)))
    assert by_hub == {"d1": "A", "d2": "A", "d3": "A", "d5": "A", "d6": "A", "d4": "B", "d7": "B", "d9": "X"}
    by_model = {d: h for d, h, _, _ in rows(assignment.primary_hub_model_assignment(ships, DAY))}
    assert by_model["d4"] == "A" and "d6" not in by_model
    conflicts = rows(assignment.grain_conflict_drivers(ships, DAY))
    assert conflicts == [("d4", "B", "A")]
    ties = {r[0]: r for r in rows(assignment.primary_hub_ties(ships, DAY))}
    assert ties["d3"] == ("d3", ["A", "B"], 1, "A")


def test_driver_summary(ships):
    assert rows(drivers.driver_summary(ships, DAY, "A")) == [
        ("d0", "Bike", 0, 0, 0, 0, 0, "0%"),
        ("d1", "Auto Rickshaw", 2, 1, 0, 0, 1, "50%"),
        ("d1", "Bike", 4, 2, 1, 0, 1, "50%"),
        ("d3", "Bike", 1, 1, 0, 0, 0, "100%"),
        ("d4", "Bike", 1, 1, 0, 0, 0, "100%"),
        ("d5", "Van", 1, 0, 0, 1, 0, "0%"),
        ("Grand Total", "", 9, 5, 1, 1, 2, "55%"),
    ]


def test_hub_summary(ships):
    assert rows(hubs.hub_summary(ships, DAY)) == [
        ("A", 5, 8, 6, 0, 0, 2, "75%", "75%", 0),
        ("B", 2, 5, 2, 1, 1, 1, "80%", "40%", 1),
        ("C", 0, 0, 0, 0, 0, 0, "0%", "0%", 0),
        ("X", 1, 1, 1, 0, 0, 0, "100%", "100%", 0),
        ("Grand Total", 8, 14, 9, 1, 1, 3, "78%", "64%", 1),
    ]


def test_vehicle_utilization(ships):
    assert rows(hubs.vehicle_utilization(ships, DAY)) == [
        ("A", 3, 1, 4, "75.0%", "25.0%", 1.5),
        ("B", 0, 1, 1, "0.0%", "100.0%", 2.0),
        ("C", None, None, None, "0.0%", "0.0%", 0.0),
        ("X", None, None, None, "0.0%", "0.0%", 0.0),
    ]


def test_time_of_day(spark, ships, slots):
    listed = fixtures.keys(spark, "hub", ["A", "B", "Z"])
    dispatch = timeofday.dispatch_distribution(ships, DAY, listed, slots)
    assert dispatch.count() == 51
    nonzero = {(h, b): n for h, b, _, n in rows(dispatch) if n}
    assert nonzero == {
        ("A", "12AM-1AM"): 1, ("A", "6AM-9AM"): 3, ("A", "9AM-11AM"): 2, ("A", "1PM-3PM"): 1, ("A", "11PM-12AM"): 1,
        ("B", "9AM-11AM"): 1, ("B", "11AM-1PM"): 1, ("B", "4PM-5PM"): 1, ("B", "9PM-11PM"): 1,
    }
    pivot = rows(timeofday.dispatch_pivot(dispatch))
    assert [r[0] for r in pivot] == ["A", "B", "Z"] and sum(pivot[2][1:]) == 0

    customers = fixtures.keys(spark, "customer", ["c1", "c2", "c9"])
    pickups = timeofday.pickup_distribution(ships, DAY, customers, slots)
    assert pickups.count() == 51
    nonzero = {(c, b): n for c, b, _, n in rows(pickups) if n}
    assert nonzero == {
        ("c1", "12AM-1AM"): 1, ("c1", "5AM-6AM"): 1, ("c1", "6AM-9AM"): 1, ("c1", "9AM-11AM"): 1, ("c1", "1PM-3PM"): 1,
        ("c2", "6AM-9AM"): 2, ("c2", "3PM-4PM"): 1,
    }
    wide = rows(timeofday.pickup_pivot(pickups))
    assert [(r[0], r[-1]) for r in wide] == [("c1", 5), ("c2", 3), ("c9", 0)]
    assert rows(timeofday.customer_share(pickups)) == [("c1", 5, 62.5), ("c2", 3, 37.5), ("c9", 0, 0.0)]
    peaks = rows(timeofday.peak_buckets(pickups))
    assert peaks[0] == ("6AM-9AM", 7, 3, 37.5)
    assert [p[0] for p in peaks[1:6]] == ["12AM-1AM", "5AM-6AM", "9AM-11AM", "1PM-3PM", "3PM-4PM"]
    assert all(p[3] == 12.5 for p in peaks[1:6]) and all(p[2:] == (0, 0.0) for p in peaks[6:])


def test_empty_input_gives_zero_totals(spark, ships):
    empty = ships.limit(0)
    assert rows(drivers.driver_summary(empty, DAY, "A")) == [("Grand Total", "", 0, 0, 0, 0, 0, "0%")]
    assert rows(hubs.hub_summary(empty, DAY)) == [("Grand Total", 0, 0, 0, 0, 0, 0, "0%", "0%", 0)]


def test_day_without_outcomes_labels_zero(ships):
    quiet = rows(hubs.hub_summary(ships, "2024-02-01"))
    assert all(r[7] == "0%" and r[8] == "0%" for r in quiet)
