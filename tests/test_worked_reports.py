"""More reports on hand-built rows, with answers worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lastmile import config, jobs
from lastmile.functions.timestamps import parse_timestamp_lenient, parse_timestamp_strict
from lastmile.plans import drivers, hubs, quality, timeofday
from lastmile.plans.reopened import reopened_shipments
from lastmile.sources.feed import RECORD_SCHEMA
from lastmile.sources.files import scan_json_records
from lastmile.sources.records import shipments_from_records
from lastmile.sources.tables import read_table

import fixtures
from compare import canonical
from fixtures import DAY, t


@pytest.fixture(scope="module")
def ships(spark):
    return fixtures.shipments(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def by_key(df):
    return sorted(rows(df), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_drivers_of_all_hubs(ships):
    found = rows(drivers.driver_summary_all_hubs(ships, DAY))
    assert sorted(r[1:] for r in found if r[0] == "A") == sorted(rows(drivers.driver_summary(ships, DAY, "A")))
    assert sorted(r for r in found if r[0] != "A") == [
        ("B", "Grand Total", "", 2, 2, 0, 0, 0, "100%"),
        ("B", "d3", "Bike", 1, 1, 0, 0, 0, "100%"),
        ("B", "d4", "Bike", 1, 1, 0, 0, 0, "100%"),
        ("C", "Grand Total", "", 0, 0, 0, 0, 0, "0%"),
        ("X", "Grand Total", "", 1, 1, 0, 0, 0, "100%"),
        ("X", "d9", "Van", 1, 1, 0, 0, 0, "100%"),
    ]


def test_leaderboard_and_drivers_of_two_models(ships):
    assert sorted(rows(drivers.driver_leaderboard(ships, DAY, 3))) == [
        ("A", 1, "d1", 3), ("A", 2, "d3", 1), ("A", 3, "d4", 1), ("B", 1, "d3", 1), ("B", 2, "d4", 1), ("X", 1, "d9", 1)
    ]
    both = ["Auto Rickshaw", "Bike"]
    assert sorted(rows(drivers.multi_model_drivers(ships, DAY))) == [("d1", both, 4), ("d4", both, 3)]


def test_shift_spans(ships):
    found = {(r[0], r[1].day): r[2:] for r in rows(drivers.driver_shift_span(ships)) if r[0] in ("d1", "d7")}
    assert found == {
        ("d1", 14): (t("14 12:00"), t("14 18:00"), 1, 6.0),
        ("d1", 15): (t("15 08:59"), t("15 12:00"), 3, pytest.approx(3 + 1 / 60)),
        ("d7", 14): (t("14 22:00"), None, 0, None),
        ("d7", 15): (t("15 16:00"), t("15 00:00"), 1, None),
    }


def test_shipments_that_the_scorecard_counts_twice_or_leaves_out(ships):
    assert rows(hubs.multi_outcome_shipments(ships, DAY)) == [("B", 1, 1, 1)]
    assert rows(hubs.unattempted_waiting_shipments(ships, DAY)) == [("C", 1, 1)]


def test_cash_not_yet_collected(ships):
    cash = ships.withColumn("cod_amount", F.when(F.col("shipment_id") != 5, 10.0).otherwise(0.0))
    assert sorted(rows(hubs.cod_outstanding_by_hub(cash.union(cash)))) == [
        ("A", "out_for_delivery", 1, 10.0), ("B", "out_for_delivery", 1, 10.0), ("B", "waiting", 3, 30.0), ("C", "waiting", 1, 10.0)
    ]


def test_distributions_over_everything_in_the_table(spark, ships):
    slots = fixtures.time_slots(spark)
    dispatch = timeofday.dispatch_distribution_all_hubs(ships, DAY, slots)
    assert dispatch.count() == 4 * 17
    assert sorted(rows(dispatch.groupBy("hub").agg(F.sum("orders")))) == [("A", 8), ("B", 4), ("C", 0), ("X", 1)]
    assert rows(dispatch.where("hub = 'X' and orders > 0")) == [("X", "9AM-11AM", 8, 1)]
    pickups = timeofday.pickup_distribution_all_customers(ships, DAY, slots)
    assert pickups.count() == 3 * 17
    assert sorted(rows(pickups.groupBy("customer").agg(F.sum("orders")))) == [("c1", 5), ("c2", 3), ("c3", 1)]


def test_snapshot_diagnostics(spark, ships):
    changed = ships.where("shipment_id = 2").withColumn("status", F.lit(None).cast("string"))
    repeated = ships.union(ships.where("shipment_id = 1")).union(changed)
    assert sorted(rows(quality.duplicate_shipment_rows(repeated))) == [(1, 2, True), (2, 2, False)]
    assert sorted(rows(quality.lifecycle_order_violations(ships))) == [(13, ["attempt_before_pickup"]), (14, ["attempt_before_pickup"])]
    timeless = ships.where("shipment_id in (1, 4, 13)").withColumns(
        {"delivered_at": F.lit(None).cast("timestamp_ntz"), "latest_ofd_at": F.lit(None).cast("timestamp_ntz"), "status": F.replace("status", F.lit("At-Hub"), F.lit("at hub"))}
    )
    assert sorted(rows(quality.status_timestamp_mismatch(timeless))) == [
        (1, "delivered_without_time", "Delivered"), (4, "out_without_time", "Out-For-Delivery"), (13, "unknown_status", "at hub")
    ]
    unlisted = quality.unlisted_hub_activity(ships, fixtures.keys(spark, "hub_name", ["A", "B", "C", "Z"]))
    assert by_key(unlisted) == [("X", 1, t("15 07:00"), t("15 07:00")), (None, 1, t("15 07:00"), t("15 07:00"))]


def test_report_requests(spark):
    asked = lambda i, day, hub: (i, date(2024, 1, day), hub, datetime(2024, 1, 20, 10 - i))
    requests = spark.createDataFrame(
        [asked(1, 15, "A"), asked(2, 15, "A"), asked(3, 15, None), asked(4, 15, "a"), asked(5, 2, "A"), asked(6, 16, "A")],
        "request_id long, report_date date, hub string, requested_at timestamp_ntz",
    )
    audit = quality.run_request_audit(requests, fixtures.keys(spark, "hub_name", ["A", None]), date(2024, 1, 10), date(2024, 1, 16))
    assert {r.request_id: r.outcome for r in audit.collect()} == {1: "repeat", 2: "run", 3: "no_hub", 4: "unknown_hub", 5: "out_of_range", 6: "run"}


def test_reopened_shipments(spark):
    # (shipment, hour, status, change); a later row arrives later.
    changes = [
        (1, 1, "Picked", "insert"), (1, 2, "Delivered", "update"), (1, 4, "At-Hub", "update"), (1, 5, "Returned", "update"),
        (1, 3, "Delivered", "update"),  # Late, and repeats the status.
        (2, 2, "Delivered", "insert"), (2, 3, "Delivered", "delete"), (2, 4, "Picked", "insert"),
        (3, 2, "Returned", "insert"), (3, 3, "Lost", "update"), (3, 3, "Returned", "update"),  # The last to arrive counts.
        (4, 2, "Delivered", "insert"), (4, 6, "Returned", "update"), (4, 6, "Returned", "update"),
    ]
    hour = lambda h: datetime(2024, 1, 15, h)
    table = [(i, s, change, status, "A", f"d{h}", hour(h), hour(i)) for i, (s, h, status, change) in enumerate(changes)]
    updates = spark.createDataFrame(
        table + table[:3],
        "update_id long, shipment_id long, change_type string, status string, hub string, driver string, updated_at timestamp_ntz, received_at timestamp_ntz",
    )
    assert sorted(rows(reopened_shipments(updates))) == [
        (1, "A", "d2", "Delivered", hour(2), "At-Hub", hour(4)),
        (4, "A", "d2", "Delivered", hour(2), "Returned", hour(6)),
    ]


def test_times_by_a_pattern(spark):
    # The second time does not exist on the clocks of Los Angeles.
    texts = ["15.01.2024 09:30", "10.03.2024 02:30", "31.02.2024 09:30", "soon", "", None]
    table = spark.createDataFrame([(x,) for x in texts], "v string")
    known = [datetime(2024, 1, 15, 9, 30), datetime(2024, 3, 10, 2, 30)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [r[0] for r in table.select(parse_timestamp_lenient("v", "dd.MM.yyyy HH:mm")).collect()] == [*known, None, None, None, None]
        strict = parse_timestamp_strict("v", "dd.MM.yyyy HH:mm")
        assert [r[0] for r in table.where("v is null or v = '' or v < '2'").select(strict).collect()] == [*known, None, None]
        with pytest.raises(Exception, match="invalid time text: soon"):
            table.where("v = 'soon'").select(strict).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("multiline", [False, True])
def test_dashboard_from_exported_files(spark, sf0001, scratch_dir, multiline):
    """Shipments written as JSON files, in lines or as one array, give the reports of the table itself."""
    ships = read_table(spark, sf0001, "shipments").dropDuplicates(["shipment_id"])
    columns = dict(zip(RECORD_SCHEMA.fieldNames(), ["shipment_id", "awb", "status", "hub", "driver", "vehicle_model", "customer", "picked_at",
                                                    "first_ofd_at", "latest_ofd_at", "delivered_at", "unable_at", "returned_at", "last_attempted_at"], strict=True))
    texts = lambda c: F.date_format(c, "dd/MM/yyyy HH:mm:ss") if c.endswith("_at") else F.col(c)
    records = ships.select(*[texts(c).alias(key) for key, c in columns.items()])
    path = f"{scratch_dir}/records"
    if multiline:
        with open(path, "w") as file:
            json.dump([r.asDict() for r in records.collect()], file)
    else:
        records.write.json(path)
    read = shipments_from_records(scan_json_records(spark, path, RECORD_SCHEMA, multiline), "dd/MM/yyyy HH:mm:ss")
    whole = [F.date_trunc("second", c).cast("timestamp_ntz").alias(c) if c.endswith("_at") else F.col(c) for c in read.columns]
    assert canonical(read.collect()) == canonical(ships.select(*whole).collect())
    out = f"{scratch_dir}/out"
    written = jobs.dashboard_from_files(spark, path, sf0001, out_dir=out, multiline=multiline, time_format="dd/MM/yyyy HH:mm:ss")
    assert {"driver_summary", "dispatch_pivot_csv", "pickup_pivot_csv"} <= {r.report for r in written.collect()}
    expected = hubs.hub_summary(ships, config.DEFAULT_REPORT_DAY)
    assert canonical(spark.read.parquet(f"{out}/hub_summary").collect()) == canonical(expected.collect())
