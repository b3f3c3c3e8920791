"""Arrival forecasts: close to what happened, later where deliveries take longer, and blind to what comes later."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lastmile import config, jobs
from lastmile.functions.dates import seconds_between
from lastmile.plans.eta import delivery_eta
from lastmile.sources.tables import read_table

from compare import canonical

SCHEMA = "shipment_id long, status string, hub string, first_ofd_at timestamp_ntz, delivered_at timestamp_ntz"


def test_error_stays_near_that_of_the_overall_median(spark, sf001):
    ships = read_table(spark, sf001, "shipments").distinct()
    finished = ships.where("status = 'Delivered' and delivered_at >= first_ofd_at").select("shipment_id", "first_ofd_at", "delivered_at")
    until = F.lit(config.ETA_KNOWN_UNTIL).cast("timestamp_ntz")
    hours = finished.withColumn("hours", seconds_between("first_ofd_at", "delivered_at") / 3600)
    usual = hours.where(F.col("delivered_at") < until).agg(F.median("hours")).first()[0]
    found = jobs.delivery_eta_model(spark, sf001)
    assert found.count() == ships.where(F.col("first_ofd_at") >= until).count()
    assert found.where("predicted_at is null or predicted_at < first_ofd_at").isEmpty()
    both = found.drop("first_ofd_at").join(hours, "shipment_id").withColumn("said", seconds_between("first_ofd_at", "predicted_at") / 3600)
    error, plain = both.agg(F.avg(F.abs(F.col("said") - F.col("hours"))), F.avg(F.abs(F.col("hours") - usual))).first()
    assert error <= 1.02 * plain


def test_slow_hubs_and_hours_get_later_times_and_the_future_stays_unseen(spark):
    rng, start, rows = random.Random(1), datetime(2024, 1, 1), []
    for i in range(4000):
        hub, sent = rng.choice("ABC"), start + timedelta(days=i % 20, hours=rng.choice([8, 18]))
        took = 3 + 5 * (hub == "B") + 4 * (sent.hour == 18) + rng.random()
        rows.append((i, "Delivered", hub, sent, sent + timedelta(hours=took)))
    rows += [(9000, "At-Hub", "new", start + timedelta(days=15, hours=8), None), (9001, "Lost", None, start + timedelta(days=15, hours=18), None)]
    until = "2024-01-15 00:00:00"
    ships = spark.createDataFrame([*rows, *rows[-50:]], SCHEMA)
    found = {r.shipment_id: r for r in delivery_eta(ships, until).collect()}
    assert set(found) == {r[0] for r in rows if r[3] >= datetime(2024, 1, 15)}
    wait = lambda i: (found[i].predicted_at - found[i].first_ofd_at) / timedelta(hours=1)
    for i, _, hub, sent, arrived in rows:
        if i in found and arrived:
            assert abs(found[i].predicted_at - arrived) < timedelta(hours=1.2), (hub, sent)
    assert wait(9001) > wait(9000) + 2

    later = F.col("first_ofd_at") >= F.lit(until).cast("timestamp_ntz")
    changed = ships.withColumns({"delivered_at": F.when(~later, F.col("delivered_at")), "status": F.when(later, "x").otherwise(F.col("status"))})
    assert canonical(delivery_eta(changed, until).collect()) == canonical(found.values())


def test_without_past_deliveries_no_time_is_given(spark):
    ships = spark.createDataFrame([(1, "Delivered", "A", datetime(2024, 1, 2), datetime(2024, 1, 3))], SCHEMA)
    assert [tuple(r) for r in delivery_eta(ships, "2024-01-01 00:00:00").collect()] == [(1, datetime(2024, 1, 2), None)]
    assert delivery_eta(ships.limit(0), "2024-01-01 00:00:00").isEmpty()
