"""Approximate aggregates against exact answers; the model and forecast against held-out data and brute force."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lastmile.plans import approx, models, quality
from lastmile.sources.tables import read_table


def test_distinct_driver_estimates_within_five_percent(spark, sf001):
    ships = read_table(spark, sf001, "shipments")
    est = {(r.hub, r.activity_date): r.drivers_estimate for r in approx.approx_drivers_per_hub_day(ships).collect()}
    exact = (
        ships.where(F.col("hub").isNotNull() & F.col("latest_ofd_at").isNotNull())
        .groupBy("hub", F.to_date("latest_ofd_at").alias("d"))
        .agg(F.count_distinct("driver").alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for row in exact:
        assert abs(est[(row.hub, row.d)] - row.n) <= 0.05 * row.n


def test_turnaround_quantiles_are_rank_bounded(spark, sf001):
    ships = read_table(spark, sf001, "shipments")
    hours = quality.turnaround_hours(ships).toPandas()
    for row in approx.approx_turnaround_quantiles(ships).collect():
        values = sorted(hours.loc[hours.hub == row.hub, "hours"])
        n = len(values)
        assert row.shipments == n
        for q, got in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_top_customers(spark, sf001):
    ships = read_table(spark, sf001, "shipments")
    counts = ships.where(F.col("customer").isNotNull()).groupBy("customer").count().toPandas()
    counts = counts.sort_values(["count", "customer"], ascending=[False, True])
    got = approx.approx_top_customers(ships).toPandas()
    assert len(got) == 20
    twentieth = counts["count"].iloc[19]
    true = dict(zip(counts.customer, counts["count"]))
    for customer, estimate in zip(got.customer, got.rows_estimate):
        assert abs(estimate - true[customer]) <= 0.01 * true[customer]
        assert true[customer] >= twentieth * 0.99


def test_failure_model_is_calibrated_on_held_out_data(spark, sf001):
    features = models.attempt_features(read_table(spark, sf001, "shipments"))
    m = models.held_out_metrics(features)
    assert abs(m["mean_predicted"] - m["observed_rate"]) < 0.03
    assert m["model_log_loss"] <= m["base_log_loss"] * 1.02
    assert 0.0 <= m["auc"] <= 1.0


def test_failure_scores_cover_shipments_out_for_delivery(spark, sf001):
    ships = read_table(spark, sf001, "shipments")
    scores = models.failed_attempt_scores(ships)
    live = ships.where(F.col("status") == "Out-For-Delivery").where(F.col("first_ofd_at").isNotNull())
    assert scores.count() == live.select("shipment_id").distinct().count()
    bounds = scores.agg(F.min("fail_probability"), F.max("fail_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_forecast_matches_brute_force(spark, sf001):
    ships = read_table(spark, sf001, "shipments")
    slots = read_table(spark, sf001, "time_slots")
    end = date(2026, 3, 16)
    got = models.dispatch_volume_forecast(ships, slots, end).toPandas()

    start = end - timedelta(days=27)
    rows = ships.select("hub", "first_ofd_at").where(F.col("hub").isNotNull() & F.col("first_ofd_at").isNotNull()).toPandas()
    rows["d"] = rows.first_ofd_at.dt.date
    rows = rows[(rows.d >= start) & (rows.d <= end)]
    per_day = rows.groupby("d").size()
    regular = set(per_day[per_day >= per_day.max() / 10].index)
    slot_rows = slots.toPandas()
    target = end + timedelta(days=1)
    expected = {}
    for hub in rows.hub.unique():
        for s in slot_rows.itertuples():
            in_slot = rows[(rows.hub == hub) & (rows.first_ofd_at.dt.hour >= s.start_hour) & (rows.first_ofd_at.dt.hour < s.end_hour)]
            daily = in_slot.groupby("d").size()
            days = [d for d in (start + timedelta(days=i) for i in range(28)) if d in regular]
            series = pd.Series([daily.get(d, 0) for d in days], index=days)
            recent = series[[d > end - timedelta(days=7) for d in days]].mean()
            weekday = series[[d.weekday() == target.weekday() for d in days]].mean()
            expected[(hub, s.time_bucket)] = 0.5 * recent + 0.5 * weekday
    assert len(got) == len(expected)
    for row in got.itertuples():
        assert abs(row.forecast_orders - expected[(row.hub, row.time_bucket)]) < 1e-9
        assert row.forecast_date == target


@pytest.mark.parametrize(("changed", "expected"), [({}, (6 * 20 / 7 + 1) / 2), ({date(2026, 3, 11): 500}, ((5 * 20 + 500) / 7 + 1) / 2)])
def test_forecast_counts_quiet_days_and_ordinary_days_beside_a_peak(spark, changed, expected):
    """20 dispatches a day from Monday 2 March on; Sundays have one or none, and the days before a stray one."""
    end = date(2026, 3, 14)
    per_day = {date(2026, 2, 20) + timedelta(days=i): 1 for i in range(10)}
    per_day |= {date(2026, 3, d): 20 for d in range(2, 15)} | {date(2026, 3, 1): 2, date(2026, 3, 8): 0} | changed
    rows = [("A", datetime(d.year, d.month, d.day, 9)) for d, n in per_day.items() for _ in range(n)]
    ships = spark.createDataFrame(rows, "hub string, first_ofd_at timestamp_ntz")
    slots = spark.createDataFrame([(1, "day", 0, 24)], "bucket_order int, time_bucket string, start_hour int, end_hour int")
    (row,) = models.dispatch_volume_forecast(ships, slots, end).collect()
    assert (row.hub, row.forecast_date) == ("A", date(2026, 3, 15))
    assert row.forecast_orders == pytest.approx(expected)


def test_forecast_is_close_to_the_days_that_followed(spark, sf001):
    """The total of each forecast day lies near the real one; one day alone may be off by chance."""
    ships = read_table(spark, sf001, "shipments")
    slots = read_table(spark, sf001, "time_slots")
    real, said = 0, 0
    for day in (17, 20, 24):
        target = date(2026, 3, day)
        forecast = models.dispatch_volume_forecast(ships, slots, target - timedelta(days=1))
        total = forecast.agg(F.sum("forecast_orders")).first()[0]
        count = ships.where((F.to_date("first_ofd_at") == F.lit(target)) & F.col("hub").isNotNull()).count()
        assert abs(total - count) < 0.2 * count
        real, said = real + count, said + total
    assert abs(said - real) < 0.1 * real
