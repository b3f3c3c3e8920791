"""Generic operators on small made-up frames, odd rows (NULL keys, ties, empties) included."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lastmile.functions import day_cutoff, row_total, safe_ratio
from lastmile.functions.timestamps import parse_timestamp_strict
from lastmile.operators import (
    append_grand_total,
    argmax_per_group,
    column_totals,
    count_distinct,
    count_present,
    count_rows,
    count_where,
    cross_grid,
    densify,
    fill_zero,
    filter_before,
    filter_equals,
    filter_in,
    filter_on_date,
    left_enrich,
    order_by_domain,
    outer_combine,
    pivot_wide,
    project_columns,
    share_of_total,
    sort_by_measure,
    sum_by,
    top_n_per_group,
)
from lastmile.sources.files import InputError, scan_json_records, validate_input, write_csv


@pytest.fixture(scope="module")
def df(spark):
    rows = [
        ("A", "d1", "x", 1, datetime(2024, 1, 15, 9)),
        ("A", "d1", "y", 2, datetime(2024, 1, 15, 23, 59)),
        ("A", "d2", None, 3, datetime(2024, 1, 16, 0)),
        ("B", "d3", "x", None, None),
        (None, "d4", "x", 5, datetime(2024, 1, 15, 1)),
        ("B", "d3", "x", None, None),
    ]
    return spark.createDataFrame(rows, "hub string, driver string, tag string, n int, ts timestamp_ntz")


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_filters(df):
    assert rows(filter_on_date(df, "ts", date(2024, 1, 15)).select("driver")) == [("d1",), ("d1",), ("d4",)]
    assert rows(filter_equals(df, hub="A", driver="d1").select("n")) == [(1,), (2,)]
    assert rows(filter_in(df, "tag", ["y"]).select("driver")) == [("d1",)]
    cutoff = day_cutoff(date(2024, 1, 15), 10)
    assert rows(filter_before(df, "ts", cutoff).select("driver")) == [("d1",), ("d4",)]
    assert project_columns(df, {"driver": "who", "hub": "where"}).columns == ["who", "where"]
    assert rows(fill_zero(df.where(F.col("hub") == "B"), ["n"]).select("n")) == [(0,), (0,)]


def test_aggregates_drop_null_keys(df):
    assert rows(count_rows(df, ["hub"])) == [("A", 3), ("B", 2)]
    assert rows(count_present(df, ["hub"], {"with_ts": "ts"})) == [("A", 3), ("B", 0)]
    assert rows(count_where(df, ["hub"], {"big": F.col("n") > 1})) == [("A", 2), ("B", 0)]
    assert rows(count_distinct(df, ["hub"], "tag", "tags")) == [("A", 2), ("B", 1)]
    assert rows(sum_by(df, ["hub"], "n")) == [("A", 6), ("B", None)]
    assert rows(column_totals(df.limit(0), ["n"])) == [(0,)]


def test_argmax_ties_go_to_smallest(spark):
    counts = spark.createDataFrame(
        [("d1", "B", 2), ("d1", "A", 2), ("d1", "C", 1), ("d2", "Z", 0)], "driver string, hub string, deliveries long"
    )
    assert rows(argmax_per_group(counts, ["driver"], "deliveries", ["hub"])) == [("d1", "A", 2), ("d2", "Z", 0)]
    ranked = top_n_per_group(counts, ["driver"], [F.col("deliveries").desc(), F.col("hub")], 2)
    assert rows(ranked.select("driver", "hub", "rank")) == [("d1", "A", 1), ("d1", "B", 2), ("d2", "Z", 1)]


def test_joins_grid_and_pivot(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2)], "hub string, bikes long")
    right = spark.createDataFrame([("B", 5), ("C", 6)], "hub string, autos long")
    assert rows(left_enrich(left, right, ["hub"])) == [("A", 1, None), ("B", 2, 5)]
    assert rows(outer_combine(left, right, ["hub"])) == [("A", 1, None), ("B", 2, 5), ("C", None, 6)]
    slots = spark.createDataFrame([(2, "late", 12, 24), (1, "early", 0, 12)], "bucket_order int, time_bucket string, start_hour int, end_hour int")
    grid = cross_grid(spark.createDataFrame([("A",), ("B",)], "hub string"), slots)
    assert rows(grid) == [("A", 1, "early"), ("A", 2, "late"), ("B", 1, "early"), ("B", 2, "late")]
    counts = spark.createDataFrame([("A", 2, "late", 4), ("Q", 1, "early", 9)], "hub string, bucket_order int, time_bucket string, orders long")
    dense = densify(counts, grid, ["hub", "bucket_order", "time_bucket"], "orders")
    assert rows(dense.select("hub", "time_bucket", "orders")) == [("A", "early", 0), ("A", "late", 4), ("B", "early", 0), ("B", "late", 0)]
    wide = pivot_wide(dense, "hub", "time_bucket", "orders", ["early", "late"])
    assert rows(wide) == [("A", 0, 4), ("B", 0, 0)]


def test_totals_shares_and_orders(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 0)], "k string, m long")
    total = append_grand_total(df, {"k": "Grand Total"}, ["m"])
    assert rows(total) == [("Grand Total", 4), ("a", 1), ("b", 3), ("c", 0)]
    assert rows(share_of_total(df, "m").select("k", "share")) == [("a", 25.0), ("b", 75.0), ("c", 0.0)]
    zero = spark.createDataFrame([("a", 0)], "k string, m long")
    assert rows(share_of_total(zero, "m").select("share")) == [(None,)]
    assert [r.k for r in sort_by_measure(df, "m", [F.col("k")]).collect()] == ["b", "a", "c"]
    labelled = order_by_domain(df, "k", ["c", "a", "b"])
    assert [r.k for r in labelled.collect()] == ["c", "a", "b"]
    calc = df.select(row_total("m", F.lit(None).cast("long")).alias("t"), safe_ratio("m", F.lit(0)).alias("r")).collect()
    assert all(r.t is None and r.r == 0.0 for r in calc)


def test_strict_parse_raises_on_bad_text(spark):
    # Made-up time texts, one of them deliberately invalid.
    ok = spark.createDataFrame([("2024-01-15T01:30:00+05:30",), ("",), (None,)], "v string")
    assert [r[0] for r in ok.select(parse_timestamp_strict("v")).collect()] == [datetime(2024, 1, 15, 1, 30), None, None]
    bad = spark.createDataFrame([("junk",)], "v string")
    with pytest.raises(Exception):
        bad.select(parse_timestamp_strict("v")).collect()


def test_json_scan_validation_and_csv_round_trip(spark, scratch_dir):
    # Made-up exported records, one without a Status key.
    path = os.path.join(scratch_dir, "records.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"Status": "Delivered", "Delivery Hub": "A"}\n{"Delivery Hub": "B"}\n')
    records = scan_json_records(spark, path)
    assert validate_input(records, ["Status", "Delivery Hub"]) is records
    with pytest.raises(InputError, match="available columns"):
        validate_input(records.drop("Status"), ["Status"])
    with pytest.raises(InputError):
        validate_input(records.limit(0), ["Status"], check_empty=True)
    out = os.path.join(scratch_dir, "csv")
    write_csv(records.select(F.col("Status").alias("status_col"), "Delivery Hub"), out, {"status_col": "Status Label"})
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["Status Label", "Delivery Hub"] and back.count() == 2


def test_exact_percentiles_split_a_hot_key(spark):
    import random

    import numpy as np

    from lastmile.operators.quantiles import exact_percentiles

    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]  # one key with most rows, many ties
    rows += [("cold", 2.5), ("cold", None), (None, 1.0), ("one", 7.0)]
    rows += [("mid", rng.random() * 10) for _ in range(40)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in exact_percentiles(df, "k", "v", [0.5, 0.9, 0.0, 1.0], ["p50", "p90", "p0", "p100"], partitions=7).collect()}
    assert set(got) == {"hot", "cold", "one", "mid"}
    for key in got:
        values = np.array([v for k, v in rows if k == key and v is not None])
        assert got[key].n == len(values)
        for name, p in (("p50", 50), ("p90", 90), ("p0", 0), ("p100", 100)):
            assert abs(getattr(got[key], name) - np.percentile(values, p)) < 1e-9
