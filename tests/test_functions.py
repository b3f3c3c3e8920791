"""Column functions: percentage labels, roundings, slots and time parsing."""

from __future__ import annotations

import re
from datetime import datetime

import numpy as np
from lastmile.functions import (
    parse_feed_time,
    percent_rounded,
    percent_truncated,
    round_two_places,
    share_one_decimal,
    time_bucket,
    time_bucket_order,
)
from lastmile.functions.timestamps import is_bad_time


def test_label_edges(spark):
    df = spark.createDataFrame([(2, 3), (29, 100), (29, 50), (0, 0), (1, 2), (1, 3), (1, 32), (None, 4)], "n long, d long")
    out = df.select(
        percent_truncated("n", "d").alias("t"), percent_rounded("n", "d").alias("r"), round_two_places("n", "d").alias("p")
    ).collect()
    assert [r.t for r in out] == ["66%", "28%", "57%", "0%", "50%", "33%", "3%", "0%"]
    assert [r.r for r in out][4:] == ["50.0%", "33.33%", "3.12%", "0.0%"]
    assert out[3].r == "0.0%" and out[3].p == 0.0


def test_round_two_places_edges(spark):
    df = spark.createDataFrame([(1, 8), (1, 40), (3, 40)], "n long, d long")
    assert [r[0] for r in df.select(round_two_places("n", "d")).collect()] == [0.12, 0.03, 0.07]


def test_share_edges(spark):
    df = spark.createDataFrame([(1, 16), (5, 16), (0, 0)], "n long, d long")
    assert [r[0] for r in df.select(share_one_decimal("n", "d")).collect()] == [6.2, 31.2, None]


def test_roundings_match_python_and_numpy(spark):
    """Every n/d with 0 <= n <= d <= 120 against Python's round/int and NumPy's around."""
    pairs = [(n, d) for d in range(1, 121) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        "n", "d",
        percent_truncated("n", "d").alias("t"),
        percent_rounded("n", "d").alias("r"),
        round_two_places("n", "d").alias("p"),
        share_one_decimal("n", "d").alias("s"),
    ).collect()
    for row in got:
        x = row.n / row.d
        assert row.t == f"{int(x * 100)}%"
        assert row.r == f"{round(x * 100, 2)}%"
        assert row.p == round(x, 2)
        assert row.s == float(np.around(x * 100, 1))


def test_time_buckets(spark):
    times = [datetime(2024, 1, 15, 0, 0), datetime(2024, 1, 15, 8, 59, 59), datetime(2024, 1, 15, 9, 0),
             datetime(2024, 1, 15, 23, 59, 59), None]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    out = df.select(time_bucket("ts"), time_bucket_order("ts")).collect()
    assert [tuple(r) for r in out] == [("12AM-1AM", 1), ("6AM-9AM", 7), ("9AM-11AM", 8), ("11PM-12AM", 17), (None, None)]


_FORMS = (
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"), "ymdhms"),
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(?:[+-]\d{2}:\d{2})?$"), "iso"),
    (re.compile(r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"), "dmyhm"),
)


def python_parse(text):
    """Brute-force parser of the accepted time forms."""
    if text is None:
        return None
    for pattern, kind in _FORMS:
        m = pattern.match(text)
        if not m:
            continue
        g = m.groups()
        try:
            if kind == "dmyhm":
                return datetime(int(g[2]), int(g[1]), int(g[0]), int(g[3]), int(g[4]))
            micro = int((g[6] or "0")[:6].ljust(6, "0")) if kind == "iso" else 0
            return datetime(int(g[0]), int(g[1]), int(g[2]), int(g[3]), int(g[4]), int(g[5]), micro)
        except ValueError:
            return None
    return None


def test_feed_time_parser_against_python(spark):
    # Made-up time texts, valid and deliberately broken.
    texts = [
        "2026-03-01 12:50:41", "2026-03-01T12:50:41", "2026-03-01T12:50:41.5", "2026-03-01T12:50:41.123456789",
        "2026-03-01T12:50:41+05:30", "2026-03-01T12:50:41.000000-03:00", "29/03/2026 14:43", "31/02/2026 10:00",
        "0000-00-00 00:00:00", "2026-02-29 10:00:00", "2024-02-29 10:00:00", "2026-03-01 24:00:00",
        "2026-03-01 23:60:00", "2026-03-01 23:59:60", "N/A", "--", "pending", "null", "", " 2026-03-01 12:50:41",
        "2026-03-01 12:50", "2026/03/01 12:50:41", "2026-3-1 1:2:3", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", parse_feed_time("v").alias("t"), is_bad_time("v").alias("bad")).collect()
    for row in got:
        assert row.t == python_parse(row.v), row.v
        assert row.bad == (row.v not in (None, "") and python_parse(row.v) is None), row.v


def test_on_day_is_pushed_to_the_scan(spark, sf001, capsys):
    from lastmile.functions.dates import on_day

    df = spark.read.parquet(f"{sf001}/shipments.parquet").where(on_day("delivered_at", "2026-03-16")).select("hub")
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "delivered_at" in pushed[0]
    assert "ReadSchema: struct<hub:string,delivered_at:timestamp_ntz>" in plan
