"""Order-insensitive comparison of Spark results with DuckDB answers."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ("shipments", "hubs", "shippers", "sla_targets", "time_slots", "run_requests", "shipment_updates", "shipment_feed")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=_key)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    """Same columns and the same multiset of rows; doubles equal up to summation-order noise."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = canonical(tuple(r) for r in spark_df.collect())
    want = canonical(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def assert_rows_close(got_rows, want_rows) -> None:
    """Same multiset of rows; doubles equal up to summation-order noise."""
    got, want = canonical(got_rows), canonical(want_rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
