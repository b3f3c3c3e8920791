"""Conformed shipments and the shipper report against plain Python over the same tables."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import pytest

from lastmile import config, jobs
from lastmile.plans import conform
from lastmile.sources.tables import read_table

from compare import assert_rows_close, canonical


def form(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold()).split())


def resolver(rows: list[tuple]):
    names, forms = Counter(n for n, _ in rows), Counter(form(n) for n, _ in rows)
    exact, alike = dict(rows), {form(n): (n, i) for n, i in rows}

    def resolve(text):
        if text is None:
            return None, None
        if names[text]:
            return (text, exact[text]) if names[text] == 1 else (text, None)
        return alike[form(text)] if forms[form(text)] == 1 else (text, None)

    return resolve


def expected_rows(spark, folder) -> dict[int, dict]:
    hubs, shippers = read_table(spark, folder, "hubs").collect(), read_table(spark, folder, "shippers").collect()
    hub = resolver([(r.hub_name, r.hub_id) for r in hubs if r.hub_name is not None])
    customer = resolver([(r.shipper_name, r.shipper_id) for r in shippers if r.shipper_name is not None])
    status = resolver([(s, None) for s in config.KNOWN_STATUSES])
    out = {}
    for r in read_table(spark, folder, "shipments").collect():
        row = r.asDict()
        row["hub"], row["hub_id"] = hub(r.hub)
        row["customer"], row["shipper_id"] = customer(r.customer)
        row["status"] = status(r.status)[0]
        out[r.shipment_id] = row
    return out


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_every_shipment_appears_once_in_listed_spelling(spark, folder, scratch_dir):
    found = jobs.conform_shipments(spark, folder, out_dir=f"{scratch_dir}/out")
    expected = expected_rows(spark, folder)
    assert found.columns == conform.CONFORMED_COLUMNS
    assert canonical(found.collect()) == canonical([tuple(row[c] for c in found.columns) for row in expected.values()])
    assert {r.hub for r in found.where("hub_id is not null").collect()} <= {r.hub_name for r in read_table(spark, folder, "hubs").collect()}

    # Conforming the result again changes nothing.
    listed = conform.listed_names(read_table(spark, folder, "hubs"), read_table(spark, folder, "shippers"))
    again = conform.conform_shipments(found, conform.resolve_names(found, listed))
    assert canonical(again.collect()) == canonical(found.collect())

    open_texts = {(r.field, r.text) for r in spark.read.parquet(f"{scratch_dir}/out/unresolved").collect()}
    customers = {row["customer"] for row in expected.values() if row["shipper_id"] is None and row["customer"] is not None}
    assert {text for field, text in open_texts if field == "customer"} == customers


def test_spellings_resolve_to_one_row_or_to_none(spark):
    # Made-up names: two listed rows differ only in case, and one is listed twice.
    hubs = spark.createDataFrame([(1, "Café Süd"), (2, "NORTH"), (3, "north"), (4, "Twin"), (5, "Twin")], "hub_id long, hub_name string")
    shippers = spark.createDataFrame([(9, "Straße  Co")], "shipper_id long, shipper_name string")
    texts = {" CAFÉ süd ": ("Café Süd", 1), "NORTH": ("NORTH", 2), "North": (None, None), "Twin": (None, None), "twin": (None, None), "": (None, None)}
    rows = [(i, hub, "STRASSE Co", "delivered ") for i, hub in enumerate(texts)] + [(99, None, None, "lost?")]
    ships = spark.createDataFrame(rows, "shipment_id long, hub string, customer string, status string")
    found = conform.resolve_names(ships, conform.listed_names(hubs, shippers)).collect()
    assert {r.text: (r.listed, r.listed_id) for r in found if r.field == "hub"} == texts
    assert {(r.text, r.listed, r.listed_id, r.rows) for r in found if r.field != "hub"} == {
        ("STRASSE Co", "Straße  Co", 9, 6), ("delivered ", "Delivered", None, 6), ("lost?", None, None, 1)
    }


def test_shipper_report_covers_all_spellings(spark, folder):
    shippers = read_table(spark, folder, "shippers").collect()
    allowed = defaultdict(list)
    for t in read_table(spark, folder, "sla_targets").collect():
        allowed[t.segment].append(t.allowed_hours)
    own = defaultdict(list)
    for row in expected_rows(spark, folder).values():
        own[row["shipper_id"]].append(row)
    expected = []
    for s in shippers:
        rows = own[s.shipper_id]
        done = [r for r in rows if r["status"] == "Delivered" and r["delivered_at"]]
        hours = [(r["delivered_at"] - r["picked_at"]) / timedelta(hours=1) for r in done if r["picked_at"] and r["delivered_at"] >= r["picked_at"]]
        limit = min(allowed[s.segment]) if s.segment is not None and allowed[s.segment] else None
        in_time = None if limit is None else sum(bool(r["picked_at"]) and r["delivered_at"] <= r["picked_at"] + timedelta(hours=limit) for r in done)
        counts = len(rows), len(done), sum(r["unable_at"] is not None for r in rows), sum(r["returned_at"] is not None for r in rows)
        expected.append((s.shipper_id, s.shipper_name, *counts, in_time, median(hours) if hours else None, float(sum(r["cod_amount"] or 0 for r in done))))
    assert_rows_close(jobs.shipper_service_report(spark, folder).collect(), expected)
