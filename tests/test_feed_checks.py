"""The checks of each export: what counts as a missing key, and how often the feed is read and decoded for them."""

from __future__ import annotations

import json

from lastmile import jobs
from lastmile.plans.feed import validate_shipment_feed
from lastmile.sources.feed import REQUIRED_KEYS
from lastmile.sources.tables import read_table


def test_keys_count_once_any_record_of_the_export_has_them(spark):
    # Made-up records: keys spread over two records, a key only in a broken body, a bad time, and no export id.
    first, second = dict.fromkeys(REQUIRED_KEYS[:6]), dict.fromkeys(REQUIRED_KEYS[5:], "")
    rows = [
        (1, 1, json.dumps(first)),
        (2, 1, json.dumps(second)),
        (2, 1, json.dumps(second)),
        (3, 2, json.dumps(first | second)[:-1]),
        (4, 3, json.dumps(first | second | {"Delivered on": "soon"})),
        (5, 4, json.dumps(first)),
        (6, None, json.dumps(first | second)),
        (7, None, None),
    ]
    found = validate_shipment_feed(spark.createDataFrame(rows, "feed_row_id long, export_id long, body string"))
    every = sorted(REQUIRED_KEYS)
    assert {r.export_id: tuple(r)[1:] for r in found.collect()} == {
        1: (2, 0, 0, [], True),
        2: (1, 1, 0, every, False),
        3: (1, 0, 1, [], True),
        4: (1, 0, 0, sorted(REQUIRED_KEYS[6:]), False),
        None: (2, 1, 0, every, False),
    }


def test_the_checks_read_the_feed_once(spark, sf0001, capsys):
    validate_shipment_feed(read_table(spark, sf0001, "shipment_feed")).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_one_decoding_serves_all_outputs_of_the_ingest(spark, sf0001, scratch_dir, monkeypatch):
    kept = []
    for name in ("typed_rows", "quarantine_rows"):
        plan = getattr(jobs, name)
        monkeypatch.setattr(jobs, name, lambda decoded, plan=plan: kept.append(decoded.is_cached) or plan(decoded))
    jobs.ingest_shipment_feed(spark, sf0001, out_dir=f"{scratch_dir}/out")
    assert kept == [True, True]
