"""Feed bodies and times that look nearly right are rejected; every input has a progress folder of its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lastmile.functions.timestamps import parse_feed_time
from lastmile.sources.feed import parse_bodies
from lastmile.sources.outputs import state_folder

# Deliberately corrupted bodies, made up for this test.
BODIES = {
    '{"Status":"a"}': True,
    ' {"Status":"a"}\n ': True,
    '{"Status":"a"} junk': False,
    '{"Status":"a"}{"Status":"b"}': False,
    '{"Status":"a"}, {"Status":"b"}': False,
    "{'Status':'a'}": False,
    '{"Status":NaN}': False,
    '{"Status":"a"}] junk': False,
    '{"Status":"a"': False,
}


def test_only_one_plain_object_is_a_record(spark):
    feed = spark.createDataFrame(list(enumerate(BODIES)), "feed_row_id long, body string")
    found = {r.feed_row_id: r.is_object for r in parse_bodies(feed).collect()}
    assert [found[i] for i in range(len(BODIES))] == list(BODIES.values())


@pytest.mark.parametrize("text", ["2026-03-01 12:50:41", "01/03/2026 12:50"])
def test_a_final_line_feed_is_no_time(spark, text):
    row = spark.range(1).select(parse_feed_time(F.lit(text)), parse_feed_time(F.lit(text + "\n"))).first()
    assert row[0] is not None and row[1] is None


def test_inputs_never_share_a_progress_folder(spark):
    deep = "/folder" * 20
    paths = ["/d/a-b", "/d/a_b", f"/one{deep}", f"/two{deep}"]
    assert len({state_folder(spark, "job", p) for p in paths}) == len(paths)
