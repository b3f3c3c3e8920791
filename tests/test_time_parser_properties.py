"""Property-based check of the feed time parser against the plain-Python parser."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from lastmile.functions.timestamps import is_bad_time, parse_feed_time

from test_functions import python_parse

moments = st.datetimes(min_value=datetime(1900, 1, 1), max_value=datetime(2100, 12, 31))


@st.composite
def time_texts(draw):
    """Made-up time texts: valid renderings of a random moment, or near misses of them."""
    t = draw(moments)
    form = draw(st.sampled_from(["space", "iso", "iso_fraction", "iso_offset", "day_first", "mangled"]))
    if form == "space":
        return t.strftime("%Y-%m-%d %H:%M:%S")
    if form == "iso":
        return t.strftime("%Y-%m-%dT%H:%M:%S")
    if form == "iso_fraction":
        digits = draw(st.text(alphabet="0123456789", min_size=1, max_size=9))
        return t.strftime("%Y-%m-%dT%H:%M:%S") + "." + digits
    if form == "iso_offset":
        sign = draw(st.sampled_from(["+", "-"]))
        return t.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{draw(st.integers(0, 14)):02d}:{draw(st.sampled_from([0, 30, 45])):02d}"
    if form == "day_first":
        return t.strftime("%d/%m/%Y %H:%M")
    base = t.strftime("%Y-%m-%d %H:%M:%S")
    position = draw(st.integers(0, len(base) - 1))
    replacement = draw(st.sampled_from(["9", "0", " ", "T", "/", ":", "-", "x", ""]))
    return base[:position] + replacement + base[position + 1 :]


@settings(max_examples=6, deadline=None)
@given(st.lists(time_texts(), min_size=20, max_size=60))
def test_parser_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for row in df.select("v", parse_feed_time("v").alias("t"), is_bad_time("v").alias("bad")).collect():
        expected = python_parse(row.v)
        assert row.t == expected, row.v
        assert row.bad == (row.v not in (None, "") and expected is None), row.v
