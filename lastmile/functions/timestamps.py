"""Parsing of wall-clock time text from exported records.

Accepted forms (offsets are dropped and the wall clock kept):

* ``YYYY-MM-DD HH:MM:SS``
* ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and optional ``+HH:MM``/``-HH:MM``
* ``DD/MM/YYYY HH:MM``

A value must also name a real calendar date and time of day.  Each form is
recognised by one anchored regular expression; its fields sit at fixed
positions, so they are cut out with ``substring`` and assembled with
``try_make_timestamp_ntz``, which rejects impossible dates.  Everything is a
built-in expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-first forms: the space form, or the T form with optional fraction and offset.
_YEAR_FIRST = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?)\z"
# Day-first form without seconds.
_DAY_FIRST = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"


def _int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def parse_feed_time(text) -> Column:
    """TIMESTAMP_NTZ of a valid time text; NULL for NULL, empty or invalid text."""
    text = F.col(text) if isinstance(text, str) else text
    year_first = text.rlike(_YEAR_FIRST)
    day_first = text.rlike(_DAY_FIRST)
    fraction = F.when(F.substring(text, 20, 1) == ".", F.regexp_extract(text, r"^.{19}\.(\d{1,6})", 1))
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), F.coalesce(fraction, F.lit("0"))).cast("decimal(8,6)")

    def build(year, month, day, hour, minute, second_text, secs):
        valid = (year >= 1) & (hour <= 23) & (minute <= 59) & (second_text.cast("int") <= 59)
        return F.when(valid, F.call_function("try_make_timestamp_ntz", year, month, day, hour, minute, secs))

    from_year_first = build(
        _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), _int(text, 12, 2), _int(text, 15, 2),
        F.substring(text, 18, 2), seconds,
    )
    from_day_first = build(
        _int(text, 7, 4), _int(text, 4, 2), _int(text, 1, 2), _int(text, 12, 2), _int(text, 15, 2),
        F.lit("00"), F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(year_first, from_year_first).when(day_first, from_day_first)


def _parse(text: Column, fmt: str | None) -> Column:
    """TIMESTAMP_NTZ of text in the pattern ``fmt``, or in the accepted forms; NULL if it is neither."""
    if fmt is None:
        return parse_feed_time(text)
    # The JSON reader parses wall-clock times by a pattern without passing through the session's time zone.
    as_record = F.to_json(F.struct(text.alias("t")))
    return F.from_json(as_record, "t timestamp_ntz", {"timestampNTZFormat": fmt})["t"]


def parse_timestamp_lenient(text, fmt: str | None = None) -> Column:
    """Parse time text, by Spark's pattern ``fmt`` if given; anything that is not a valid time becomes NULL."""
    return _parse(F.col(text) if isinstance(text, str) else text, fmt)


def bad_time(text: Column, parsed: Column) -> Column:
    """True for non-empty text whose parse (``parsed``) failed; NULL and '' are fine."""
    return text.isNotNull() & (text != F.lit("")) & parsed.isNull()


def is_bad_time(text) -> Column:
    """True for non-empty text that is not a valid time (NULL and '' are fine)."""
    text = F.col(text) if isinstance(text, str) else text
    return bad_time(text, parse_feed_time(text))


def parse_timestamp_strict(text, fmt: str | None = None) -> Column:
    """Parse time text, by Spark's pattern ``fmt`` if given; NULL or empty text is NULL, any other bad text raises an error."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = _parse(text, fmt)
    error = F.raise_error(F.concat(F.lit("invalid time text: "), text)).cast("timestamp_ntz")
    return F.when(bad_time(text, parsed), error).otherwise(parsed)
