"""Decoding of the raw shipment feed: one JSON object per row, as text.

Each body is parsed once with an explicit schema (every key as text, so a
number arrives as its digits) plus ``json_object_keys`` to tell an absent
key from a JSON null and a JSON object from anything else.  Times are parsed
with :func:`lastmile.functions.timestamps.parse_feed_time`.  Pickup and
last-attempt times are lenient (bad text becomes NULL); the five other times
are strict: bad text sends the record to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lastmile.functions.timestamps import bad_time, parse_feed_time

# Raw feed keys and the columns they become, in output order.
ID_KEYS = {"Shipment Id": "shipment_id", "AWB No": "awb"}
TEXT_KEYS = {
    "Status": "status",
    "Delivery Hub": "hub",
    "Driver Vehicle": "driver",
    "Vehicle Model": "vehicle_model",
    "Customer": "customer",
}
TIME_KEYS = {
    "Picked on": "picked_at",
    "First Out-For-Delivery on": "first_ofd_at",
    "Latest Out-For-Delivery on": "latest_ofd_at",
    "Delivered on": "delivered_at",
    "Last Delivery Unable-To": "unable_at",
    "Returned Datetime on": "returned_at",
    "Last attempted on": "last_attempted_at",
}
# Strict time keys, in the order they are checked.
STRICT_TIME_KEYS = (
    "First Out-For-Delivery on",
    "Latest Out-For-Delivery on",
    "Delivered on",
    "Last Delivery Unable-To",
    "Returned Datetime on",
)
# Keys every export must carry in at least one record.
REQUIRED_KEYS = (
    "Status",
    "Delivery Hub",
    "Driver Vehicle",
    "Vehicle Model",
    "Customer",
    "Picked on",
    "First Out-For-Delivery on",
    "Latest Out-For-Delivery on",
    "Delivered on",
    "Last Delivery Unable-To",
    "Returned Datetime on",
    "Last attempted on",
)

RECORD_SCHEMA = StructType(
    [StructField(k, StringType(), True) for k in (*ID_KEYS, *TEXT_KEYS, *TIME_KEYS)]
)
# The same record with a field that receives the text of a body that is not a JSON object.
_PARSE_SCHEMA = StructType([*RECORD_SCHEMA.fields, StructField("_unreadable", StringType(), True)])

FEED_META = ["feed_row_id", "export_id", "record_no", "exported_at", "source_file"]
TYPED_COLUMNS = [
    "feed_row_id",
    "export_id",
    "shipment_id",
    "awb",
    *TEXT_KEYS.values(),
    *TIME_KEYS.values(),
]
QUARANTINE_COLUMNS = ["feed_row_id", "export_id", "reason", "bad_key", "raw_value"]


def _raw(key: str) -> Column:
    return F.col("_r").getField(key)


def parse_bodies(feed: DataFrame, with_keys: bool = False, distinct: bool = True) -> DataFrame:
    """Distinct feed rows with the parsed record ``_r`` and ``is_object``.

    Each body is parsed once; a body that is not a JSON object comes back
    with its text in the record's ``_unreadable`` field.  ``with_keys`` adds
    ``_keys``, the keys present in the object (telling an absent key from a
    JSON null), which costs a second pass over the text and is needed only
    by the key checks.  Copies of a row repeat every column, so they parse
    identically; they are dropped after parsing, which shuffles the parsed
    fields rather than the raw bodies (some carry long free-text remarks).
    ``distinct=False`` keeps the copies, for callers whose result copies
    cannot change.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    record = F.from_json("body", _PARSE_SCHEMA, {"columnNameOfCorruptRecord": "_unreadable", **strict})
    # The parser stops after the first value, so text behind it has to be ruled out here.
    alone = (F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1) & F.col("body").rlike(r"\}\s*\z")
    extra = [F.json_object_keys("body").alias("_keys")] if with_keys else []
    parsed = feed.select(*[c for c in feed.columns if c != "body"], record.alias("_r"), alone.alias("_alone"), *extra)
    is_object = F.col("_r").isNotNull() & F.col("_r._unreadable").isNull() & F.coalesce("_alone", F.lit(False))
    parsed = parsed.withColumn("is_object", is_object).drop("_alone")
    return parsed.dropDuplicates(["feed_row_id"]) if distinct else parsed


def decode_feed(feed: DataFrame) -> DataFrame:
    """Every distinct feed row, typed, with ``outcome`` 'ok', 'bad_json' or 'bad_time'.

    Rejected rows carry ``reason``, ``bad_key`` (first failing strict key)
    and ``raw_value`` (its text).
    """
    return decode_parsed(parse_bodies(feed))


def decode_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`decode_feed` over the output of :func:`parse_bodies`.

    Each time text is parsed once, in its own projection, and the strict
    checks reuse the parsed column.  ``_keys`` is passed on if it is there.
    """
    meta = [c for c in (*FEED_META, "_keys") if c in parsed.columns]
    raw = parsed.select(
        *meta,
        "is_object",
        *[_raw(k).alias(f"_raw_{i}") for i, k in enumerate((*ID_KEYS, *TEXT_KEYS, *TIME_KEYS))],
    )
    names = {k: f"_raw_{i}" for i, k in enumerate((*ID_KEYS, *TEXT_KEYS, *TIME_KEYS))}
    sid = F.col(names["Shipment Id"])
    typed = raw.select(
        *meta,
        "is_object",
        F.when(sid.rlike(r"^[0-9]+\z"), sid.try_cast("bigint")).alias("shipment_id"),
        F.col(names["AWB No"]).alias("awb"),
        *[F.col(names[k]).alias(c) for k, c in TEXT_KEYS.items()],
        *[parse_feed_time(F.col(names[k])).alias(c) for k, c in TIME_KEYS.items()],
        *[F.col(names[k]) for k in STRICT_TIME_KEYS],
    )
    failing = [(k, bad_time(F.col(names[k]), F.col(TIME_KEYS[k]))) for k in STRICT_TIME_KEYS]
    bad_key = F.coalesce(*[F.when(cond, F.lit(k)) for k, cond in failing])
    raw_value = F.coalesce(*[F.when(cond, F.col(names[k])) for k, cond in failing])
    outcome = F.when(~F.col("is_object"), F.lit("bad_json")).when(bad_key.isNotNull(), F.lit("bad_time")).otherwise(
        F.lit("ok")
    )
    return typed.select(
        *meta,
        "shipment_id",
        "awb",
        *TEXT_KEYS.values(),
        *TIME_KEYS.values(),
        outcome.alias("outcome"),
        F.when(F.col("is_object"), bad_key).alias("bad_key"),
        F.when(F.col("is_object"), raw_value).alias("raw_value"),
    )


def typed_rows(decoded: DataFrame, keep_meta: bool = False) -> DataFrame:
    """Accepted rows in the typed shipments layout."""
    extra = ["record_no", "exported_at"] if keep_meta else []
    return decoded.where(F.col("outcome") == "ok").select(*TYPED_COLUMNS, *extra)


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Rejected rows with the reason and the offending text."""
    return decoded.where(F.col("outcome") != "ok").select(
        "feed_row_id", "export_id", F.col("outcome").alias("reason"), "bad_key", "raw_value"
    )
