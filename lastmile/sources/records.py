"""Exported record files in the layout of the shipments table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.timestamps import parse_timestamp_lenient, parse_timestamp_strict
from lastmile.sources.feed import ID_KEYS, RECORD_SCHEMA, STRICT_TIME_KEYS, TEXT_KEYS, TIME_KEYS
from lastmile.sources.files import validate_input


def shipments_from_records(records: DataFrame, time_format: str | None = None) -> DataFrame:
    """Shipments from records as :func:`~lastmile.sources.files.scan_json_records` reads them with ``RECORD_SCHEMA``.

    ``time_format`` is a pattern of Spark's for all times; without it the forms
    that exports are known to use are accepted.  Unreadable pickup and
    last-attempt times become NULL, any other unreadable time stops the run.
    """
    records = validate_input(records, RECORD_SCHEMA.fieldNames())

    def time(key: str):
        parse = parse_timestamp_strict if key in STRICT_TIME_KEYS else parse_timestamp_lenient
        return parse(F.col(f"`{key}`"), time_format)

    return records.select(
        F.col("`Shipment Id`").try_cast("bigint").alias(ID_KEYS["Shipment Id"]),
        F.col("`AWB No`").alias(ID_KEYS["AWB No"]),
        *[F.col(f"`{key}`").alias(name) for key, name in TEXT_KEYS.items()],
        *[time(key).alias(name) for key, name in TIME_KEYS.items()],
    )
