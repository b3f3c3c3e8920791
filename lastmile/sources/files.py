"""JSON record scans, input validation and CSV export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class InputError(ValueError):
    """Raised when an input table lacks the columns a report needs."""


def scan_json_records(
    spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = False
) -> DataFrame:
    """Read exported JSON records into a DataFrame.

    JSON Lines (one object per line, the default) splits across tasks; a file
    holding one JSON array needs ``multiline=True`` and is read by one task per
    file.  Pass ``schema`` for production reads so nothing is inferred.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def validate_input(df: DataFrame, required: Iterable[str], check_empty: bool = False) -> DataFrame:
    """Check that ``df`` has the ``required`` columns (and, optionally, rows).

    The column check reads only the schema.  The emptiness check runs a
    one-row job, so it is opt-in.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise InputError(f"missing columns {missing}; available columns: {df.columns}")
    if check_empty and df.isEmpty():
        raise InputError("input has no rows")
    return df


def write_csv(df: DataFrame, path: str, header_names: dict[str, str] | None = None) -> str:
    """Write ``df`` as CSV with a header row and no index column.

    ``header_names`` renames columns in the header only (for example slot
    columns to their clock labels).  The path must not exist yet.
    """
    out = df.withColumnsRenamed(header_names) if header_names else df
    out.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return path
