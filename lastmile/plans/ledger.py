"""Commit ledger for resumable batch jobs.

A resumable job splits its pending work into units (feed exports, report
requests), processes them in batches, writes each batch's output into a new
folder ``<table>/batch_id=<id>``, and only then appends one ledger record
per unit naming that batch.  Readers see only batches named in the ledger,
so a stop between the two steps leaves an uncommitted folder that is never
read, and the next run redoes those units under a new batch id.  Nothing is
ever deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_batch_id() -> str:
    return "b" + uuid.uuid4().hex


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet data at ``path``, or an empty DataFrame of ``schema`` when nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


class Ledger:
    """Append-only list of finished work units (``unit_schema`` columns) and their batch."""

    def __init__(self, spark: SparkSession, state_dir: str, unit_schema: str):
        self.spark = spark
        self.path = f"{state_dir.rstrip('/')}/ledger"
        self.schema = StructType.fromDDL(f"{unit_schema}, batch_id string")

    def done(self) -> DataFrame:
        """Units committed so far, with their batch id."""
        return read_or_empty(self.spark, self.path, self.schema).select(*self.schema.fieldNames())

    def commit(self, units: DataFrame, batch_id: str) -> None:
        """Record ``units`` (a DataFrame of unit columns) as finished by ``batch_id``."""
        record = units.select(*self.schema.fieldNames()[:-1]).distinct()
        record.withColumn("batch_id", F.lit(batch_id)).write.mode("errorifexists").parquet(
            f"{self.path}/commit={batch_id}"
        )

    def read_committed(self, table_path: str, schema: StructType) -> DataFrame:
        """Rows of ``table_path`` written by committed batches only (batch_id column dropped)."""
        empty_schema = StructType([*schema.fields, *StructType.fromDDL("batch_id string").fields])
        rows = read_or_empty(self.spark, table_path, empty_schema)
        batches = self.done().select("batch_id").distinct()
        return rows.join(batches, "batch_id", "left_semi").select(*schema.fieldNames())


def chunks(items: Sequence, size: int) -> list[list]:
    return [list(items[i : i + size]) for i in range(0, len(items), size)]
