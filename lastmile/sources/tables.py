"""Reading the operational tables and their small dimension views.

Every table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files).  Readers return lazy DataFrames; column pruning and predicate
pushdown happen when a report selects from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one Parquet table."""
    return spark.read.parquet(table_path(tables_dir, name))


def listed_hubs(hubs: DataFrame) -> DataFrame:
    """Hubs shown on the dispatch dashboard, as a one-column ``hub`` DataFrame."""
    return hubs.where(F.col("on_dashboard")).select(F.col("hub_name").alias("hub")).distinct()


def dashboard_hub(hubs: DataFrame, rank: int = 1) -> Column:
    """Name of the dashboard hub at ``rank``, as a scalar-subquery column.

    Evaluated once per query by Spark, so a report filtered on it stays lazy.
    """
    return hubs.where(F.col("dashboard_rank") == rank).select(F.min("hub_name")).scalar()


def key_accounts(shippers: DataFrame) -> DataFrame:
    """Key-account customer names, as a one-column ``customer`` DataFrame."""
    return (
        shippers.where(F.col("key_account"))
        .select(F.col("shipper_name").alias("customer"))
        .where(F.col("customer").isNotNull())
        .distinct()
    )
