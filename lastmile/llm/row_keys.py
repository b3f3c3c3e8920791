"""Give each row of a table a key of its own, whatever its columns hold."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.stored import stored


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the column ``name``, a struct that no two rows share and that stays the same when ``df`` is read again.

    In Parquet files a row's file and place are such a key, if ``df`` has each of
    their rows at most once.  Other tables are stored together with numbered rows.
    """
    try:
        place = df.metadataColumn("_metadata")
        return df.select("*", F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")).alias(name))
    except AnalysisException:
        return stored(df.select("*", F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")).alias(name)))
