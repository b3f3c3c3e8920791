"""Cut a long lineage by keeping an intermediate table in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastmile.sources.outputs import ensure_checkpoint_dir

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept under ``spark.checkpoint.dir``, where every executor can read it again.

    The shuffle files that led to the table are removed as soon as it is
    complete, so that they do not pile up over a job of many steps.  Set
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` to have Spark remove
    the table's own files once nothing refers to it any more.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        # Spark reads the setting when a DataFrame is made, hence the new one.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
