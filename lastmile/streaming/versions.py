"""Tables whose rows depend on everything known about a key, kept current from a stream.

Each batch of new records writes all rows of the keys it touches as a new
version, and readers take a key's latest version.  So a late record, which
changes the past, costs as much as any other.  Now and then a batch writes all
keys, and readers start there.  Batches count only once the ledger names them,
and a batch that Spark repeats after a stop is recognised by its number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastmile.plans.ledger import Ledger, new_batch_id, read_or_empty
from lastmile.streaming.io import run_until_caught_up


class VersionedTable:
    """The table under ``state_dir`` that ``build`` makes of all records of each ``key``.

    ``build`` takes the columns ``kept`` and returns them with others added.  It
    must not mind repeated records.
    """

    def __init__(self, state_dir: str, key: str, kept: Sequence[str], build: Callable[[DataFrame], DataFrame], complete_every: int = 20):
        self.state_dir, self.key, self.kept, self.build, self.complete_every = state_dir, key, list(kept), build, complete_every

    def _ledger(self, spark: SparkSession) -> Ledger:
        return Ledger(spark, self.state_dir, "version long, complete boolean")

    def current(self, records: DataFrame) -> DataFrame:
        """Every key's latest rows; ``records`` gives the columns' types before the first batch.

        A complete batch with none after it holds just these, so they are read without a shuffle.
        """
        spark = records.sparkSession
        done = self._ledger(spark).done()
        start, newest = done.agg(F.max(F.when(F.col("complete"), F.col("version"))), F.max("version")).first()
        # A batch has one row here; there are at most as many as since the last complete one.
        batches = F.broadcast(done.where(F.col("version") >= (start or 0)).select("version", "batch_id"))
        schema = self.build(records.select(*self.kept)).withColumn("batch_id", F.lit("")).schema
        rows = read_or_empty(spark, f"{self.state_dir}/rows", schema).join(batches, "batch_id")
        if newest == start:
            return rows.drop("version", "batch_id")
        latest = F.max("version").over(Window.partitionBy(self.key))
        return rows.withColumn("_latest", latest).where("version = _latest").drop("_latest", "version", "batch_id")

    def take_in(self, batch: DataFrame, version: int) -> None:
        """Bring new records into the table, as a ``foreachBatch`` function does."""
        spark = batch.sparkSession
        done = self._ledger(spark).done().select("version", "complete").distinct().collect()
        if any(r.version == version for r in done):
            return
        complete = not done or version - max(r.version for r in done if r.complete) >= self.complete_every
        new = batch.select(*self.kept)
        if done:
            known = self.current(batch).select(*self.kept)
            new = (known if complete else known.join(new.select(self.key).distinct(), self.key, "left_semi").select(*self.kept)).unionByName(new)
        batch_id = new_batch_id()
        self.build(new).write.mode("errorifexists").parquet(f"{self.state_dir}/rows/batch_id={batch_id}")
        self._ledger(spark).commit(spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(complete).alias("complete")), batch_id)

    def catch_up(self, records: DataFrame) -> None:
        """Take in what the streaming table ``records`` has gained since the last run."""
        writer = records.writeStream.foreachBatch(self.take_in).option("checkpointLocation", f"{self.state_dir}/_checkpoint")
        run_until_caught_up(writer.trigger(availableNow=True).start())
