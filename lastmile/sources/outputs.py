"""Where jobs write their tables and keep their progress.

The root is the session setting ``lastmile.output.dir`` or else the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Only a session
that runs on one machine may do without both; it uses its SQL warehouse
folder.  Jobs never delete: every run writes into a folder of its own, and
resumable jobs keep an append-only ledger of what they finished.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and state."""
    for key in ("lastmile.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("" if key == "lastmile.output.dir" else "/lastmile")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/lastmile"
    if not re.match(r"local(\[.*\])?$", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir or lastmile.output.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/lastmile"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder; name one under the output root only when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(configured or f"{output_root(spark)}/checkpoints")


def run_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unused folder for one run of job ``name``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{(base or output_root(spark)).rstrip('/')}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


# Version of the stored layout of resumable and streaming jobs.  Raise it when
# a job's output rules or query shape change, so runs start fresh state rather
# than resuming from progress written under the old rules.
STATE_LAYOUT = "v4"


def state_folder(spark: SparkSession, name: str, key: str, base: str | None = None) -> str:
    """A stable folder for the progress of a resumable job over one input; ``key`` is the input's full path."""
    digest = hashlib.sha256(key.encode()).hexdigest()[:32]
    return f"{(base or output_root(spark)).rstrip('/')}/{name}/{STATE_LAYOUT}/state-{digest}"
