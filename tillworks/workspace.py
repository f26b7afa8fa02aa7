"""Checkpoints and scratch data, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Configure and return the shared checkpoint directory.

    Use ``spark.checkpoint.dir`` if set, otherwise the SparkContext's checkpoint directory. Only local
    mode may leave both unset, in which case a temporary directory is created.
    """
    active_dir = spark.sparkContext.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillworks-")
    # Spark applies this config automatically only if it was set before the session started.
    if (
        active_dir is None
        or urlsplit(checkpoint_dir).path.strip("./") not in active_dir
    ):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid as both a directory name and a SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/tillworks/{unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and save the result as a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with `materialize` and compute ``aggregates`` over all rows in the same pass.

    The metrics are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
