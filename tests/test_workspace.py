"""Tests that intermediate data is written to the shared directory set in the session config."""

from unittest.mock import Mock

import pytest

from tillworks.sources.database import Database
from tillworks.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    shared_folder,
)


def make_mock_cluster(checkpoint_dir) -> Mock:
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {CHECKPOINT_SETTING: checkpoint_dir}
    return mock_spark


def test_uses_checkpoint_dir_from_session_config():
    mock_spark = make_mock_cluster("hdfs:///shared")
    assert scratch_folder(mock_spark, "trial").startswith(
        "hdfs:///shared/tillworks/trial_"
    )
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpoint_file = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
    )
    assert shared_folder(spark) in checkpoint_file.get()


def test_cluster_does_not_fall_back_to_local_storage():
    mock_spark = make_mock_cluster(None)
    for storage_factory in (shared_folder, Database.in_memory):
        with pytest.raises(RuntimeError, match="every executor can reach"):
            storage_factory(mock_spark)
