"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tests.helpers import settings
from tests.odd_shop import write_edge_case_dataset
from tillworks.operators.joins import BROADCAST_LIMIT_SETTING
from tillworks.session import build_session
from tillworks.workspace import CHECKPOINT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillworks-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour offset and daylight saving time expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    """Force large-scale query plans by disabling broadcast joins and shuffle partition coalescing."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
