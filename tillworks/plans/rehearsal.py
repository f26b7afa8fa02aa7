"""Setup helpers for the built-in queries: provide the input data, unmodified, in the form each job expects."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.reporting import Storage
from tillworks.schemas import PURCHASES
from tillworks.sources.database import Database
from tillworks.sources.dataset import Dataset
from tillworks.sources.day_folders import DayFolders
from tillworks.sources.feed import Replay
from tillworks.sources.tables import DayTable
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.runner import StreamRunner
from tillworks.workspace import scratch_folder, unique_name


def create_purchases_copy(dataset: Dataset) -> DayTable:
    """Create a date-partitioned copy of the purchases that a job can safely modify."""
    table = DayTable(
        dataset.spark, scratch_folder(dataset.spark, "purchases"), PURCHASES
    )
    table.append(dataset.purchases)
    return table


def new_day_folders(spark: SparkSession) -> DayFolders:
    """Create an empty ``DayFolders`` in a scratch directory."""
    return DayFolders(spark, scratch_folder(spark, "day_folders"))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create a ``Warehouse`` backed by an empty database in the Spark catalog."""
    return Warehouse(
        spark, unique_name("tillworks"), scratch_folder(spark, "warehouse")
    )


def new_storage(spark: SparkSession) -> Storage:
    """Create an empty ``Storage`` with a dedicated catalog database."""
    return Storage(spark, scratch_folder(spark, "storage"), unique_name("tillworks"))


def export_target(
    spark: SparkSession, database: Database | None
) -> tuple[Database, str]:
    """Return the export database and a unique prefix for new tables.

    Use ``database`` if given, falling back to the session's configured database and then to an embedded one.
    """
    return (
        database or Database.from_settings(spark) or Database.in_memory(spark),
        unique_name("run") + "_",
    )


def create_table_replay(dataset: Dataset, table_name: str) -> Replay:
    """Create a replay of an input table using an empty landing directory."""
    return Replay.of_table(
        dataset.spark,
        dataset.location(table_name),
        scratch_folder(dataset.spark, "landing"),
    )


def create_feed_replay(dataset: Dataset) -> tuple[StreamRunner, DataFrame]:
    """Return a new runner with state partitions sized to the feed, and the feed as a stream in arrival order."""
    replay = create_table_replay(dataset, "purchase_lines")
    state_partitions = min(
        replay.files_per_batch,
        int(dataset.spark.conf.get("spark.sql.shuffle.partitions")),
    )
    runner = StreamRunner(
        scratch_folder(dataset.spark, "stream"), state_partitions=state_partitions
    )
    return runner, replay.stream_records(
        dataset.purchase_lines, "received_at", "line_id"
    )
