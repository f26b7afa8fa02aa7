"""Run a job's streaming queries with checkpointing and exactly-once sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.sources.staging import StagedFolder
from tillworks.sources.tables import Table

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StreamRunner:
    """Context manager that runs a streaming job's queries and awaits their termination on exit.

    Tables and checkpoints are stored under ``location``; a new runner with the same location resumes
    the job. Without ``interval``, queries process the available data and stop. With a trigger interval
    such as ``"1 minute"``, they run until one fails or `stop` is called. ``state_partitions`` is fixed
    on the job's first run and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        location: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ):
        self.location = location
        self._interval = interval
        self._state_partitions = state_partitions
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamRunner":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
        finally:
            self.stop()

    def path(self, name: str) -> str:
        """Return the path of the job's table ``name``."""
        return f"{self.location}/{name}"

    def partition_count(self, spark: SparkSession) -> int:
        """Return the number of state partitions a new job would use."""
        return self._state_partitions or int(spark.conf.get(_SHUFFLE_PARTITIONS))

    def starting_with(self, history_df: DataFrame, stream_df: DataFrame) -> DataFrame:
        """Return ``stream_df`` with ``history_df`` included in the job's first micro-batch.

        This seeds the state once, whereas a stream-static join would reread the history in every micro-batch.
        """
        seed_table = Table(
            history_df.sparkSession, self.path("history"), history_df.schema
        )
        if not seed_table.has_applied("history"):
            seed_table.replace(history_df, "history")
        seed_df = seed_table.spark.readStream.schema(seed_table.schema).parquet(
            seed_table.location
        )
        return stream_df.unionByName(seed_df, allowMissingColumns=True)

    def append(self, rows: DataFrame, name: str, *partition_by: str) -> Table:
        """Append a stream to the job's table ``name`` using Spark's exactly-once file sink."""
        writer = (
            rows.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", self.path(name))
        )
        self._start(rows.sparkSession, writer, name)
        return Table(rows.sparkSession, self.path(name), rows.schema)

    def apply_batches(
        self,
        rows: DataFrame,
        name: str,
        target: StagedFolder,
        batch_fn: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> None:
        """Process each micro-batch idempotently with ``batch_fn(batch_df, label)``.

        ``batch_fn`` must commit one change to ``target`` under ``label``, the idempotency key. A batch
        replayed after a restart has the same label and is not reapplied. If ``batch_fn`` commits several
        changes, it must derive their labels from ``label`` and skip those already committed.
        """
        spark_context = rows.sparkSession.sparkContext

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = (
                f"batch_{spark_context.getLocalProperty(_QUERY_ID_PROPERTY)}_{batch_id}"
            )
            if target.has_applied(label):
                # Force evaluation: stateful operators commit their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                batch_fn(batch_df, label)

        self._start(
            rows.sparkSession,
            rows.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            name,
        )

    def catch_up(self) -> None:
        """Wait for any ``availableNow`` queries to finish. Call before starting a query that reads their output."""
        if self._interval is None:
            self._wait()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _wait(self) -> None:
        # awaitTermination raises if its query failed. Poll every query so a running one cannot mask a failure.
        while not all([query.awaitTermination(1) for query in self.queries]):
            continue

    def _start(self, spark: SparkSession, writer: DataStreamWriter, name: str) -> None:
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", self.path(f"_checkpoints/{name}")
        ).trigger(**trigger)
        with self._partitioning(spark):
            self.queries.append(writer.start())

    @contextmanager
    def _partitioning(self, spark: SparkSession) -> Iterator[None]:
        """Temporarily override the shuffle partition count, which a query copies from the session at startup."""
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, self.partition_count(spark))
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
