"""Read the feed as a file stream from a landing directory, or replay a stored feed as a stream."""

import time
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillworks.sources.storage import Folder
from tillworks.sources.text_files import write_lines

FILE_AGE_SETTING = "spark.tillworks.maxFileAge"
MAX_BYTES_PER_BATCH = 10 * 1024**3
_MIN_REPLAY_FILE_BYTES = 512 * 1024
_MAX_REPLAY_FILE_BYTES = 64 * 1024 * 1024
_MIN_REPLAY_BATCHES = 3


def _file_stream(
    spark: SparkSession, files_per_batch: int | None, bytes_per_batch: int
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    # Spark stops tracking and skips files more than maxFileAge older than the newest. The 7-day default is too short.
    return spark.readStream.options(
        **rate_limit, maxFileAge=spark.conf.get(FILE_AGE_SETTING, "36500d")
    )


def read_line_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream text files from a landing directory into a single ``line`` column.

    Each micro-batch reads at most ``bytes_per_batch``, or a single file if that file exceeds the limit.
    Set ``files_per_batch`` to limit by file count instead.
    """
    return _file_stream(spark, files_per_batch, bytes_per_batch).text(path).toDF("line")


def read_record_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, with the same limits as `read_line_stream`."""
    return (
        _file_stream(spark, files_per_batch, bytes_per_batch)
        .schema(schema)
        .parquet(path)
    )


@dataclass(frozen=True)
class Replay:
    """Replays stored rows through the streaming jobs in bounded micro-batches, e.g. for a backfill."""

    landing: str
    file_count: int

    @classmethod
    def of_table(
        cls, spark: SparkSession, table_location: str, landing_dir: str
    ) -> "Replay":
        """Create a replay that targets one file per core in each micro-batch, table size permitting."""
        size = Folder(spark, table_location).total_bytes()
        target_files = _MIN_REPLAY_BATCHES * spark.sparkContext.defaultParallelism
        file_count = max(
            min(target_files, size // _MIN_REPLAY_FILE_BYTES),
            ceil(size / _MAX_REPLAY_FILE_BYTES),
        )
        return cls(
            landing_dir,
            _MIN_REPLAY_BATCHES * max(1, ceil(file_count / _MIN_REPLAY_BATCHES)),
        )

    @property
    def files_per_batch(self) -> int:
        return min(
            ceil(self.file_count / _MIN_REPLAY_BATCHES),
            MAX_BYTES_PER_BATCH // _MAX_REPLAY_FILE_BYTES,
        )

    def land_lines(self, lines_df: DataFrame) -> None:
        """Write the ``line`` column to the landing directory as text files."""
        write_lines(lines_df.select("line").repartition(self.file_count), self.landing)

    def stream_records(self, df: DataFrame, *order_cols: str) -> DataFrame:
        """Write ``df`` to the landing directory and stream it back in ``order_cols`` order.

        ``order_cols`` must form a unique sort key.
        """
        df.repartitionByRange(self.file_count, *order_cols).write.parquet(self.landing)
        # The file source reads by modification time, so assign it by part number, which follows the sort key.
        folder = Folder(df.sparkSession, self.landing)
        files = sorted(
            folder.glob("part-*"), key=lambda file: int(file.name.split("-")[1])
        )
        now_ms = time.time_ns() // 1_000_000
        for age_ms, file in enumerate(reversed(files)):
            folder.set_modified(str(file), now_ms - age_ms)
        return read_record_stream(
            df.sparkSession, self.landing, df.schema, self.files_per_batch
        )
