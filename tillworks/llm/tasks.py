"""Helpers for running Python in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillworks
from tillworks.sources.storage import Folder
from tillworks.workspace import scratch_folder, unique_name

SLICE_BYTES = 8 * 1024 * 1024
Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and default the Arrow batch size to ``SLICE_BYTES``.

    Batches use off-heap memory in both the JVM and Python. A size already set on the session is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts:
        return
    package_dir = Path(tillworks.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, scratch_folder(spark, "library"))
    zip_name = f"{unique_name(package_dir.name)}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile(folder.path(zip_name))
    _prepared_contexts.add(sc)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since allocators retain it and workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(row_sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    """Yield contiguous row slices of at most ``max_bytes``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(row_sizes, dtype=np.int64)
    start = 0
    while start < len(row_sizes):
        stop = max(
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - row_sizes[start] + max_bytes,
                    "right",
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def map_batches(
    df: DataFrame,
    transform: Callable[[Batches], Batches],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on non-empty batches with at most ``max_bytes`` of binary data, or one oversized row."""
    prepare_workers(df.sparkSession)
    binary_cols = [name for name, dtype in df.dtypes if dtype == "binary"]

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            row_sizes = sum(
                (byte_lengths(batch[name]) for name in binary_cols),
                np.zeros(len(batch), np.int64),
            )
            for row_slice in slice_by_bytes(row_sizes, max_bytes):
                yield batch[row_slice]
                release_memory()

    return df.mapInArrow(lambda batches: transform(split_batches(batches)), schema)


def tuples_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as Python tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples; the inverse of `tuples_of`."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_batches`, but ``transform`` receives the rows of one batch as tuples and returns tuples."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return map_batches(
        df,
        lambda batches: (
            to_record_batch(transform(tuples_of(batch)), arrow_schema)
            for batch in batches
        ),
        schema,
        max_bytes,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
