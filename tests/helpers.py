"""Test helpers for building inputs, inspecting query plans and injecting mid-job failures."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.schemas import PRODUCT_CATALOG, PURCHASES
from tillworks.sources.storage import Folder


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def purchase(
    name="Kettle",
    price=10.0,
    time="2024-03-01 12:00:00+0000",
    category="HOME",
    ip="10.0.0.1",
    dt=None,
):
    """Build a purchases row. The partition date ``dt`` defaults to the date part of ``time``."""
    return (name, price, time, category, ip, dt or time[:10])


def create_purchases_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, rows, PURCHASES)


def create_catalog_df(
    spark: SparkSession, category_by_name: dict[str, str]
) -> DataFrame:
    rows = [
        (f"P{code}", name, category, 10.0)
        for code, (name, category) in enumerate(category_by_name.items())
    ]
    return create_df(spark, rows, PRODUCT_CATALOG)


def create_lines_df(spark: SparkSession, lines) -> DataFrame:
    return create_df(spark, [(line,) for line in lines], "line STRING")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_return_values(monkeypatch, module, name: str) -> list:
    """Spy on a module function and return a list that collects its results, for inspecting intermediate steps."""
    original, results = getattr(module, name), []

    def spy(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


@contextmanager
def unreadable(files):
    """Temporarily overwrite the files with zeros so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.read_bytes() == bytes(len(content))
        file.write_bytes(content)


def read_data_files(directory) -> dict[str, bytes]:
    """Return file contents keyed by relative path, skipping files and directories prefixed with ``_`` or ``.``."""
    paths = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (Path(directory) / path).read_bytes() for path in visible_paths}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_after_renames(allowed: int):
    """Fail every rename after the first ``allowed`` calls and assert that the block raises the injected error."""
    original_move, call_counter = Folder.move, count()

    def failing_move(folder, source, target):
        if next(call_counter) >= allowed:
            raise OSError("stopped for the test")
        return original_move(folder, source, target)

    with patch.object(Folder, "move", failing_move), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
