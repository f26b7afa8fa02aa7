"""Assertions for comparing Spark results with DuckDB results."""

from math import isclose

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "purchases",
    "purchase_lines",
    "feed_runs",
    "product_catalog",
    "ip_blocks",
    "geo_locations",
    "block_file_lines",
    "location_file_lines",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with one view per input table."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual_df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = _sort_rows(actual_df.collect())
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, types)
        ), f"{actual_df.dtypes} against {types}"
        assert_rows_equal(actual_df, expected.fetchall())
