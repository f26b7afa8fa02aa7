"""Discover the built-in queries by name and load their equivalent SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from tillworks import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    packages = [
        module_info.name
        for module_info in iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    return {
        name: function
        for module in (
            import_module(f"{plans.__name__}.{package}.queries") for package in packages
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement over the input tables, or None if it has none."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared input-table CTEs to a DuckDB query."""
    shared_ctes = (resources.files(plans) / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{sql})"
