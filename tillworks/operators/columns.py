"""Helpers for building DataFrame columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, preventing repeated evaluation.

    Predicate pushdown through a plain projection inlines the expression at every reference to
    the column. The output of a single-element generator is computed exactly once per row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def named_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
