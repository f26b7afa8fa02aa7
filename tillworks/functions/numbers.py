"""Arithmetic and aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in double precision, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def count_and_spend() -> list[Column]:
    """Return the ``purchase_count`` and ``spend`` aggregates for a group of purchases."""
    return [F.count("*").alias("purchase_count"), sum_or_zero("price").alias("spend")]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to merge partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]
