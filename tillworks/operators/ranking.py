"""Rankings and running totals that avoid shuffling an entire group into a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import join_null_safe
from tillworks.workspace import materialize

Order = Sequence[Column | str]


def top_overall(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked in ``place``. Each partition emits only its local top rows."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked in ``place``.

    Each partition emits at most ``limit`` rows per group. Spark's window group limit optimization
    handles this for small limits; for larger ones, rows are first ranked within each partition.
    """

    def rank_and_limit(df: DataFrame, *extra_keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(*order)
        )
        return (
            df.withColumn("place", rank)
            .filter(F.col("place") <= limit)
            .drop(*extra_keys)
        )

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(rows.withColumn("_task", F.spark_partition_id()), "_task")
    return rank_and_limit(rows)


def with_totals_before(
    rows: DataFrame, keys: Sequence[str], order: Order, /, **amounts: Column
) -> DataFrame:
    """Add a running total of each named amount over the group's preceding rows (0 for the first row)."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    return _aggregate_earlier_rows(rows, keys, order, amounts, F.sum, null_safe_add)


def with_previous(rows: DataFrame, order_col: str, columns: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``, ordered by the unique ``order_col``."""
    values = {"previous": F.struct(order_col, *columns)}
    return _aggregate_earlier_rows(rows, [], [order_col], values, F.max, F.greatest)


def _aggregate_earlier_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute an exclusive running aggregate in two stages: within range partitions, then across them.

    Only the second stage spans a whole group, and it has one row per shuffle partition. The partitioned
    data is checkpointed because range boundaries are sampled and both stages must use the same ones.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in values}
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(
            *(
                aggregate(value).alias(offset_cols[name])
                for name, value in values.items()
            )
        )
        .withColumns(
            {
                column: aggregate(column).over(preceding_partitions)
                for column in offset_cols.values()
            }
        )
    )
    partials = partitioned.withColumns(
        {name: aggregate(value).over(preceding_rows) for name, value in values.items()}
    )
    return (
        join_null_safe(partials, offsets, [*keys, "_slice"])
        .withColumns(
            {name: combine(F.col(name), F.col(offset_cols[name])) for name in values}
        )
        .drop(*offset_cols.values())
    )
