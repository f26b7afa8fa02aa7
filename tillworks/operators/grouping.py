"""High-cardinality aggregations whose task size stays bounded as the table grows.

By default, Spark partially aggregates each input split before the shuffle and coalesces shuffle partitions by
compressed size. Purchases compress well, so in both cases a single task holds millions of groups in memory.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.tillworks.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 200
_HOT_KEY_MIN_SAMPLES = _SAMPLES_PER_TASK // 4


def spread_by_key(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys`` into enough full task waves to fit ``row_count`` at ``spark.tillworks.rowsPerTask``."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_waves = max(ceil(row_count / (_rows_per_task(rows) * parallelism)), 1)
    return rows.repartition(num_waves * parallelism, *keys)


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``agg_fn(rows)``; ``agg_fn`` must start with an aggregation and never combine rows across ``keys``.

    Regular keys are repartitioned before aggregation. Hot keys are aggregated map-side,
    so only their partial aggregates are shuffled. ``rows`` is scanned more than once.
    """
    row_count = rows.count()
    key_hash = F.xxhash64(*keys)
    if not (hot_hashes := _find_hot_key_hashes(rows, key_hash, row_count)):
        return agg_fn(spread_by_key(rows, keys, row_count))
    is_hot = key_hash.isin(hot_hashes)
    return agg_fn(spread_by_key(rows.filter(~is_hot), keys, row_count)).unionByName(
        agg_fn(rows.filter(is_hot))
    )


def _find_hot_key_hashes(
    rows: DataFrame, key_hash: Column, row_count: int
) -> list[int]:
    """Return hashes of keys estimated to fill at least a quarter of a task. Sampling error only affects performance."""
    rows_per_task = _rows_per_task(rows)
    if row_count <= rows_per_task:
        return []
    sample_counts = (
        rows.sample(min(_SAMPLES_PER_TASK / rows_per_task, 1.0), seed=0)
        .groupBy(key_hash)
        .count()
    )
    return [
        hash_value
        for hash_value, _ in sample_counts.filter(
            F.col("count") >= _HOT_KEY_MIN_SAMPLES
        ).collect()
    ]


def _rows_per_task(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
