"""Top-N rankings published after every micro-batch.

The state store holds an exact count per key, and each micro-batch emits only the updated keys. Counts
never decrease, so the new top N can be computed from the previous top N and the updated keys. The cost
of publishing therefore scales with batch size rather than state size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_columns
from tillworks.operators.feed import complete_lines
from tillworks.operators.purchases import filter_in_catalog
from tillworks.operators.ranking import top_overall, top_per_group
from tillworks.operators.reports import REPORT_LENGTH
from tillworks.sources.tables import Table
from tillworks.streaming.runner import StreamRunner


def rank_categories(
    runner: StreamRunner,
    lines: DataFrame,
    history: DataFrame,
    limit: int = REPORT_LENGTH,
) -> Table:
    """Maintain the ``ranking`` table: the most purchased categories across historical data and the live feed."""
    history_df = history.groupBy("category").agg(
        F.count("*").alias("purchase_count"), F.lit(0).alias("feed_count")
    )
    feed_df = complete_lines(lines).select(
        "category", F.lit(1).alias("purchase_count"), F.lit(1).alias("feed_count")
    )
    counts_df = (
        runner.starting_with(history_df, feed_df)
        .groupBy("category")
        .agg(*sum_columns("purchase_count", "feed_count"))
    )
    order_by = [F.desc("purchase_count"), "category"]
    return _publish_rankings(
        runner, counts_df, ["category"], lambda df: top_overall(df, order_by, limit)
    )


def rank_products(
    runner: StreamRunner,
    lines: DataFrame,
    catalog: DataFrame,
    limit: int = REPORT_LENGTH,
) -> Table:
    """Maintain the ``ranking`` table: the most purchased products per catalog category in the live feed."""
    keys = ["category", "product_name"]
    valid_df = filter_in_catalog(complete_lines(lines), catalog, "category")
    counts_df = valid_df.groupBy(*keys).agg(F.count("*").alias("purchase_count"))
    order_by = [F.desc("purchase_count"), "product_name"]
    return _publish_rankings(
        runner,
        counts_df,
        keys,
        lambda df: top_per_group(df, ["category"], order_by, limit),
    )


def _publish_rankings(
    runner: StreamRunner,
    counts_df: DataFrame,
    keys: Sequence[str],
    rank_fn: Callable[[DataFrame], DataFrame],
) -> Table:
    table = Table(
        counts_df.sparkSession,
        runner.path("ranking"),
        counts_df.withColumn("place", F.lit(0)).schema,
    )
    latest_counts = [
        F.max(name).alias(name) for name in counts_df.columns if name not in keys
    ]

    def publish_batch(updates_df: DataFrame, label: str) -> None:
        candidates_df = (
            table.read()
            .drop("place")
            .unionByName(updates_df)
            .groupBy(*keys)
            .agg(*latest_counts)
        )
        table.replace(rank_fn(candidates_df), label)

    runner.apply_batches(counts_df, "ranking", table, publish_batch, "update")
    return table
