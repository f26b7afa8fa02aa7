"""Streaming jobs run against a replay of the stored feed. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.countries import CountryLookup
from tillworks.plans.rehearsal import create_table_replay, create_feed_replay
from tillworks.sources.dataset import Dataset
from tillworks.streaming import buyers, rankings, runs, totals


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten categories by purchase count, seeded with historical purchases."""
    dataset = Dataset(spark, data_dir)
    runner, lines_df = create_feed_replay(dataset)
    with runner:
        table = rankings.rank_categories(runner, lines_df, dataset.purchases)
    return table.read().select("place", "category", "purchase_count", "feed_count")


def stream_top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten best-selling products for each valid category."""
    dataset = Dataset(spark, data_dir)
    runner, lines_df = create_feed_replay(dataset)
    with runner:
        table = rankings.rank_products(runner, lines_df, dataset.product_catalog)
    return table.read().select("category", "place", "product_name", "purchase_count")


def stream_country_spend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running spend totals per country into a stored table."""
    dataset = Dataset(spark, data_dir)
    runner, lines_df = create_feed_replay(dataset)
    with runner:
        table = totals.track_country_spend(
            runner, lines_df, CountryLookup(dataset.ip_blocks, dataset.geo_locations)
        )
    return table.read()


def stream_sliding_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per category over one-hour event-time windows that slide every 15 minutes."""
    runner, lines_df = create_feed_replay(Dataset(spark, data_dir))
    with runner:
        table = totals.track_sliding_sales(runner, lines_df)
    return table.read().drop("dt")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the invalid line rate per arrival hour and alert when it exceeds 10%."""
    dataset = Dataset(spark, data_dir)
    runner, lines_df = create_feed_replay(dataset)
    with runner:
        table = totals.monitor_quality(runner, lines_df, dataset.product_catalog)
    return table.read()


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize purchases by IP address, extending and merging sessions as late data arrives."""
    runner, lines_df = create_feed_replay(Dataset(spark, data_dir))
    with runner:
        table = buyers.track_sessions(runner, lines_df)
    return table.read().drop("dt")


def stream_first_time_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first purchase of each IP address in the feed that has no purchase history."""
    dataset = Dataset(spark, data_dir)
    runner, lines_df = create_feed_replay(dataset)
    with runner:
        table = buyers.track_first_purchases(runner, lines_df, dataset.purchases)
    return table.read().select(
        "ip_address", "line_id", "first_seconds", "product_name", "category", "price"
    )


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed run that has reached its expected line count."""
    dataset = Dataset(spark, data_dir)
    runner, lines_df = create_feed_replay(dataset)
    feed_runs_df = create_table_replay(dataset, "feed_runs").stream_records(
        dataset.feed_runs, "started_at", "run_id"
    )
    with runner:
        table = runs.track_run_completion(runner, lines_df, feed_runs_df)
    return table.read().drop("dt")
