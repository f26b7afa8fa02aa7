"""Queries that partition, parse and validate the raw feed."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillworks.operators import feed, quality
from tillworks.plans.rehearsal import (
    new_day_folders,
    new_warehouse,
    create_table_replay,
)
from tillworks.sources.dataset import Dataset
from tillworks.sources.storage import Folder
from tillworks.workspace import scratch_folder


def register_purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register daily partitions of raw lines as a typed table, and read it through the catalog."""
    daily_partitions = new_day_folders(spark)
    daily_partitions.append(Dataset(spark, data_dir).purchase_lines)
    return new_warehouse(spark).register_purchases(daily_partitions)


def tag_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw line with its event date and midnight timestamp, or the reason it has none."""
    return feed.tag_event_dates(Dataset(spark, data_dir).purchase_lines)


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days late purchases arrive, to decide how long a daily partition must accept late data."""
    return feed.lateness_profile(Dataset(spark, data_dir).purchase_lines)


def feed_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total lines and failures per validation rule, as a read-only acceptance test of the feed."""
    data = Dataset(spark, data_dir)
    return quality.failures_per_rule(
        quality.check_lines(data.purchase_lines, data.product_catalog)
    )


def sender_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per sending shop to identify sources of invalid lines."""
    data = Dataset(spark, data_dir)
    return quality.failures_per_sender(
        quality.check_lines(data.purchase_lines, data.product_catalog), data.feed_runs
    )


def reconcile_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received and declared line counts per upload to detect missing or duplicate deliveries."""
    data = Dataset(spark, data_dir)
    return quality.reconcile_runs(data.purchase_lines, data.feed_runs)
