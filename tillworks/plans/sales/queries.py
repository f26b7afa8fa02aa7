"""Queries on products, prices and trends."""

from pyspark.sql import DataFrame, SparkSession
from tillworks.operators import name_matching, products, trends
from tillworks.sources.dataset import Dataset
from tillworks.sources.text_files import write_delimited
from tillworks.workspace import scratch_folder


def catalog_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchases with the catalog to find unsold products, unlisted products and price mismatches."""
    dataset = Dataset(spark, data_dir)
    return products.reconcile_with_catalog(dataset.purchases, dataset.product_catalog)


def match_unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled product names to the catalog so sales are attributed to the correct product."""
    dataset = Dataset(spark, data_dir)
    return name_matching.match_unlisted_names(
        dataset.purchases, dataset.product_catalog
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative revenue share."""
    return products.abc_classes(Dataset(spark, data_dir).purchases)


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from purchase prices."""
    return products.price_periods(Dataset(spark, data_dir).purchases)


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category with a seven-day rolling sum, running total and prior-week comparison."""
    return trends.daily_category_trend(Dataset(spark, data_dir).purchases)


def weekly_product_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten products per category with their rank in the previous week."""
    return trends.weekly_rank_moves(Dataset(spark, data_dir).purchases)


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a category's sales are far above or below its baseline for that weekday."""
    dataset = Dataset(spark, data_dir)
    return trends.daily_anomalies(dataset.purchases, dataset.product_catalog)
