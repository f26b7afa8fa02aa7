"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import sketches
from tillworks.operators.countries import CountryLookup
from tillworks.operators.sampling import stratified_sample
from tillworks.sources.dataset import Dataset
from tillworks.sources.tables import store
from tillworks.workspace import scratch_folder


def approx_buyers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyer addresses per country."""
    data = Dataset(spark, data_dir)
    return sketches.buyers_per_country(
        data.purchases, CountryLookup(data.ip_blocks, data.geo_locations)
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct buyers per category from stored daily sketches."""
    data = Dataset(spark, data_dir)
    daily_sketches = sketches.daily_buyer_sketches(data.purchases, data.product_catalog)
    return sketches.rolling_buyers(
        store(daily_sketches, scratch_folder(spark, "buyer_sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of the price paid in each category."""
    return sketches.price_quantiles(Dataset(spark, data_dir).purchases)


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses, such as gateways and bots, with roughly 0.1% or more of all purchases."""
    return sketches.find_heavy_hitter_addresses(Dataset(spark, data_dir).purchases)


def approx_category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    data = Dataset(spark, data_dir)
    return sketches.audience_overlap(data.purchases, data.product_catalog)


def sample_purchases_by_category(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a stratified audit sample of up to ``size`` purchases per category, with sampling weights."""
    return stratified_sample(Dataset(spark, data_dir).purchases, "category", size, seed)
