"""Queries backed by machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import validate_date_string
from tillworks.models import (
    categories,
    demand,
    propensity,
    recommendations,
    segments,
    suspicion,
)
from tillworks.sources.dataset import Dataset


def classify_unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on catalog names and predict a category for each sold product not in the catalog."""
    dataset = Dataset(spark, data_dir)
    return categories.classify_unlisted(dataset.purchases, dataset.product_catalog)


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2024-03-17"
) -> DataFrame:
    """Forecast daily purchases per category for the week after ``cutoff_date``, alongside actuals."""
    dataset = Dataset(spark, data_dir)
    return demand.forecast_demand(
        dataset.purchases, dataset.product_catalog, cutoff_date
    )


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category from weekly product sales."""
    dataset = Dataset(spark, data_dir)
    return demand.price_elasticity(dataset.purchases, dataset.product_catalog)


def segment_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyer IP addresses into eight segments by category mix."""
    dataset = Dataset(spark, data_dir)
    return segments.segment_buyers(dataset.purchases, dataset.product_catalog)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2024-03-17"
) -> DataFrame:
    """Recommend five products per buyer IP address that it has not purchased as of ``cutoff_date``."""
    dataset = Dataset(spark, data_dir)
    history_df = dataset.purchases.filter(
        F.col("dt") <= validate_date_string(cutoff_date)
    )
    return recommendations.recommend(history_df, dataset.product_catalog)


def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2024-03-10"
) -> DataFrame:
    """Predict the probability of a repeat purchase within 14 days for each buyer IP address."""
    return propensity.repeat_propensity(Dataset(spark, data_dir).purchases, cutoff_date)


def score_suspicious_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per IP address from its purchase rate, prices, hours and products."""
    dataset = Dataset(spark, data_dir)
    return suspicion.score_addresses(dataset.purchases, dataset.product_catalog)
