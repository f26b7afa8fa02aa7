"""Buyer behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import baskets, buyers, rings, sequences, sessions
from tillworks.sources.dataset import Dataset


def address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each address's purchases with a 30-minute inactivity timeout."""
    return sessions.address_sessions(Dataset(spark, data_dir).purchases)


def purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with five or more purchases within one minute, a sign of bots or card testing."""
    return sessions.purchase_bursts(Dataset(spark, data_dir).purchases)


def address_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer address from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.compute_rfm_scores(Dataset(spark, data_dir).purchases)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each weekly cohort of new addresses."""
    return buyers.cohort_retention(Dataset(spark, data_dir).purchases)


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category transition probabilities and mean time gaps from each address's consecutive purchases."""
    return sequences.category_transitions(Dataset(spark, data_dir).purchases)


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the purchase transition graph."""
    data = Dataset(spark, data_dir)
    return sequences.product_flow_rank(data.purchases, data.product_catalog)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's top five co-purchased products (same address, same day)."""
    data = Dataset(spark, data_dir)
    return baskets.bought_together(data.purchases, data.product_catalog)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets as candidates for product bundles."""
    data = Dataset(spark, data_dir)
    return baskets.frequent_sets(data.purchases, data.product_catalog)


def coordinated_address_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of addresses that repeatedly buy the same product in the same second."""
    return rings.address_rings(Dataset(spark, data_dir).purchases)
