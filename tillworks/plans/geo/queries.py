"""Queries on IP blocks, countries and sales by country."""

from pyspark.sql import DataFrame, SparkSession
from tillworks.operators import address_ranges, geography
from tillworks.operators.countries import CountryLookup, register_find_country
from tillworks.operators.subnets import find_heavy_hitter_subnets
from tillworks.schemas import GEO_LOCATIONS
from tillworks.sources.dataset import Dataset
from tillworks.sources.tables import Table, store
from tillworks.workspace import scratch_folder

ADDRESSES_WITH_COUNTRY = """
    SELECT ip_address, find_country(ip_address) AS country, purchase_count
    FROM (SELECT ip_address, count(*) AS purchase_count FROM {purchases} GROUP BY ip_address)
"""
TOP_PURCHASES_PER_COUNTRY = """
    SELECT find_country(ip_address) AS country, place, price, purchase_dt, ip_address, product_name
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY find_country(ip_address) ORDER BY price DESC, purchase_dt, ip_address, product_name
        ) AS place
        FROM {purchases}
        WHERE price IS NOT NULL AND find_country(ip_address) IS NOT NULL
    )
    WHERE place <= 10
    ORDER BY find_country(ip_address), place
"""


def find_overlapping_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or nested IP blocks that could make a lookup ambiguous."""
    return address_ranges.overlapping_blocks(Dataset(spark, data_dir).ip_blocks)


def flatten_country_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minimal set of disjoint ranges that gives the same lookup results as the IP blocks."""
    return store(
        address_ranges.flatten_blocks(Dataset(spark, data_dir).ip_blocks),
        scratch_folder(spark, "ranges"),
    )


def purchases_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with its numeric IP address and country."""
    dataset = Dataset(spark, data_dir)
    return CountryLookup(dataset.ip_blocks, dataset.geo_locations).with_country(
        dataset.purchases
    )


def find_country_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``find_country`` SQL function in the session and apply it to each buyer IP address."""
    dataset = Dataset(spark, data_dir)
    register_find_country(dataset.ip_blocks, dataset.geo_locations)
    return spark.sql(ADDRESSES_WITH_COUNTRY, purchases=dataset.purchases)


def top_purchases_per_country_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive purchases per country, using ``find_country`` in multiple SQL clauses."""
    dataset = Dataset(spark, data_dir)
    register_find_country(dataset.ip_blocks, dataset.geo_locations)
    return spark.sql(TOP_PURCHASES_PER_COUNTRY, purchases=dataset.purchases)


def lookup_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the purchase count and spend excluded from the country report by day and reason."""
    dataset = Dataset(spark, data_dir)
    return geography.lookup_outcomes(
        dataset.purchases, dataset.ip_blocks, dataset.geo_locations
    )


def uncovered_ranges_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in IP block coverage that have purchases, with the countries of the adjacent ranges."""
    dataset = Dataset(spark, data_dir)
    return geography.find_gaps_with_purchases(dataset.purchases, dataset.ip_blocks)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and spend at country, continent and global level, per category and overall."""
    dataset = Dataset(spark, data_dir)
    return geography.spend_cube(
        dataset.purchases, dataset.ip_blocks, dataset.geo_locations
    )


def top_categories_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's three most purchased categories and its affinity for each."""
    dataset = Dataset(spark, data_dir)
    return geography.top_categories_per_country(
        dataset.purchases, CountryLookup(dataset.ip_blocks, dataset.geo_locations)
    )


def top_networks_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill the country report down to each country's top ten IP blocks by revenue."""
    dataset = Dataset(spark, data_dir)
    return geography.top_networks_per_country(
        dataset.purchases, dataset.ip_blocks, dataset.geo_locations
    )


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's purchase distribution by local weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return geography.local_hour_profile(
        dataset.purchases, CountryLookup(dataset.ip_blocks, dataset.geo_locations)
    )


def heavy_subnet_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific subnets that each reach 0.5% of purchases, excluding nested heavy hitters."""
    return find_heavy_hitter_subnets(Dataset(spark, data_dir).purchases)
