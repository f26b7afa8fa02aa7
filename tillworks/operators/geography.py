"""Sales aggregations by buyer location, and coverage reports for the country lookup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.addresses import is_ipv6
from tillworks.functions.numbers import count_and_spend, sum_columns
from tillworks.functions.times import extract_local_hour
from tillworks.operators.address_ranges import (
    resolve_country_ranges,
    split_ranges_by_bucket,
    find_coverage_gaps,
    join_ranges,
    resolve_most_specific_ranges,
)
from tillworks.operators.columns import named_struct, with_column_once
from tillworks.operators.countries import CountryLookup, with_ip_number
from tillworks.operators.joins import Lookup
from tillworks.operators.ranking import top_per_group
from tillworks.workspace import materialize_and_measure

_TOTALS = ("purchase_count", "spend")


def spend_cube(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Roll up purchases, spend and exact distinct buyers by country, continent and world, per category and overall.

    Each IP address maps to one country, so buyer counts are additive across countries. Distinct buyers
    are counted only at country level, and the higher levels sum those few rows.
    """
    country_lookup = CountryLookup(blocks, locations, "continent_name")
    per_category = purchases.groupBy("ip_address", "category").agg(*count_and_spend())
    overall = per_category.groupBy("ip_address").agg(*sum_columns(*_TOTALS))
    buyers = per_category.withColumn("all_categories", F.lit(False)).unionByName(
        overall.withColumn("all_categories", F.lit(True)), allowMissingColumns=True
    )
    category_cols = ["all_categories", "category"]
    geo_cols = ["continent", "country"]
    geo_level = (
        F.when(F.grouping("country") == 0, "country")
        .when(F.grouping("continent") == 0, "continent")
        .otherwise("world")
    )
    return (
        country_lookup.located(buyers)
        .withColumnRenamed("continent_name", "continent")
        .groupBy(*category_cols, *geo_cols)
        .agg(*sum_columns(*_TOTALS), F.count("*").alias("buyer_count"))
        .groupingSets(
            [[*category_cols, *geo_cols], [*category_cols, "continent"], category_cols],
            *category_cols,
            *geo_cols,
        )
        .agg(geo_level.alias("geo_level"), *sum_columns(*_TOTALS, "buyer_count"))
        .select("geo_level", *geo_cols, *category_cols, *_TOTALS, "buyer_count")
    )


def top_categories_per_country(
    purchases: DataFrame, country_lookup: CountryLookup, limit: int = 3
) -> DataFrame:
    """Return each country's most purchased categories, with their ``share`` and its ``lift`` over the global share."""
    counts, totals = materialize_and_measure(
        country_lookup.located(purchases.filter(F.col("category").isNotNull()))
        .groupBy("country", "category")
        .agg(F.count("*").alias("purchase_count")),
        purchases=F.sum("purchase_count"),
    )
    share = F.col("purchase_count") / F.col("of_country")
    lift = share / (F.col("of_category") / F.lit(totals["purchases"]))
    return (
        top_per_group(
            counts, ["country"], [F.desc("purchase_count"), "category"], limit
        )
        .join(
            counts.groupBy("country").agg(F.sum("purchase_count").alias("of_country")),
            "country",
        )
        .join(
            counts.groupBy("category").agg(
                F.sum("purchase_count").alias("of_category")
            ),
            "category",
        )
        .select(
            "country",
            "place",
            "category",
            "purchase_count",
            share.alias("share"),
            lift.alias("lift"),
        )
    )


def _totals_with_distinct_addresses(purchases: DataFrame, *keys: str) -> DataFrame:
    """Aggregate purchase count, spend and distinct IP address count by ``keys``."""
    per_address = purchases.groupBy(*keys, "ip_number").agg(*count_and_spend())
    return per_address.groupBy(*keys).agg(
        *sum_columns(*_TOTALS), F.count("*").alias("address_count")
    )


def top_networks_per_country(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each country's top blocks by spend, attributing each purchase to the block that resolves its country."""
    geolocated = CountryLookup(
        blocks, locations, "network_start", "prefix_length"
    ).located(purchases)
    networks = _totals_with_distinct_addresses(
        geolocated, "country", "network_start", "prefix_length"
    )
    return top_per_group(
        networks,
        ["country"],
        [F.desc("spend"), "network_start", "prefix_length"],
        limit,
    ).select(
        "country",
        "place",
        F.col("network_start").alias("ip_start"),
        "prefix_length",
        *_TOTALS,
        "address_count",
    )


def local_hour_profile(
    purchases: DataFrame, country_lookup: CountryLookup
) -> DataFrame:
    """Aggregate each country's purchases by weekday (1 is Monday) and hour in the buyer's local time."""
    purchase_dt = F.col("purchase_dt")
    with_hour = with_column_once(
        purchases, "local_hour", extract_local_hour(purchase_dt)
    ).filter(F.col("local_hour").isNotNull())
    weekday = F.weekday(purchase_dt.substr(1, 10).try_cast("date")) + 1
    hourly_totals = (
        country_lookup.located(with_hour)
        .groupBy("country", weekday.alias("local_weekday"), "local_hour")
        .agg(*count_and_spend())
    )
    country_total = F.sum("purchase_count").over(Window.partitionBy("country"))
    return hourly_totals.withColumn("share", F.col("purchase_count") / country_total)


def lookup_outcomes(
    purchases: DataFrame, blocks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate purchase count and spend by day and country lookup outcome."""
    id_outcomes = locations.select(
        "country_id",
        F.when(F.col("country_name") != "", "found")
        .otherwise("unnamed")
        .alias("in_block"),
    )
    assigned = (
        resolve_country_ranges(blocks)
        .join(id_outcomes, "country_id", "left")
        .fillna({"in_block": "no_location"})
    )
    unassigned = resolve_most_specific_ranges(
        blocks.filter(F.col("country_id").isNull())
    )
    range_cols = ("bucket", "ip_start", "ip_end")
    facts = join_ranges(
        with_ip_number(purchases), Lookup.of(assigned.select(*range_cols, "in_block"))
    )
    facts = join_ranges(
        facts,
        Lookup.of(
            unassigned.select(
                *range_cols, F.lit("no_country_id").alias("in_unassigned")
            )
        ),
    )
    address = F.col("ip_address")
    outcome = (
        F.when(
            F.col("ip_number").isNotNull(),
            F.coalesce("in_block", "in_unassigned", F.lit("no_block")),
        )
        .when(address.isNull() | (address == ""), "missing")
        .when(is_ipv6(address), "ipv6")
        .otherwise("malformed")
    )
    return facts.groupBy("dt", outcome.alias("outcome")).agg(*count_and_spend())


def find_gaps_with_purchases(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return IP coverage gaps that have purchases, with their totals and the adjacent country IDs."""
    bound_cols = ("hole_start", "hole_end")
    neighbour_cols = ("country_id_before", "country_id_after")
    gaps = find_coverage_gaps(blocks).withColumns(
        {"hole_start": F.col("ip_start"), "hole_end": F.col("ip_end")}
    )
    gap_purchases = join_ranges(
        with_ip_number(purchases), Lookup.of(split_ranges_by_bucket(gaps)), "inner"
    )
    return (
        _totals_with_distinct_addresses(gap_purchases, *bound_cols, *neighbour_cols)
        .select(*bound_cols, *_TOTALS, "address_count", *neighbour_cols)
        .withColumnsRenamed({"hole_start": "ip_start", "hole_end": "ip_end"})
    )


def restate_spend(
    purchases: DataFrame, old_blocks: DataFrame, new_blocks: DataFrame
) -> DataFrame:
    """Compare spend per country ID under the old and new blocks, and count purchases that change country."""
    facts = with_ip_number(purchases)
    for id_col, blocks in (("old_id", old_blocks), ("new_id", new_blocks)):
        ranges = resolve_country_ranges(blocks).select(
            "bucket", "ip_start", "ip_end", F.col("country_id").alias(id_col)
        )
        facts = join_ranges(facts, Lookup.of(ranges))

    def sum_for_side(side: str, amount: Column) -> Column:
        return F.sum(F.when(F.col("side") == side, amount).otherwise(0))

    reassigned_count = F.when(F.col("old_id").eqNullSafe(F.col("new_id")), 0).otherwise(
        F.col("purchase_count")
    )
    sides = [
        named_struct(side=F.lit(side), country_id=F.col(f"{side}_id"))
        for side in ("old", "new")
    ]
    return (
        facts.groupBy("old_id", "new_id")
        .agg(*count_and_spend())
        .select("*", F.inline(F.array(*sides)))
        .groupBy("country_id")
        .agg(
            sum_for_side("old", F.col("spend")).alias("old_spend"),
            sum_for_side("new", F.col("spend")).alias("new_spend"),
            sum_for_side("old", reassigned_count).alias("moved_out"),
            sum_for_side("new", reassigned_count).alias("moved_in"),
        )
    )
