"""Hierarchical heavy hitters: subnets that account for a significant share of purchases."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.addresses import ADDRESS_BITS, network_start
from tillworks.operators.countries import with_ip_number
from tillworks.operators.joins import Lookup
from tillworks.workspace import materialize_and_measure

_MIDDLE_LENGTH = 16


def find_heavy_hitter_subnets(
    purchases: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return the narrowest subnets with at least ``1 / inverse_support`` of purchases, net of reported descendants.

    Counts are exact. The first pass aggregates the 65,536 /16 subnets, and the second counts individual
    addresses only within the heavy ones. At most ``inverse_support`` subnets per prefix length are
    heavy, so the final step, which subtracts descendant counts, has a small, bounded input.
    """
    addresses = (
        with_ip_number(purchases)
        .where(F.col("ip_number").isNotNull())
        .select(
            "ip_number",
            network_start(F.col("ip_number"), F.lit(_MIDDLE_LENGTH)).alias("ip_start"),
        )
    )
    subnet_counts, totals = materialize_and_measure(
        addresses.groupBy("ip_start").count(), purchases=F.sum("count")
    )
    min_count = max(1, -(-(totals["purchases"] or 0) // inverse_support))

    def find_heavy_prefixes(
        counts: DataFrame, min_length: int, max_length: int
    ) -> DataFrame:
        return (
            counts.withColumn(
                "prefix_length",
                F.explode(F.sequence(F.lit(min_length), F.lit(max_length))),
            )
            .groupBy(
                network_start(F.col("ip_start"), F.col("prefix_length")).alias(
                    "ip_start"
                ),
                "prefix_length",
            )
            .agg(F.sum("count").alias("total_count"))
            .where(F.col("total_count") >= min_count)
        )

    def subtract_descendants(prefixes: pd.DataFrame) -> pd.DataFrame:
        reported = []
        for start, length, total in prefixes.sort_values(
            "prefix_length", ascending=False
        ).itertuples(index=False):
            end = start + 2 ** (ADDRESS_BITS - length)
            residual = total - sum(
                inner_count
                for inner_start, _, inner_count, _ in reported
                if start <= inner_start < end
            )
            if residual >= min_count:
                reported.append((start, length, residual, total))
        return pd.DataFrame(
            reported, columns=["ip_start", "prefix_length", "own_count", "total_count"]
        )

    heavy_subnets = Lookup.of(
        subnet_counts.where(F.col("count") >= min_count).select("ip_start")
    )
    ip_counts = (
        heavy_subnets.join_to(addresses, ["ip_start"], "semi")
        .groupBy(F.col("ip_number").alias("ip_start"))
        .count()
    )
    return (
        find_heavy_prefixes(subnet_counts, 0, _MIDDLE_LENGTH)
        .unionByName(find_heavy_prefixes(ip_counts, _MIDDLE_LENGTH + 1, ADDRESS_BITS))
        .groupBy()
        .applyInPandas(
            subtract_descendants,
            "ip_start BIGINT, prefix_length INT, own_count BIGINT, total_count BIGINT",
        )
    )
