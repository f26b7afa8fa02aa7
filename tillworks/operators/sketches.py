"""Approximate aggregations using bounded-size, mergeable sketches. Raw addresses and prices are never shuffled."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import to_epoch_day
from tillworks.operators.countries import CountryLookup
from tillworks.operators.purchases import filter_in_catalog, filter_with_buyer
from tillworks.operators.ranking import with_totals_before
from tillworks.workspace import materialize_and_measure

# 2**14 registers or samples give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
_ADDRESSES_PER_CHUNK = 2_000_000


def _count_and_sketch() -> list[Column]:
    return [
        F.count("*").alias("purchase_count"),
        F.hll_sketch_agg("ip_address", SKETCH_BITS).alias("buyers"),
    ]


def buyers_per_country(purchases: DataFrame, countries: CountryLookup) -> DataFrame:
    """Return the exact purchase count and a HyperLogLog estimate of distinct addresses per country."""
    sketches = countries.located(purchases).groupBy("country").agg(*_count_and_sketch())
    return sketches.select(
        "country",
        "purchase_count",
        F.hll_sketch_estimate("buyers").alias("buyer_estimate"),
    )


def daily_buyer_sketches(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the purchase count and an HLL sketch of ``buyers`` (at most 17 kB) per catalog category and day."""
    return (
        filter_in_catalog(filter_with_buyer(purchases), catalog, "category")
        .groupBy("category", "dt")
        .agg(*_count_and_sketch())
    )


def rolling_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct buyers using only the output of `daily_buyer_sketches`."""

    def get_current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("days_later") == 0, value))

    window_end = F.date_from_unix_date(
        to_epoch_day(F.col("dt")) + F.col("days_later")
    ).cast("string")
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy("category", window_end.alias("dt"))
        .agg(
            get_current_day_value(F.col("purchase_count")).alias("purchase_count"),
            get_current_day_value(F.hll_sketch_estimate("buyers")).alias("buyers_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_7d"),
        )
        .filter(F.col("purchase_count").isNotNull())
    )


def price_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate price percentiles per category. Each estimate is an observed price."""
    estimates = F.percentile_approx(
        "price", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "price_estimate")
    return (
        purchases.filter(F.col("price").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("price_count"), estimates.alias("estimates"))
        .select("category", "price_count", by_percentile)
        .select("category", "pct", "price_count", "price_estimate")
    )


def find_heavy_hitter_addresses(
    purchases: DataFrame,
    inverse_support: int = 1000,
    chunk_rows: int = _ADDRESSES_PER_CHUNK,
) -> DataFrame:
    """Return every address with at least ``1 / inverse_support`` of purchases, and none below half that share.

    Runs in a single pass. Each chunk emits only the addresses that reach half the share locally, which
    bounds its output size. Estimates undercount by less than half the share overall.
    """
    inverse_error = 2 * inverse_support
    schema = pa.schema([("ip_address", pa.string()), ("rows", pa.int64())])

    def summarize_chunk(chunk: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        addresses = pa.chunked_array(chunk)
        counts = pa.record_batch(pc.value_counts(addresses).flatten(), schema=schema)
        yield counts.filter(
            pc.greater_equal(pc.multiply(counts["rows"], inverse_error), len(addresses))
        )
        yield pa.record_batch([[None], [len(addresses)]], schema=schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch["ip_address"])
            if sum(map(len, chunk)) >= chunk_rows:
                yield from summarize_chunk(chunk)
                chunk = []
        if chunk:
            yield from summarize_chunk(chunk)

    # The sentinel row with a null address holds the total purchase count.
    estimates, totals = materialize_and_measure(
        filter_with_buyer(purchases)
        .select("ip_address")
        .mapInArrow(summarize_partition, "ip_address STRING, rows BIGINT")
        .groupBy("ip_address")
        .agg(F.sum("rows").alias("count_estimate")),
        purchases=F.max("count_estimate"),
    )
    total = F.lit(totals["purchases"]).cast("bigint")
    is_heavy_hitter = F.col("ip_address").isNotNull() & (
        F.col("count_estimate") * inverse_error >= total
    )
    return estimates.filter(is_heavy_hitter).withColumn("total_count", total)


def audience_overlap(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the buyer union and intersection sizes for each pair of catalog categories.

    Builds one theta sketch per category and combines only the sketches, once per output row.
    """
    sketches = (
        filter_in_catalog(filter_with_buyer(purchases), catalog, "category")
        .groupBy("category")
        .agg(F.theta_sketch_agg("ip_address", SKETCH_BITS).alias("buyers"))
    )
    indexed = with_totals_before(sketches, [], ["category"], number=F.lit(1))
    left = indexed.select(
        F.col("category").alias("category_a"),
        F.col("buyers").alias("buyers_a"),
        "number",
    )
    right = indexed.filter(F.col("number") > 0).select(
        F.col("category").alias("category_b"),
        F.col("buyers").alias("buyers_b"),
        F.explode(F.sequence(F.lit(0), F.col("number") - 1)).alias("number"),
    )
    union = F.theta_sketch_estimate(F.theta_union("buyers_a", "buyers_b", SKETCH_BITS))
    intersection = F.theta_sketch_estimate(F.theta_intersection("buyers_a", "buyers_b"))
    return left.join(right, "number").select(
        "category_a",
        "category_b",
        union.alias("either_estimate"),
        F.least(intersection, union).alias("both_estimate"),
    )
