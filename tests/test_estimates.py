"""Test that sketches and samples stay within their stated error bounds."""

from collections import Counter
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, create_duckdb_connection
from tests.helpers import create_catalog_df, create_df, settings
from tillworks.operators import sketches
from tillworks.operators.sampling import stratified_sample
from tillworks.plans.estimates import queries
from tillworks.plans.geo.queries import purchases_with_country
from tillworks.plans.index import equivalent_sql
from tillworks.sources.dataset import Dataset

LISTED_PURCHASES = "FROM purchases WHERE ip_address <> '' AND category IN (SELECT category FROM product_catalog)"


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, sql) -> list[tuple]:
    return create_duckdb_connection(data_dir).execute(sql).fetchall()


def approx_count(count, scale=None):
    return pytest.approx(count, abs=max(2, 0.05 * (scale or count)))


def test_buyers_per_country(spark, data_dir):
    from_clause = (
        f"FROM ({equivalent_sql(purchases_with_country)}) WHERE country IS NOT NULL"
    )
    exact = run_reference_sql(
        data_dir,
        f"SELECT country, count(*), count(DISTINCT ip_address) {from_clause} GROUP BY 1",
    )
    actual = sorted(
        map(tuple, queries.approx_buyers_per_country(spark, data_dir).collect())
    )
    assert actual == [
        (country, purchases, approx_count(buyers))
        for country, purchases, buyers in sorted(exact)
    ]


def test_rolling_buyers(spark, data_dir):
    exact = run_reference_sql(
        data_dir,
        f"""SELECT DISTINCT category, dt, count(*) OVER one_day, count(DISTINCT ip_address) OVER one_day,
                   count(DISTINCT ip_address) OVER (PARTITION BY category ORDER BY dt::DATE RANGE 6 PRECEDING)
            {LISTED_PURCHASES} WINDOW one_day AS (PARTITION BY category, dt)""",
    )
    actual = sorted(
        map(tuple, queries.approx_rolling_buyers(spark, data_dir).collect())
    )
    assert actual == [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in sorted(exact)
    ]


def test_price_quantiles(spark, data_dir):
    sorted_prices_sql = "SELECT category, list(price ORDER BY price) FROM purchases WHERE price IS NOT NULL GROUP BY 1"
    prices = dict(run_reference_sql(data_dir, sorted_prices_sql))
    actual = queries.approx_price_quantiles(spark, data_dir).collect()
    assert Counter(row.category for row in actual) == dict.fromkeys(prices, 5)
    for category, percentile, count, estimate in actual:
        assert count == len(prices[category])
        ranks = [
            rank
            for rank, price in enumerate(prices[category], start=1)
            if price == estimate
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 200 + 1
        )


@pytest.mark.parametrize("chunk_rows", [5000, 1_000_000])
def test_heavy_hitter_addresses(spark, data_dir, chunk_rows):
    exact = dict(
        run_reference_sql(
            data_dir,
            "SELECT ip_address, count(*) FROM purchases WHERE ip_address <> '' GROUP BY 1",
        )
    )
    total = sum(exact.values())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2500"}):
        actual = sketches.find_heavy_hitter_addresses(
            Dataset(spark, data_dir).purchases, chunk_rows=chunk_rows
        ).collect()
    assert {address for address in exact if exact[address] >= total / 1000} <= {
        row.ip_address for row in actual
    }
    for address, estimate, total_count in actual:
        assert total_count == total and exact[address] >= total / 2000
        assert abs(estimate - exact[address]) <= total / 2000


def test_audience_overlap(spark, data_dir):
    buyers = dict(
        run_reference_sql(
            data_dir,
            f"SELECT category, list(DISTINCT ip_address) {LISTED_PURCHASES} GROUP BY 1",
        )
    )
    expected = []
    for a, b in combinations(sorted(buyers), 2):
        union_size = len({*buyers[a], *buyers[b]})
        expected.append(
            (
                a,
                b,
                approx_count(union_size),
                approx_count(len(buyers[a]) + len(buyers[b]) - union_size, union_size),
            )
        )
    assert (
        sorted(
            map(
                tuple,
                queries.approx_category_audience_overlap(spark, data_dir).collect(),
            )
        )
        == expected
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    purchases = spark.range(600_000).select(
        F.when(F.col("id") < 300_000, "A").otherwise("B").alias("category"),
        (F.col("id") % 500_000).cast("string").alias("ip_address"),
        F.lit("2024-03-01").alias("dt"),
    )
    catalog = create_catalog_df(spark, {"a": "A", "b": "B"})
    (pair,) = sketches.audience_overlap(purchases, catalog).collect()
    assert tuple(pair) == (
        "A",
        "B",
        approx_count(500_000),
        approx_count(100_000, 500_000),
    )
    daily_sketches = sketches.daily_buyer_sketches(purchases, catalog)
    assert all(len(row.buyers) < 17_000 for row in daily_sketches.collect())
    assert [
        row.buyers_7d for row in sketches.rolling_buyers(daily_sketches).collect()
    ] == [approx_count(300_000)] * 2


def test_sample_is_subset_of_input_with_weights_summing_to_stratum_size(
    spark, data_dir
):
    rows = run_reference_sql(data_dir, "FROM purchases")
    sample = queries.sample_purchases_by_category(spark, data_dir).collect()
    assert Counter(row[:6] for row in sample) <= Counter(rows)
    for category, stratum_size in Counter(row[3] for row in rows).items():
        sampled = [row for row in sample if row.category == category]
        assert len(sampled) == min(stratum_size, 200) and {
            row.weight for row in sampled
        } == {stratum_size / len(sampled)}
        days, sampled_days = (
            pd.Series([row[5] for row in records if row[3] == category])
            for records in (rows, sampled)
        )
        assert (
            max(
                abs((days <= day).mean() - (sampled_days <= day).mean())
                for day in set(days)
            )
            <= 0.2
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    purchases = Dataset(spark, odd_dir).purchases
    sample = stratified_sample(purchases, "category", 20).collect()
    assert_rows_equal(
        stratified_sample(purchases.repartition(5), "category", 20), sample
    )
    assert set(stratified_sample(purchases, "category", 20, seed=1).collect()) != set(
        sample
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    values = [0] * 300 + [1 + i // 3 for i in range(300)] + list(range(1000, 1300))
    df = create_df(
        spark,
        [(stratum, value) for stratum in range(60) for value in values],
        "stratum INT, value INT",
    )
    group_counts = Counter(
        (row.value > 0) + (row.value >= 1000)
        for row in stratified_sample(df, "stratum", 90).collect()
    )
    assert list(group_counts.values()) == [pytest.approx(1800, rel=0.06)] * 3
