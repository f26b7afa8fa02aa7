"""Tests that large aggregations scale their task count with table size without changing results. All data is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.helpers import (
    create_catalog_df,
    purchase,
    create_purchases_df,
    capture_return_values,
    settings,
)
from tillworks.models.recommendations import recommend
from tillworks.operators import grouping, purchases
from tillworks.operators.sessions import address_sessions

TASK_ROWS = 100
BUYER_IPS = [f"10.0.{i // 250}.{i % 250}" for i in range(1500)]
GATEWAY_IP = "10.9.9.9"


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {grouping.ROWS_PER_TASK_SETTING: str(TASK_ROWS)}):
        yield


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_reduce_by_key_avoids_partition_skew_on_hot_keys(spark, monkeypatch):
    shuffled_dfs = capture_return_values(monkeypatch, grouping, "spread_by_key")
    purchases_df = create_purchases_df(
        spark, [purchase(ip=ip) for ip in BUYER_IPS + [GATEWAY_IP, None] * 1000]
    )
    counts_df = grouping.reduce_by_key(
        purchases_df, ["ip_address"], lambda df: df.groupBy("ip_address").count()
    )
    assert_rows_equal(
        counts_df, [(GATEWAY_IP, 1000), (None, 1000), *((ip, 1) for ip in BUYER_IPS)]
    )
    assert get_max_partition_rows(shuffled_dfs[0]) <= 2 * TASK_ROWS


def test_recommendations_limit_partition_size(spark):
    history_df = create_purchases_df(
        spark,
        [purchase(ip=ip) for ip in BUYER_IPS]
        + [purchase("Lamp", ip=GATEWAY_IP)] * 1000,
    )
    recommendations_df = recommend(
        history_df, create_catalog_df(spark, {"Kettle": "HOME", "Lamp": "HOME"})
    )
    assert_rows_equal(
        recommendations_df.drop("score"),
        [(GATEWAY_IP, 1, "Kettle"), *((ip, 1, "Lamp") for ip in BUYER_IPS)],
    )
    assert get_max_partition_rows(recommendations_df) <= TASK_ROWS


def test_sessionization_limits_partition_size(spark):
    timestamps = [
        "2024-03-01 12:00:00+0000",
        "2024-03-01 13:30:00+0100",
        "2024-03-01 13:00:01+0000",
    ]
    hot_key_rows = [
        purchase(time=timestamp, category=category, ip=GATEWAY_IP)
        for timestamp, category in zip(timestamps, ["A", "B", None])
    ]
    sessions_df = address_sessions(
        create_purchases_df(
            spark,
            [purchase(ip=ip) for ip in [*BUYER_IPS, "", None]] + hot_key_rows * 300,
        )
    )
    noon_epoch = 1_709_294_400
    gateway_sessions = [
        (GATEWAY_IP, noon_epoch, noon_epoch + 1800, 600, 6000.0, 2),
        (GATEWAY_IP, noon_epoch + 3601, noon_epoch + 3601, 300, 3000.0, 0),
    ]
    assert_rows_equal(
        sessions_df,
        [
            *gateway_sessions,
            *((ip, noon_epoch, noon_epoch, 1, 10.0, 1) for ip in BUYER_IPS),
        ],
    )
    assert get_max_partition_rows(sessions_df) <= 2 * TASK_ROWS


def test_deduplication_limits_partition_size(spark):
    unique_rows = [purchase(ip=ip) for ip in BUYER_IPS]
    duplicate_rows = [
        purchase(None, ip=GATEWAY_IP, dt="2024-02-28"),
        purchase(None, ip=GATEWAY_IP),
    ]
    zero_price_rows = [purchase(price=0.0), purchase(price=-0.0)]
    deduplicated_df = purchases.deduplicate(
        create_purchases_df(spark, unique_rows + duplicate_rows * 500 + zero_price_rows)
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (*duplicate_rows[0], 1000),
            (*zero_price_rows[0], 2),
            *((*row, 1) for row in unique_rows),
        ],
    )
    assert get_max_partition_rows(deduplicated_df) <= 2 * TASK_ROWS


def test_daily_inventory_limits_distinct_rows_per_partition(spark, monkeypatch):
    distinct_dfs = capture_return_values(
        monkeypatch, purchases, "with_purchase_seconds"
    )
    rows = [purchase(ip=ip) for ip in BUYER_IPS] + [
        purchase(time=None, dt="2024-03-03")
    ] * 1000
    noon_epoch = 1_709_294_400
    expected = [
        ("2024-03-01", 1500, 1500, 0, 0, noon_epoch, noon_epoch),
        ("2024-03-02", 0, 0, 0, 0, None, None),
        ("2024-03-03", 1000, 1, 1000, 1000, None, None),
    ]
    assert_rows_equal(
        purchases.daily_inventory(create_purchases_df(spark, rows)), expected
    )
    assert get_max_partition_rows(distinct_dfs[0]) <= 2 * TASK_ROWS
