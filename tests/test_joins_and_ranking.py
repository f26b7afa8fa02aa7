"""Tests for the join and ranking operators that mitigate data skew from hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.helpers import get_physical_plan, settings
from tillworks.operators import joins
from tillworks.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from tillworks.operators.ranking import top_per_group, with_previous, with_totals_before


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 41)
    return spark.range(8000, numPartitions=32).withColumn("key", key)


def test_broadcast_depends_on_measured_lookup_size(spark, facts):
    def is_broadcast(text_length):
        lookup_df = spark.range(10).select(
            F.col("id").alias("key"), F.repeat(F.lit("x"), text_length).alias("text")
        )
        return "BroadcastHashJoin" in get_physical_plan(
            Lookup.of(lookup_df).join_to(facts, ["key"])
        )

    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert is_broadcast(10)
        assert not is_broadcast(1000)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("matches", [None, "count"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    facts, as_if_large, monkeypatch, how, matches
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    lookup_df = facts.groupBy("key").count().filter("key < 30")
    joined_df = Lookup.of(lookup_df, matches).join_to(facts, ["key"], how)
    assert_rows_equal(
        joined_df,
        facts.join(lookup_df, "key", how).select(*joined_df.columns).collect(),
    )
    if how != "anti":
        partition_count = (
            joined_df.select("key", F.spark_partition_id().alias("task"))
            .filter("key = 0")
            .distinct()
            .count()
        )
        assert partition_count >= 4


def test_top_per_group_applies_limit_before_shuffle(facts):
    plan = get_physical_plan(top_per_group(facts, ["key"], ["id"], 3))
    assert plan.count("WindowGroupLimit") == 2


def test_running_totals_match_plain_window_and_split_hot_key(facts, as_if_large):
    totals_df = with_totals_before(
        facts, ["key"], [F.desc("id")], rows=F.lit(1), ids=F.col("id")
    )
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = facts.select(
        "id", F.row_number().over(window) - 1, F.sum("id").over(window) - F.col("id")
    )
    assert_rows_equal(totals_df.select("id", "rows", "ids"), expected_df.collect())
    assert totals_df.filter("key = 0").select("_slice").distinct().count() >= 3


def test_with_previous_crosses_slice_boundaries(spark, as_if_large):
    input_df = spark.range(-300, 300, 3).withColumn("value", -F.col("id"))
    result_df = with_previous(input_df, "id", ["value"]).select("id", "previous.value")
    assert_rows_equal(
        result_df,
        [
            (row_id, 3 - row_id if row_id > -300 else None)
            for row_id in range(-300, 300, 3)
        ],
    )
