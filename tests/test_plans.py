"""Regression tests for the physical plan properties that the jobs need to scale."""

import re

from tests.helpers import get_physical_plan, capture_return_values
from tillworks.operators import sampling
from tillworks.operators.purchases import deduplicate
from tillworks.sources.dataset import Dataset


def test_large_sample_shuffles_only_hashes_and_ranks_within_partitions_first(
    spark, small_dir, monkeypatch
):
    ranked_dfs = capture_return_values(monkeypatch, sampling, "top_per_group")
    purchases_df = Dataset(spark, small_dir).purchases
    sample_df = sampling.stratified_sample(purchases_df, "category", 2000)
    plan = re.sub(r"#\d+L?", "", get_physical_plan(ranked_dfs[0]))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert shuffle_keys == ["stratum", "stratum, _task", "stratum, high, low"]
    assert "BroadcastHashJoin" in get_physical_plan(sample_df)
    assert sample_df.count() == sum(
        min(size, 2000)
        for _, size in purchases_df.groupBy("category").count().collect()
    )


def test_deduplication_does_not_sort(spark, small_dir):
    assert "Sort" not in get_physical_plan(
        deduplicate(Dataset(spark, small_dir).purchases)
    )
