"""Tests that the models beat simple baselines on held-out data and handle edge cases."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.helpers import create_catalog_df, purchase, create_purchases_df
from tillworks.models import (
    categories,
    demand,
    propensity,
    recommendations,
    segments,
    suspicion,
)
from tillworks.plans.predictions import queries
from tillworks.sources.dataset import Dataset


def read_catalog_purchases(data_dir, join_key) -> pd.DataFrame:
    purchases = pd.read_parquet(f"{data_dir}/purchases.parquet")
    return purchases[
        purchases[join_key].isin(
            pd.read_parquet(f"{data_dir}/product_catalog.parquet")[join_key]
        )
    ]


def filter_with_ip_address(purchases: pd.DataFrame) -> pd.DataFrame:
    return purchases[purchases.ip_address.fillna("") != ""]


def test_category_predictions_meet_accuracy_threshold(spark, medium_dir):
    predictions = (
        queries.classify_unlisted_products(spark, medium_dir)
        .toPandas()
        .dropna(subset="recorded_category")
    )
    assert (
        len(predictions) >= 50
        and (predictions.predicted_category == predictions.recorded_category).mean()
        >= 0.8
    )


def test_classifies_all_unlisted_products_regardless_of_case_and_whitespace(spark):
    catalog_df = create_catalog_df(
        spark, {"Steel kettle": "HOME", "Dome tent": "OUTDOOR", "": "OUTDOOR"}
    )
    unlisted = [
        (" GLASS KETTLE ", "OUTDOOR"),
        (" GLASS KETTLE ", "HOME"),
        ("tent peg", "other"),
        ("?", None),
    ]
    ignored = [("Steel kettle", "HOME"), ("", "HOME"), (None, "HOME")]
    purchases_df = create_purchases_df(
        spark,
        [purchase(name, category=category) for name, category in unlisted + ignored],
    )
    predictions = {
        row[0]: row[1:]
        for row in categories.classify_unlisted(purchases_df, catalog_df).collect()
    }
    assert predictions.pop("?") in (("HOME", None), ("OUTDOOR", None))
    assert predictions == {
        " GLASS KETTLE ": ("HOME", "HOME"),
        "tent peg": ("OUTDOOR", None),
    }


def test_forecast_beats_four_week_mean_baseline(spark, medium_dir):
    purchases = read_catalog_purchases(medium_dir, "category")
    daily_mean = (
        purchases[purchases.dt.between("2024-02-19", "2024-03-17")]
        .groupby("category")
        .size()
        / 28
    )
    forecast = queries.forecast_category_demand(spark, medium_dir).toPandas()
    actual_counts = Counter(zip(purchases.category, purchases.dt))
    assert len(forecast) == 7 * len(daily_mean)
    assert list(forecast.actual_count) == [
        actual_counts[key] for key in zip(forecast.category, forecast.dt)
    ]
    baseline_error = (
        (forecast.actual_count - forecast.category.map(daily_mean)).abs().sum()
    )
    assert (
        forecast.actual_count - forecast.forecast_count
    ).abs().sum() <= 0.9 * baseline_error


def test_models_support_more_than_1000_categories(spark):
    catalog_df = create_catalog_df(spark, {f"item{i}x": f"C{i}" for i in range(1001)})
    rows = [
        purchase(f"Item{i}x", category=f"C{i}", ip=f"buyer {i}") for i in (0, 500, 1000)
    ]
    predictions_df = categories.classify_unlisted(
        create_purchases_df(spark, rows), catalog_df
    )
    assert_rows_equal(predictions_df, [(row[0], row[3], row[3]) for row in rows])
    assert_rows_equal(
        segments.segment_buyers(create_purchases_df(spark, rows), catalog_df).select(
            "segment_id"
        ),
        [(0,), (1,), (2,)],
    )


def run_forecast(spark, counts_by_days_ago: dict[int, int]) -> np.ndarray:
    dates = {
        days_ago: str(date(2024, 3, 17) - timedelta(days_ago))
        for days_ago in counts_by_days_ago
    }
    rows = [
        purchase(dt=dates[days_ago])
        for days_ago, count in counts_by_days_ago.items()
        for _ in range(count)
    ]
    forecast_df = demand.forecast_demand(
        create_purchases_df(spark, rows),
        create_catalog_df(spark, {"Kettle": "HOME"}),
        "2024-03-17",
    )
    return forecast_df.orderBy("dt").toPandas().forecast_count.to_numpy()


def test_forecast_uses_older_history_and_is_robust_to_outliers(spark):
    constant_demand = dict.fromkeys(range(56), 40)
    assert run_forecast(spark, constant_demand) == pytest.approx([40] * 7)
    assert (
        run_forecast(spark, constant_demand | dict.fromkeys(range(56, 112), 20)) > 42
    ).all()
    assert run_forecast(
        spark, constant_demand | {90: 1, 200: 1, 40_000: 1}
    ) == pytest.approx([40] * 7, rel=0.01)


def test_forecast_captures_exponential_growth_and_zero_sales_weekdays(spark):
    forecast = run_forecast(
        spark,
        {
            days_ago: round(400 / 1.1**days_ago)
            for days_ago in range(28)
            if days_ago % 7 != 3
        },
    )
    assert forecast == pytest.approx(
        [0 if horizon == 4 else 400 * 1.1**horizon for horizon in range(1, 8)], rel=0.12
    )


@pytest.mark.parametrize("last_known_day", ["2020-01-01", "2024-02-17", "2024-03-17"])
def test_forecast_is_complete_without_data_leakage(spark, odd_dir, last_known_day):
    dataset = Dataset(spark, odd_dir)
    with_future_df, without_future_df = (
        demand.forecast_demand(
            purchases_df, dataset.product_catalog, last_known_day
        ).drop("actual_count")
        for purchases_df in (
            dataset.purchases,
            dataset.purchases.where(F.col("dt") <= last_known_day),
        )
    )
    rows = with_future_df.collect()
    assert len(rows) == 4 * 7 and all(0 <= row.forecast_count < np.inf for row in rows)
    assert_rows_equal(without_future_df, rows)


def test_segments_are_compact_and_independent_of_partitioning(spark, medium_dir):
    purchases = filter_with_ip_address(read_catalog_purchases(medium_dir, "category"))
    profiles = pd.crosstab(purchases.ip_address, purchases.category, normalize="index")
    segments_df = queries.segment_buyers(spark, medium_dir)
    labels = (
        segments_df.toPandas()
        .set_index("ip_address")
        .segment_id.loc[profiles.index]
        .to_numpy()
    )
    centroids = profiles.groupby(labels).mean().to_numpy()
    squared_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        set(labels) == set(range(8))
        and (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    )
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.65 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )

    dataset = Dataset(spark, medium_dir)
    assert_rows_equal(
        segments.segment_buyers(
            dataset.purchases.repartition(5), dataset.product_catalog
        ),
        segments_df.collect(),
    )


@pytest.mark.parametrize("profiles", [1, 8, 9])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, profiles):
    rows = [
        purchase(category=category, ip=f"{buyer_prefix} {i}")
        for i in range(profiles)
        for buyer_prefix in "ab"
        for category in ["A"] * i + ["B", "unlisted", None]
    ]
    assignments = segments.segment_buyers(
        create_purchases_df(spark, rows), create_catalog_df(spark, {"a": "A", "b": "B"})
    ).collect()
    assert {row.segment_id for row in assignments} == set(range(min(profiles, 8)))
    assert (
        len({(row.purchase_count, row.segment_id) for row in assignments})
        == profiles
        == len(assignments) / 2
    )


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    purchases = filter_with_ip_address(
        read_catalog_purchases(medium_dir, "product_name")
    )
    is_train = purchases.dt <= "2024-03-17"
    train_products, holdout_products = (
        purchases[mask].groupby("ip_address").product_name.agg(set)
        for mask in (is_train, ~is_train)
    )
    buyer_counts = Counter(name for names in train_products for name in names)
    best_sellers = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    recommended = (
        queries.recommend_products(spark, medium_dir)
        .toPandas()
        .groupby("ip_address")
        .product_name.agg(set)
    )
    assert all(
        len(recommended[buyer] - train_products[buyer]) == 5
        for buyer in train_products.index
    )

    returning_buyers = train_products.index.intersection(holdout_products.index)
    hits = sum(
        bool(recommended[buyer] & holdout_products[buyer]) for buyer in returning_buyers
    )
    baseline = {
        buyer: [name for name in best_sellers if name not in train_products[buyer]][:5]
        for buyer in returning_buyers
    }
    assert hits >= 1.25 * sum(
        bool(holdout_products[buyer].intersection(baseline[buyer]))
        for buyer in returning_buyers
    )


def test_recommendations_match_brute_force_scoring(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    purchases = filter_with_ip_address(read_catalog_purchases(odd_dir, "product_name"))
    purchase_matrix = pd.crosstab(purchases.ip_address, purchases.product_name) > 0
    product_categories = (
        dataset.product_catalog.toPandas()
        .groupby("product_name")
        .category.min()[purchase_matrix.columns]
    )
    buyer_counts = purchase_matrix.sum()
    expected = []
    for buyer, is_purchased in purchase_matrix.iterrows():
        affinity = (
            is_purchased.groupby(product_categories).transform("sum")
            * buyer_counts
            / buyer_counts.groupby(product_categories).transform("sum")
        )
        prior_weight = recommendations.PRIOR_PRODUCTS
        scores = (affinity + prior_weight * buyer_counts / buyer_counts.sum()) / (
            is_purchased.sum() + prior_weight
        )
        expected += [
            (buyer, rank, score)
            for rank, score in enumerate(scores[~is_purchased].nlargest(2), start=1)
        ]
    assert_rows_equal(
        recommendations.recommend(
            dataset.purchases, dataset.product_catalog, limit=2
        ).drop("product_name"),
        expected,
    )


def test_propensity_meets_auc_and_calibration_thresholds(spark, medium_dir):
    predictions = queries.repeat_purchase_propensity(spark, medium_dir).toPandas()
    purchases = pd.read_parquet(f"{medium_dir}/purchases.parquet")
    holdout = purchases[purchases.dt.between("2024-03-11", "2024-03-24")]
    assert list(predictions.bought_again) == list(
        predictions.ip_address.isin(holdout.ip_address)
    )
    positive_count = predictions.bought_again.sum()
    negative_count = (~predictions.bought_again).sum()
    concordant_pairs = (
        predictions.probability.rank()[predictions.bought_again].sum()
        - positive_count * (positive_count + 1) / 2
    )
    assert concordant_pairs / (positive_count * negative_count) >= 0.78
    assert abs(predictions.probability.mean() - predictions.bought_again.mean()) <= 0.1


@pytest.mark.parametrize("last_known_day", ["2024-02-17", "2024-03-16"])
def test_propensity_scores_all_buyers_without_data_leakage(
    spark, odd_dir, last_known_day
):
    churned_buyer_df = create_purchases_df(
        spark, [purchase(time="", ip="never again", dt="2024-02-17")]
    )
    purchases_df = Dataset(spark, odd_dir).purchases.union(churned_buyer_df)
    history_df = purchases_df.where(F.col("dt") <= last_known_day)
    predictions_df = propensity.repeat_propensity(purchases_df, last_known_day).drop(
        "bought_again"
    )
    buyer_stats = (
        filter_with_ip_address(history_df.toPandas())
        .groupby("ip_address")
        .dt.agg(["size", "max"])
    )
    assert_rows_equal(
        predictions_df.where(F.col("probability").between(0, 1)).drop("probability"),
        buyer_stats.itertuples(),
    )
    assert_rows_equal(
        propensity.repeat_propensity(history_df, last_known_day).drop("bought_again"),
        predictions_df.collect(),
    )


def test_injected_bots_rank_among_most_suspicious_addresses(spark, medium_dir):
    dataset = Dataset(spark, medium_dir)
    catalog_purchases = read_catalog_purchases(medium_dir, "product_name")
    normal_sample = catalog_purchases.dropna().sample(40, random_state=0)
    # Four synthetic buyers, each anomalous in one feature.
    bot_purchases = {
        "pace": normal_sample.assign(
            purchase_dt=[f"2024-03-01 19:00:{second:02}+0000" for second in range(40)]
        ),
        "prices": normal_sample.assign(price=1.0),
        "hours": normal_sample.assign(
            purchase_dt=[f"2024-03-01 03:{minute:02}:00+0000" for minute in range(40)]
        ),
        "products": normal_sample.assign(
            product_name=catalog_purchases.product_name.value_counts().index[-1],
            price=None,
        ),
    }
    rows = [
        row
        for feature, purchases in bot_purchases.items()
        for row in purchases.assign(ip_address=feature).itertuples(index=False)
    ]
    bots_df = create_purchases_df(spark, rows)
    scores = suspicion.score_addresses(
        dataset.purchases.union(bots_df), dataset.product_catalog
    ).toPandas()
    top_scores = scores.nlargest(len(scores) // 100, "score").set_index("ip_address")
    assert top_scores.main_reason.reindex(list(bot_purchases)).to_dict() == {
        feature: feature for feature in bot_purchases
    }


def test_every_buyer_gets_a_finite_suspicion_score(spark, odd_dir):
    scores = (
        queries.score_suspicious_addresses(spark, odd_dir)
        .toPandas()
        .set_index("ip_address")
    )
    purchases = filter_with_ip_address(pd.read_parquet(f"{odd_dir}/purchases.parquet"))
    assert (
        scores.purchase_count.to_dict() == purchases.ip_address.value_counts().to_dict()
    )
    assert np.isfinite(scores.score).all()
