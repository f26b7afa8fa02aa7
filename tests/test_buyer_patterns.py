"""Test graph algorithms, ring detection, basket analysis and fuzzy name matching against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.helpers import (
    create_catalog_df,
    create_df,
    create_lines_df,
    purchase,
    create_purchases_df,
    capture_return_values,
    settings,
)
from tillworks.operators import rings
from tillworks.operators.baskets import co_occurrences, frequent_sets
from tillworks.operators.graphs import connected_components, page_rank
from tillworks.operators.name_matching import nearest_catalog_names
from tillworks.operators.rings import address_rings


def compute_expected_components(edges) -> dict:
    component = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 230)),
        (401, 400),
        (400, 401),
    ]
    assert_rows_equal(
        connected_components(create_df(spark, edges, "a INT, b INT")),
        compute_expected_components(edges).items(),
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 5), (4, 0, 1)]
    adjacency = np.zeros((6, 6))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    actual = page_rank(
        spark.range(6).toDF("node"),
        create_df(spark, edges, "source LONG, target LONG, weight LONG"),
        7,
    )
    assert_rows_equal(actual, enumerate(map(float, scores)))


@pytest.mark.parametrize(
    ("least_moments", "crowd_size"), [(3, 1), (3, 4), (3, 100), (1, 4), (4, 3)]
)
def test_rings_are_independent_of_hot_key_threshold(spark, least_moments, crowd_size):
    rng = random.Random(4)
    buyer_events = defaultdict(set)
    for group in range(6):
        buyers = [f"10.0.{group}.{host}" for host in range(12)]
        for second in range(group + 5):
            for buyer in rng.sample(buyers, rng.choice([2, 3, 4, 4, 9, 11])) + [
                "gateway"
            ] * (group > 3):
                buyer_events[buyer].add(
                    (f"Product {group}", f"2024-03-01 10:00:0{second}+0000")
                )
    edges = [
        (a, b)
        for a, b in combinations(buyer_events, 2)
        if len(buyer_events[a] & buyer_events[b]) >= least_moments
    ]
    ring_by_buyer = compute_expected_components(edges)
    degree = Counter(buyer for edge in edges for buyer in edge)
    ring_sizes = Counter(ring_by_buyer.values())
    assert len(ring_sizes) > 1

    rows = [
        purchase(name, time=time, ip=buyer)
        for buyer in buyer_events
        for name, time in buyer_events[buyer]
    ]
    actual = address_rings(
        create_purchases_df(spark, rows * 2), least_moments, crowd_size
    )
    assert_rows_equal(
        actual,
        [
            (buyer, ring, ring_sizes[ring], degree[buyer])
            for buyer, ring in ring_by_buyer.items()
        ],
    )


@pytest.mark.parametrize("least_moments", [2, 3])
def test_rings_limit_candidate_pairs_when_hot_key_sets_differ(
    spark, monkeypatch, least_moments
):
    rng = random.Random(5)
    buyer_events = {
        f"buyer {i}": set(rng.sample(range(60), 5 if i > 3 else 40)) for i in range(700)
    }
    edges = [
        (a, b)
        for a, b in combinations(buyer_events, 2)
        if len(buyer_events[a] & buyer_events[b]) >= least_moments
    ]
    ring_by_buyer = compute_expected_components(edges)
    degree = Counter(buyer for edge in edges for buyer in edge)
    candidate_dfs = capture_return_values(monkeypatch, rings, "_meetings")

    rows = [
        purchase(f"Product {event}", ip=buyer)
        for buyer in buyer_events
        for event in buyer_events[buyer]
    ]
    actual = address_rings(create_purchases_df(spark, rows), least_moments).drop(
        "ring_size"
    )
    assert_rows_equal(
        actual, [(buyer, ring, degree[buyer]) for buyer, ring in ring_by_buyer.items()]
    )
    assert sum(pairs.count() for pairs in candidate_dfs) < 4 * (len(rows) + len(edges))


def test_counts_billion_edge_ring_without_materializing_edges(spark):
    num_buyers = 50_000
    flash_sale = spark.range(3 * num_buyers).select(
        F.lit("Kettle").alias("product_name"),
        F.format_string("2024-03-01 10:00:0%d+0000", F.col("id") % 3).alias(
            "purchase_dt"
        ),
        F.format_string("buyer %d", F.floor(F.col("id") / 3)).alias("ip_address"),
    )
    actual = (
        address_rings(flash_sale).groupBy("ring_id", "ring_size", "link_count").count()
    )
    assert_rows_equal(actual, [("buyer 0", num_buyers, num_buyers - 1, num_buyers)])


def test_co_occurrences_are_summed_across_chunks(spark):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(2**40, 2**40 + 12), rng.choice([1, 1, 2, 3, 12]))
        for _ in range(300)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in product(basket, repeat=2)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = co_occurrences(
            create_df(spark, [(items,) for items in baskets], "items ARRAY<BIGINT>"),
            items_per_chunk=50,
        )
        assert_rows_equal(
            actual,
            [
                (None, None, len(baskets)),
                *((*pair, count) for pair, count in pair_counts.items()),
            ],
        )


def test_frequent_sets_count_basket_containing_entire_catalog(spark):
    names = [f"p{i:04}" for i in range(1500)]
    frequent_items = names[::300]
    baskets = [
        names,
        *[frequent_items] * 9,
        *([name] for name in names for _ in range(9)),
    ]
    rows = [
        purchase(name, ip=f"buyer {i}")
        for i, basket in enumerate(baskets)
        for name in basket
    ]
    actual = frequent_sets(
        create_purchases_df(spark, rows),
        create_catalog_df(spark, dict.fromkeys(names, "HOME")),
        10,
        10_000,
    )
    subsets = [
        subset for size in range(2, 6) for subset in combinations(frequent_items, size)
    ]
    assert_rows_equal(
        actual,
        [(",".join(subset), len(subset), 10, 10 / len(baskets)) for subset in subsets],
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_matches_all_names_within_max_edit_distance(spark, max_distance):
    rng = random.Random(8)

    def generate_names(count):
        return {
            "".join(rng.choices("abÉé \U0001f3d5", k=rng.randint(0, 9)))
            for _ in range(count)
        }

    catalog_names = generate_names(40)
    purchased_names = generate_names(600)
    nearest = {
        name: min(
            (edit_distance(name.lower().strip(), candidate.lower().strip()), candidate)
            for candidate in catalog_names
        )
        for name in purchased_names
    }
    catalog = create_catalog_df(spark, dict.fromkeys(catalog_names, "HOME"))
    actual = nearest_catalog_names(
        create_lines_df(spark, purchased_names).toDF("product_name"),
        catalog,
        max_distance,
    )
    assert_rows_equal(
        actual,
        [
            (name, candidate, distance)
            for name, (distance, candidate) in nearest.items()
            if distance <= max_distance
        ],
    )
