"""Test MaxScore top-k search against brute-force scoring of all pairs."""

import random

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.helpers import create_df
from tests.llm.helpers import assert_matches_equivalent_sql, with_conflicting_columns
from tillworks.llm import queries
from tillworks.llm.max_score import (
    Shard,
    quantize_embeddings,
    find_top_k_inner_products,
)


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id BIGINT, vector ARRAY<BIGINT>")
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return results


def test_query_matches_equivalent_sql(spark, medium_dir):
    assert_matches_equivalent_sql(queries.nearest_vectors, spark, medium_dir)


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(5000, 5000), (400, 7)])
def test_ties_and_heavily_duplicated_row_across_shards_and_blocks(
    spark, shard_rows, block_rows
):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.randint(0, 6))])
        for vec_id in range(1500)
    ]
    candidate_rows = rows + [(5000, [2, -1, 0, 1])] * 700
    duplicated_queries_df = create_vectors_df(spark, rows[::50] * 2)
    actual_df = find_top_k_inner_products(
        duplicated_queries_df,
        create_vectors_df(spark, candidate_rows),
        10,
        shard_rows,
        block_rows,
    )
    assert_rows_equal(actual_df, brute_force_top_k(rows[::50], candidate_rows, 10))


@pytest.mark.parametrize("sign", [1, -1])
def test_shard_search_is_exact_and_prunes_postings_when_bounds_allow(sign):
    rng = np.random.default_rng(2)
    vectors = rng.integers(1, 100, (20_000, 24))
    shard = Shard(np.arange(len(vectors)), vectors)
    query = sign * 2 ** np.arange(24)
    ids, scores = shard.search(query, 10, excluded_id=-1)
    assert list(ids) == list(np.argsort(-(vectors @ query), kind="stable")[:10])
    assert list(scores) == list(vectors[ids] @ query)
    assert sign < 0 or shard.postings_read < 0.1 * vectors.size


def test_excludes_invalid_vectors(spark):
    valid_rows = [(0, [0.5, -0.0001]), (1, [-1.0, 1.0]), (2, [])]
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [float("nan")]),
        (6, [float("-inf")]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = create_df(
        spark, valid_rows + invalid_rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"
    )
    vectors_df = quantize_embeddings(with_conflicting_columns(embeddings_df), 1024)
    quantized_rows = [(0, [512, -1]), (1, [-1024, 1024]), (2, [])]
    assert_rows_equal(
        find_top_k_inner_products(vectors_df, vectors_df),
        brute_force_top_k(quantized_rows, quantized_rows, 10),
    )


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_row_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert all(
        find_top_k_inner_products(*inputs).isEmpty()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    )


def test_raises_on_score_overflow():
    with pytest.raises(OverflowError):
        Shard(np.array([1]), np.array([[2**40]])).search(
            np.array([2**40]), 1, excluded_id=0
        )
