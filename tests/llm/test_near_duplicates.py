"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_equivalent_sql,
    create_documents_df,
    lower_ascii,
    random_words,
    split_words,
)
from tillworks.llm import near_duplicates, queries
from tillworks.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillworks.llm.shingles import TensoredBanding, shingle_hashes


def brute_force_groups(rows, width: int) -> list[tuple]:
    def build_shingles(text):
        words = split_words(lower_ascii(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    components = defaultdict(set)
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (a, b)
            and overlap
            and 5 * overlap >= 4 * (len(left) + len(right) - overlap)
            and a not in components[b]
        ):
            merged = components[a] | components[b] | {a, b}
            components.update(dict.fromkeys(merged, merged))
    assignments = [
        (doc_id, len(shingles), min(components[doc_id], default=doc_id))
        for doc_id, shingles in shingle_sets
    ]
    return [
        (doc_id, size, component_id, doc_id == component_id)
        for doc_id, size, component_id in assignments
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def assign_random_ids(rng: random.Random, texts: list[list[str]]) -> list[tuple]:
    return list(
        zip(rng.sample(range(10 * len(texts)), len(texts)), map(" ".join, texts))
    )


def test_query_matches_equivalent_sql(spark, medium_dir):
    assert_matches_equivalent_sql(queries.near_duplicates, spark, medium_dir)


def test_chains_sparse_clusters_and_shared_passages_with_large_scale_plans(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tillworks.llm.prefix_filter._HOSTS_PER_TILE", 10)
    monkeypatch.setattr("tillworks.operators.joins.HOT_KEY_ROWS", 30)
    monkeypatch.setattr("tillworks.operators.joins.SALTS_FOR_HOT_KEYS", 3)
    rng = random.Random(1)
    base, stream, passage = (random_words(rng, count) for count in (150, 400, 100))
    texts = [replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(120)]
    texts += [stream[start : start + 100] for start in range(0, 300, 7)]
    texts += [passage + random_words(rng, rng.randint(9, 30)) for _ in range(100)]
    rows = assign_random_ids(rng, texts)
    expected = brute_force_groups(rows, 4)
    assert 20 < sum(row[3] for row in expected) < 200
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows), 4).drop("row_key"),
        expected,
    )


def test_edge_cases_and_similarity_threshold_boundary(spark):
    words = random_words(random.Random(2), 300)
    at_threshold = [(20, " ".join(words[:104])), (21, " ".join(words[:84]))]
    below_threshold = [(22, " ".join(words[150:255])), (23, " ".join(words[150:234]))]
    extra_rows = [
        (24, "ONE\n"),
        (25, "É"),
        (26, "é"),
        (27, LONG_TEXT + " more"),
        (0, "and its id has a second text."),
    ]
    rows = EDGE_CASE_DOCUMENTS + at_threshold + below_threshold + extra_rows
    expected = brute_force_groups(rows, 5)
    assert {(21, 80, 20, False), (23, 80, 23, True)} < set(expected)
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows)).drop("row_key"),
        expected,
    )


def test_limits_comparisons_for_large_clusters_shared_passages_and_templates(
    spark, monkeypatch
):
    rng = random.Random(3)
    first_base = random_words(rng, 120)
    passage = random_words(rng, 100)
    second_base = first_base[:100] + random_words(rng, 20)
    texts = [
        replace_random_words(rng, base, 1)
        for base in (first_base, second_base)
        for _ in range(1000)
    ]
    texts += [passage + random_words(rng, 16) for _ in range(1000)]
    # Templated texts with eight variants per field. Every pair differs in at least two fields, so none is a near duplicate.
    template = random_words(rng, 100)
    field_variants = [[random_words(rng, 9) for _ in range(8)] for _ in range(4)]
    choices = [(*choice, sum(choice) % 8) for choice in product(range(8), repeat=3)]
    texts += [
        template
        + [
            word
            for variants, index in zip(field_variants, choice)
            for word in variants[index]
        ]
        for choice in choices
    ]
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    component_sizes_df = (
        find_near_duplicate_groups(
            create_documents_df(spark, assign_random_ids(rng, texts))
        )
        .groupBy("component_id")
        .count()
    )
    assert_rows_equal(component_sizes_df.select("count"), [(1000,)] * 2 + [(1,)] * 1512)
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_complete_row_per_group(spark):
    text = " ".join(random_words(random.Random(4), 60))
    docs = create_documents_df(
        spark,
        [
            (3, text),
            (2, text + " x"),
            (2, text + " x"),
            (4, "other"),
            (5, ""),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, text + " x"), (4, "other"), (5, ""), (6, None)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_half_key_collision_rate_matches_independent_minhashes():
    rng = random.Random(5)
    banding = TensoredBanding()
    collision_counts = []
    for _ in range(1500):
        words = random_words(rng, 100)
        left, right = (
            banding.half_keys(shingle_hashes(" ".join(doc_words).encode(), 1))
            for doc_words in (words[:90], words[10:])
        )
        collision_counts.append((left == right).sum())
    assert np.mean(collision_counts) == pytest.approx(20 * 0.512, rel=0.03)
    assert np.var(collision_counts) == pytest.approx(20 * 0.512 * 0.488, rel=0.15)
    assert banding.miss_probability(0.8) < 1 / 77_000
