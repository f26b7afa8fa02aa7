"""Test source mixing against reference implementations of budget redistribution and hash-ordered sampling."""

import random
from collections import Counter
from itertools import accumulate, cycle

from tests.comparing import assert_rows_equal
from tests.helpers import create_df, get_physical_plan
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tillworks.llm import queries
from tillworks.llm.mixing import compute_hash_thresholds, plan_mix

ORIGIN_SCHEMA = "origin STRUCT<source: STRING>"


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    )


def generate_skewed_rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "a", "B", "é", "\U0001f3d5", "\uffee", "", None],
        [30, 9, 1, 9, 5, 9, 3, 9],
        k=6000,
    )
    return [
        (doc_id, "word " * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]


def compute_expected_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in weights.keys() - capped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in weights.keys() - capped
            if budget_per_weight * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return {
                name: capped.get(name, budget_per_weight * weight)
                for name, weight in weights.items()
            }
        capped |= newly_capped


def assert_meets_targets(report_df, rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = compute_expected_targets(source_sizes)
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_rows_equal(
        report_df.select("doc_id", "size", "source_size", "target"), expected
    )
    for row in report_df.collect():
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_query_meets_source_targets(spark, medium_dir):
    rows = read_rows(medium_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, medium_dir), rows)


def test_skewed_source_and_edge_cases_with_large_scale_plans(spark, as_if_large):
    rows = (
        generate_skewed_rows()
        + [(*row, "hot") for row in EDGE_CASE_DOCUMENTS]
        + [(7, None, "without words")]
    )
    assert_meets_targets(
        queries.plan_training_mix(create_documents_df(spark, rows)).report(), rows
    )


def test_mix_preserves_columns_and_matches_report_without_sorting(spark):
    docs = create_documents_df(spark, generate_skewed_rows())
    mix = queries.plan_training_mix(docs)
    assert mix.documents().columns == docs.columns and "Sort" not in get_physical_plan(
        mix.documents()
    )
    repartitioned_report = (
        queries.plan_training_mix(docs.repartition(7)).report().collect()
    )
    assert_rows_equal(
        mix.documents().select("doc_id"),
        [(row.doc_id,) for row in repartitioned_report for _ in range(row.copies)],
    )


def test_tops_up_with_short_documents_to_meet_tolerance(spark):
    rng = random.Random(3)
    short_rows = [
        ("word " * rng.randrange(1, 40), source)
        for source in "abcd"
        for _ in range(500)
    ]
    long_rows = [("word " * 3000, source) for source in "abcd" for _ in range(10)]
    docs = create_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(short_rows + long_rows)]
    )

    def max_relative_error(mix) -> float:
        sampled_sizes = Counter()
        for row in mix.documents().collect():
            sampled_sizes[row.source] += len(split_words(row.text))
        return max(
            abs(sampled_sizes[row.source] / row.target - 1)
            for row in mix.report().collect()
        )

    baseline_mix, topped_up_mix = (
        plan_mix(docs, [1], total_share=0.4, tolerance=tolerance)
        for tolerance in (None, 0.002)
    )
    assert max_relative_error(topped_up_mix) <= 0.002 < max_relative_error(baseline_mix)
    report_rows = topped_up_mix.report().collect()
    assert {row.copies for row in report_rows} == {0, 1}
    assert_rows_equal(
        topped_up_mix.documents().select("doc_id"),
        [(row.doc_id,) for row in report_rows if row.copies],
    )


def test_keeps_long_document_when_short_documents_cannot_meet_target(
    spark, as_if_large
):
    rows = [
        (0, "word " * 1000, "a"),
        *((doc_id, "word", "a") for doc_id in range(1, 11)),
        (11, "word " * 1010, None),
    ]
    report_df = plan_mix(
        create_documents_df(spark, rows), [1], total_share=0.8, tolerance=0
    ).report()
    assert_rows_equal(
        report_df.filter("size > 1").select("doc_id", "copies"), [(0, 1), (11, 1)]
    )


def test_smaller_mix_is_subset_of_larger_mix(spark):
    docs = create_documents_df(spark, generate_skewed_rows())
    small_sample, large_sample = (
        set(plan_mix(docs, {"hot": 2, None: 1}, share).documents().collect())
        for share in (0.1, 0.2)
    )
    assert small_sample < large_sample and {row.source for row in large_sample} == {
        "hot",
        None,
    }


def test_thresholds_match_sorted_reference_for_skewed_hashes(spark):
    rng = random.Random(2)
    hashes = sorted({rng.getrandbits(rng.choice([8, 20, 40, 60])) for _ in range(400)})
    sizes = [rng.randrange(1, 50) for _ in hashes]
    budgets = [
        (("a",), sum(sizes), budget + 0.25)
        for budget in range(-300, sum(sizes) + 600, 300)
    ]
    threshold_rows = compute_hash_thresholds(
        create_df(
            spark,
            [(("a",), *row) for row in zip(hashes, sizes)],
            f"{ORIGIN_SCHEMA}, hash BIGINT, size BIGINT",
        ),
        create_df(
            spark, budgets, f"{ORIGIN_SCHEMA}, source_size BIGINT, budget DOUBLE"
        ),
    ).collect()
    assert len(threshold_rows) == len(budgets)
    for row in threshold_rows:
        closest_total = min(
            accumulate(sizes, initial=0), key=lambda total: abs(total - row.budget)
        )
        assert (
            sum(
                size
                for doc_hash, size in zip(hashes, sizes)
                if doc_hash < row.threshold
            )
            == closest_total
        )


def test_handles_empty_input_and_empty_text(spark):
    assert (
        queries.plan_training_mix(create_documents_df(spark, [])).documents().isEmpty()
    )
    report_df = queries.plan_training_mix(
        create_documents_df(spark, [(1, "", None)])
    ).report()
    assert_rows_equal(report_df.drop("copies"), [(1, 0, 0, 0.0, 0, None)])
