"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_equivalent_sql,
    create_documents_df,
    lower_ascii,
)
from tillworks.llm import queries
from tillworks.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)


def compute_expected_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    return [
        (
            doc_id,
            keep_id,
            len(member_ids),
            doc_id == keep_id,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, member_ids in groups.items()
        for keep_id in [
            max(
                (member_id for member_id in member_ids if member_id is not None),
                default=None,
            )
        ]
        for doc_id in member_ids
    ]


def test_query_matches_equivalent_sql(spark, medium_dir):
    assert_matches_equivalent_sql(queries.exact_duplicates, spark, medium_dir)


def test_edge_cases_and_ascii_only_case_folding(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (7, "oNE"), (8, "É"), (9, "é"), (10, "One ")]
    rows += [(11, LONG_TEXT.upper()), (12, LONG_TEXT + ".")]
    assert_rows_equal(
        find_exact_duplicate_groups(create_documents_df(spark, rows)).drop("row_key"),
        compute_expected_groups(rows),
    )


@pytest.mark.parametrize("salts", [1, 5])
def test_hash_collisions_and_hot_key_with_large_scale_plans(spark, as_if_large, salts):
    rows = [
        (doc_id, "HOT" if doc_id % 3 == 0 else f"text {doc_id % 700}")
        for doc_id in range(3000)
    ]
    actual_df = find_exact_duplicate_groups(
        create_documents_df(spark, rows, partitions=12), salts, digest_bytes=1
    )
    assert_rows_equal(actual_df.drop("row_key"), compute_expected_groups(rows))


def test_keeps_one_complete_row_per_group(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (3, "b"),
        (3, "B"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        deduplicated_df.collect()
    ) <= set(docs.collect())
    assert_rows_equal(
        deduplicated_df.selectExpr("doc_id", "lower(text)"),
        [(2, "a"), (3, "b"), (None, "c")],
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
