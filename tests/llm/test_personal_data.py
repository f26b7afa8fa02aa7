"""Test PII format validation against reference regexes, and test bootstrapping. All identifiers are synthetic."""

import random
import re
import time
from hashlib import sha256

import pytest

from tests.comparing import assert_rows_equal
from tests.helpers import create_df
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_rows,
)
from tillworks.llm import queries
from tillworks.llm.mentions import find_mentions
from tillworks.llm.personal_data import find_personal_data


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    doubled = "".join(str(2 * digit) for digit in digits[-2::-2])
    return (
        16 <= len(digits) <= 19
        and sum(digits[::-2] + extract_digits(doubled)) % 10 == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def learned(spark, texts: list[str], **kwargs) -> set[tuple[str, str]]:
    rows = find_personal_data(
        create_documents_df(spark, enumerate(texts)), **kwargs
    ).documents.collect()
    return {
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in rows
        for span in spans
        if span.learned
    }


def test_query_reports_all_validated_spans_without_false_positives(spark, medium_dir):
    texts = dict(read_rows(medium_dir, "documents", "doc_id", "text"))
    rows = queries.personal_data_spans(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS
        )
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert row.spans == serialized_spans or re.search(
            "[0-9a-f]{16}", texts[row.doc_id]
        )
    assert any("identifier" in row.spans for row in rows)


def test_format_detection_matches_reference_on_random_strings():
    rng = random.Random(1)
    fragments = [*"aé_@..-+ (1", "025", "256", "4111 1111", "11111111", "1.2.3", "x.y"]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 14)))
        expected = find_reference_spans(text)
        assert [
            (kind, start, end)
            for start, end, kind, is_valid, _, _ in find_mentions(text)
            if is_valid
        ] == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(REFERENCE_FORMATS)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "+1", "1.", "(1", "a-", "1a "])
def test_scans_adversarial_input_in_linear_time(unit):
    start = time.process_time()
    find_mentions(unit * 100_000 + "@ 1")
    assert time.process_time() - start < 10


def test_each_bootstrap_iteration_expands_one_hop_from_seeds(spark, as_if_large):
    local_numbers = [f"555-01{number:02}" for number in range(12)]
    texts = [f"Please phone +1 202 555 02{number:02}" for number in range(100)]
    texts += [f"Please phone {number}" for number in local_numbers] + [
        f"mobile: {number}" for number in local_numbers
    ]
    texts += [
        "mobile: 555-0199",
        *(f"Order number 777-01{number:02}" for number in range(30)),
    ]
    texts += ["Order number +1 202 555 0200"] * 50
    first_iteration_matches = {("phone", number) for number in local_numbers}
    assert learned(spark, texts, turns=1) == first_iteration_matches
    assert learned(spark, texts) == first_iteration_matches | {("phone", "555-0199")}


def test_learns_new_pii_type_from_custom_seeds(spark):
    passport_numbers = [f"ZZ{number:06}" for number in range(10)]
    seeds_df = create_df(
        spark,
        [("passport", number) for number in passport_numbers[:8]] + [(None, None)],
        "kind STRING, value STRING",
    )
    texts = [f"passport no. {number}" for number in passport_numbers] + [
        "part no ZZ999999"
    ]
    assert learned(spark, texts, seeds=seeds_df) == {
        ("passport", number) for number in passport_numbers
    }


def test_handles_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(None, "\U0001f3d5 nobody@example.com")] * 2,
        (7, f"{LONG_TEXT} 192.0.2.1"),
    ]
    actual_df = find_personal_data(create_documents_df(spark, rows)).documents
    spans_df = actual_df.selectExpr("doc_id", "inline_outer(spans)").select(
        "doc_id", "kind", "start", "end"
    )
    assert_rows_equal(
        spans_df,
        [
            (doc_id, *span)
            for doc_id, text in rows
            for span in find_reference_spans(text or "") or [(None,) * 3]
        ],
    )
    assert find_personal_data(create_documents_df(spark, [])).documents.isEmpty()
