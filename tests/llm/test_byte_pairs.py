"""Test byte-level BPE against tiktoken and verify encode/decode round trips."""

import random
from base64 import b64decode, b64encode
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.comparing import assert_rows_equal
from tests.helpers import create_df, get_physical_plan
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, create_documents_df, read_rows
from tillworks.llm import queries
from tillworks.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents
from tillworks.llm.splitting import SPLIT_PATTERN
from tillworks.llm.word_cache import (
    TOKEN_ID_LIST_TYPE,
    WordCache,
    resolve_vocabulary_path,
)


def build_tiktoken_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rank_file():
    return resolve_vocabulary_path(queries.RANK_FILE)


@pytest.fixture(scope="module")
def packed_ids(rank_file):
    encoding = build_tiktoken_encoding(rank_file.read_bytes())
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_query_matches_tiktoken_without_shuffle(spark, medium_dir, packed_ids):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
        for ids in [packed_ids(text)]
    ]
    actual_df = queries.byte_pair_round_trip(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(actual_df)
    assert_rows_equal(actual_df, expected)


def test_round_trips_edge_case_documents(spark, rank_file, packed_ids):
    encoded_df = encode_documents(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), rank_file
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, packed_ids(text)) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )
    assert_rows_equal(
        decode_documents(encoded_df, rank_file),
        [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )
    assert_rows_equal(
        decode_documents(
            create_df(spark, [(1, None)], "doc_id BIGINT, ids BINARY"), rank_file
        ),
        [(1, b"")],
    )
    assert encode_documents(
        create_documents_df(spark, []), rank_file, round_trip=True
    ).isEmpty()


def test_random_texts_and_long_words_match_tiktoken(rank_file):
    rng = random.Random(1)
    fragments = [
        *"abe tn\n\t'sS19.,-é漢ก\u00a0\u3000\u0085\x1f\U0001f3d5\u0301",
        "  ",
        "'ll",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [unit * 30_001 for unit in ("a", " ", "ab", "=", "0", "漢")]
    texts += [
        "".join(rng.choices(alphabet, k=5000))
        for alphabet in ("etaoinshr", "漢字語日本", "0123456789", "-=")
    ]
    rank_data = rank_file.read_bytes()
    actual = (
        BytePairCodec(rank_data).encode(text.encode() for text in texts).to_pylist()
    )
    assert actual == list(
        map(build_tiktoken_encoding(rank_data).encode_ordinary, texts)
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(rank_file):
    chars = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x40000, 7))
    ]
    texts = [
        " ".join(f"{char}'s" for char in chars[start : start + 500])
        for start in range(0, len(chars), 500)
    ]
    rank_data = rank_file.read_bytes()
    actual = BytePairCodec(rank_data).encode(map(str.encode, texts)).to_pylist()
    encoding = build_tiktoken_encoding(rank_data)
    assert [
        ord(text[0])
        for text, ids in zip(texts, actual)
        if ids != encoding.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("seed", range(3))
def test_long_word_chunk_boundaries_with_random_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    rank_data = b"\n".join(
        b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
    )
    texts = [
        "".join(rng.choices("ab", k=length))
        for length in (*range(1, 70), 129, 500, 1000)
    ]
    actual = (
        BytePairCodec(rank_data).encode(text.encode() for text in texts).to_pylist()
    )
    assert actual == list(
        map(build_tiktoken_encoding(rank_data).encode_ordinary, texts)
    )


def test_decode_rejects_unknown_token_id(rank_file):
    with pytest.raises(ValueError, match="vocabulary"):
        BytePairCodec(rank_file.read_bytes()).decode(
            np.array([5, 2**31], "<u4"), np.array([2])
        )


def test_cache_eviction_does_not_change_results():
    rng, encoded_words = random.Random(2), []

    def encode_as_bytes(words):
        encoded_words.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], TOKEN_ID_LIST_TYPE
        )

    cache = WordCache(encode_as_bytes, max_bytes=1000)
    for _ in range(30):
        texts = [
            [str(rng.randrange(100)) for _ in range(rng.randrange(8))] for _ in range(5)
        ]
        actual = cache.encode(pa.array(texts, pa.list_(pa.string()))).to_pylist()
        assert actual == [list("".join(words).encode()) for words in texts]
    assert len(encoded_words) > len(set(encoded_words))
