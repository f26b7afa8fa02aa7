"""Round-trip tests for the token store, using the tokenizers library as the reference."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.helpers import read_data_files
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, create_documents_df, read_rows
from tillworks.llm import queries
from tillworks.llm.planes import compress_planes, decompress_planes
from tillworks.llm.token_store import StorageLayout, TokenStore
from tillworks.llm.tokenizing import TextEncoder
from tillworks.llm.word_cache import resolve_vocabulary_path


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.TOKENIZER_FILE))
    )
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture
def encoder() -> TextEncoder:
    return TextEncoder(
        resolve_vocabulary_path(queries.TOKENIZER_FILE).read_bytes(), by_word=True
    )


def test_token_files_query_matches_reference_tokenizer(spark, small_dir, ids_of):
    rows = sorted(read_rows(small_dir, "documents", "doc_id", "text"))
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc32(ids.tobytes()))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert_rows_equal(queries.token_files(spark, small_dir), expected)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_cases_round_trip_across_files_and_chunks(
    spark, as_if_large, tmp_path, encoder, ids_of, plane_bits
):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, f"Document {doc_id}. " * (doc_id % 9)) for doc_id in range(10, 200)
    ]
    layout = StorageLayout(
        block_ids=100, plane_bits=plane_bits, ids_per_file=300, documents_per_file=12
    )
    store = TokenStore(spark, str(tmp_path / "a 100% odd folder")).write(
        create_documents_df(spark, rows), encoder, 1, layout
    )
    assert_rows_equal(
        store.documents().select("doc_id", "ids"),
        [(doc_id, ids_of(text).tobytes()) for doc_id, text in rows],
    )

    actual = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert all(
        chunk.n_ids == 100
        for index_row in store.index().collect()
        for chunk in index_row.chunks[:-1]
    )
    token_ids = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    for start, stop in ((0, 1), (250, 2345), (len(token_ids) - 5, len(token_ids) + 5)):
        assert list(store.read_ids(start, stop)) == list(token_ids[start:stop])


def test_planes_can_be_located_using_only_the_index(spark, tmp_path, encoder, ids_of):
    store = TokenStore(spark, str(tmp_path)).write(
        create_documents_df(spark, [(1, "Plain words.")]), encoder, 1
    )
    index_row = store.index().first()
    content, (low_frame_size, _) = (
        tmp_path / "planes" / index_row.file
    ).read_bytes(), index_row.chunks[0].frames
    assert list(zstandard.decompress(content[:low_frame_size])) == list(
        ids_of("Plain words.") % 256
    )
    assert list(zstandard.decompress(content[low_frame_size:])) == list(
        ids_of("Plain words.") // 256
    )


def test_store_rejects_overwrite_and_ignores_orphan_files(spark, tmp_path, encoder):
    (tmp_path / "planes").mkdir()
    (tmp_path / "planes/000000_0000_lost.bin").write_bytes(b"half a file")
    store = TokenStore(spark, str(tmp_path)).write(
        create_documents_df(spark, [(1, "a")]), encoder, 1
    )
    files_before = read_data_files(tmp_path)
    with pytest.raises(FileExistsError):
        store.write(create_documents_df(spark, [(2, "b")]), encoder, 1)
    assert store.documents().count() == 1 and read_data_files(tmp_path) == files_before


def test_empty_input_produces_empty_store(spark, tmp_path, encoder):
    store = TokenStore(spark, str(tmp_path)).write(
        create_documents_df(spark, []), encoder, 1
    )
    assert store.documents().isEmpty() and not len(store.read_ids(0, 10))


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("limit", [1, 2, 257, 2**32])
def test_planes_round_trip(plane_bits, limit):
    ids = np.random.default_rng(0).integers(0, limit, 1001).astype("<u4")
    assert list(
        decompress_planes(compress_planes(ids, plane_bits, 3), plane_bits, len(ids))
    ) == list(ids)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    tokenizer_json = resolve_vocabulary_path("byte_bpe_50k.json").read_bytes()
    text = "Two  words\n"
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(tokenizer_json, by_word=True)
    expected = (
        Tokenizer.from_buffer(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert TextEncoder(tokenizer_json).encode([text.encode(), b""]).to_pylist() == [
        expected,
        [],
    ]
