"""Byte-level BPE encoding and decoding using DuckDB queries inside each Spark partition.

Each word is represented by one row per token position. A recursive query joins these rows with the merge table
and merges each word's leftmost lowest-ranked pair until no merges apply. Decoding is an ordered
aggregation over the vocabulary. No shuffle is needed, and each worker caches the words it has encoded.
"""

from base64 import b64decode
from collections.abc import Iterable
from functools import cached_property, partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import doc_id, text_bytes
from tillworks.llm.splitting import SPLIT_PATTERN, WordSplitter
from tillworks.llm.tasks import Batches, byte_lengths, map_batches, slice_by_bytes
from tillworks.llm.word_cache import (
    TOKEN_ID_DTYPE,
    TOKEN_ID_LIST_TYPE,
    WordCache,
    split_id_lists,
    pack_id_lists,
    read_vocabulary,
)

# Each row holds a token and its successor. ``best`` packs rank and position into one integer, so its minimum
# is the leftmost lowest-ranked pair. The pair's left row is dropped and its right row gets the merged id.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE tokens(word, place, token, successor, done) AS (
    SELECT word, place, token, successor, false FROM single_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((merged::BIGINT << 32) + place) AS best
            FROM tokens JOIN merges USING (token, successor)
            WHERE NOT done
            GROUP BY word
        ), chosen AS (
            SELECT word, place, token, successor, (best >> 32)::INT AS merged, (best & 4294967295)::INT AS pair
            FROM tokens LEFT JOIN lowest USING (word)
            WHERE NOT done
        )
        SELECT word,
               if(place > pair, place - 1, place),
               if(place = pair + 1, merged, token),
               if(place = pair - 1, merged, successor),
               pair IS NULL
        FROM chosen
        WHERE place IS DISTINCT FROM pair
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY word, place
"""

JOIN_TOKENS_SQL = """
SELECT document, unhex(string_agg(hex, '' ORDER BY place)), count(*)
FROM encoded JOIN vocabulary USING (token)
GROUP BY document
"""

_ROWS_PER_QUERY = 150_000
_SLICE_BYTES = 2 * 1024 * 1024
_CACHE_BYTES = 24 * 1024 * 1024
# BPE merging is quadratic in word length, so longer words are encoded in segments.
_SEGMENT_BYTES = 64
_BOUNDARY_TOKENS = 4


class BytePairCodec:
    """BPE codec for a vocabulary with one base64 token and its rank per line. The rank is the token id."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self._ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.strip().splitlines())
        }
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._splitter = WordSplitter(pattern)

    def encode(self, texts: Iterable[bytes]) -> pa.LargeListArray:
        """Encode each UTF-8 text as a list of token ids."""
        word_lists = (
            self._splitter.split(text.decode(errors="replace")) for text in texts
        )
        return self._cache.encode(
            pa.concat_arrays(
                [pa.array([words], pa.list_(pa.string())) for words in word_lists]
            )
        )

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Decode concatenated ``ids`` into each text's bytes, given the token count per text in ``lengths``."""
        doc_chunks = [[] for _ in lengths]
        ends = np.cumsum(lengths)
        for start in range(0, len(ids), _ROWS_PER_QUERY):
            tokens = ids[start : start + _ROWS_PER_QUERY]
            tokens_per_doc = np.diff((ends - start).clip(0, len(tokens)), prepend=0)
            columns = {
                "document": np.repeat(
                    np.arange(len(ends), dtype=np.int32), tokens_per_doc
                ),
                "place": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
            self._database.register("encoded", pa.table(columns))
            decoded_rows = self._database.sql(JOIN_TOKENS_SQL).fetchall()
            if sum(count for _, _, count in decoded_rows) != len(tokens):
                raise ValueError("an id is not in the vocabulary")
            for doc_index, content, _ in decoded_rows:
                doc_chunks[doc_index].append(content)
        return [b"".join(chunks) for chunks in doc_chunks]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, _CACHE_BYTES)

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        ranks = self._ranks
        merges = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        vocabulary = {
            "token": pa.array(ranks.values(), pa.uint32()),
            "hex": [token.hex() for token in ranks],
        }
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        connection.from_arrow(
            pa.table(list(columns), ["token", "successor", "merged"])
        ).create("merges")
        connection.from_arrow(pa.table(vocabulary)).create("vocabulary")
        return connection

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words with BPE. In-vocabulary words map directly to their token, even if no merges produce it."""
        words = words.cast(pa.binary()).to_pylist()
        oov_words = [word for word in words if word not in self._ranks]
        encodings = self._contract(
            segment for word in oov_words for segment in _split_segments(word)
        )
        long_words = {
            word: [encodings[part] for part in _split_segments(word)]
            for word in oov_words
            if word not in encodings
        }
        boundaries = (
            pair for parts in long_words.values() for pair in zip(parts, parts[1:])
        )
        encodings |= self._contract(
            self._around_seam(left, right, _BOUNDARY_TOKENS)
            for left, right in boundaries
        )
        for word, parts in long_words.items():
            encodings[word] = self._stitch(parts, encodings)
        return pa.array(
            [
                [self._ranks[word]] if word in self._ranks else encodings[word]
                for word in words
            ],
            TOKEN_ID_LIST_TYPE,
        )

    def _contract(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        words = list(dict.fromkeys(words))
        lengths = np.array([len(word) for word in words], np.int32)
        id_lists = []
        for batch_slice in slice_by_bytes(lengths, _ROWS_PER_QUERY):
            sizes = lengths[batch_slice]
            ends = np.cumsum(lengths[batch_slice], dtype=np.int32)
            tokens = self._byte_ids[
                np.frombuffer(b"".join(words[batch_slice]), np.uint8)
            ]
            successors = np.roll(tokens, -1)
            successors[ends - 1] = -1
            columns = {
                "word": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
                "place": np.arange(len(tokens), dtype=np.int32)
                - np.repeat(ends - sizes, sizes),
                "token": tokens,
                "successor": successors,
            }
            self._database.register("single_bytes", pa.table(columns))
            result = self._database.sql(CONTRACT_PAIRS_SQL).fetchnumpy()
            id_lists += split_id_lists(
                result["token"], np.bincount(result["word"])
            ).to_pylist()
        return dict(zip(words, id_lists))

    def _around_seam(self, left: list[int], right: list[int], radius: int) -> bytes:
        return b"".join(
            self._tokens[token] for token in left[-radius:] + right[:radius]
        )

    def _stitch(
        self, segments: list[list[int]], encodings: dict[bytes, list[int]]
    ) -> list[int]:
        """Combine encoded segments into the same token ids that encoding the whole word would produce.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own bytes.
        It is therefore enough to re-encode a window around each boundary, widening it until both ends are unchanged.
        """
        ids = list(segments[0])
        for right in segments[1:]:
            radius = _BOUNDARY_TOKENS
            while True:
                if (window := self._around_seam(ids, right, radius)) not in encodings:
                    encodings |= self._contract([window])
                window_ids = encodings[window]
                is_left_stable = radius >= len(ids) or window_ids[0] == ids[-radius]
                if is_left_stable and (
                    radius >= len(right) or window_ids[-1] == right[radius - 1]
                ):
                    break
                radius *= 2
            ids[-radius:] = window_ids + right[radius:]
        return ids


def _split_segments(word: bytes) -> list[bytes]:
    return [
        word[start : start + _SEGMENT_BYTES]
        for start in range(0, len(word), _SEGMENT_BYTES)
    ]


def encode_documents(
    docs_df: DataFrame,
    rank_file: str | Path,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize every row, including duplicates and null ids, into ``doc_id``, ``n_tokens`` and packed ``ids``.

    Each match of ``pattern`` is encoded independently, and there are no special tokens. Null or empty text
    produces no tokens; texts and words are never truncated. Empty input returns no rows. ``round_trip`` adds
    the ``decoded`` column of `decode_documents` in the same pass.
    """
    codec = _broadcast_codec(docs_df, rank_file, pattern)
    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return map_batches(
        docs_df.select(doc_id(), text_bytes()),
        partial(_encode_batches, codec, round_trip),
        schema,
        _SLICE_BYTES,
    )


def decode_documents(encoded_df: DataFrame, rank_file: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes for each row's packed ``ids`` (empty if null). Unknown ids fail the job."""
    codec = _broadcast_codec(encoded_df, rank_file, SPLIT_PATTERN)
    ids_df = encoded_df.select(doc_id(), F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_batches(
        ids_df, partial(_decode_batches, codec), "doc_id bigint, decoded binary"
    )


def _broadcast_codec(df: DataFrame, rank_file: str | Path, pattern: str) -> Broadcast:
    """Broadcast the codec so that workers reuse its database and cache across tasks."""
    return df.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_vocabulary(rank_file), pattern)
    )


def _encode_batches(codec: Broadcast, round_trip: bool, batches: Batches) -> Batches:
    for batch in batches:
        ids = codec.value.encode(batch["text"].to_pylist())
        lengths = ids.value_lengths()
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "ids": pa.array(pack_id_lists(ids), pa.binary()),
        }
        if round_trip:
            columns["decoded"] = pa.array(
                codec.value.decode(ids.flatten().to_numpy(), lengths.to_numpy()),
                pa.binary(),
            )
        yield pa.record_batch(columns)


def _decode_batches(codec: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), TOKEN_ID_DTYPE)
        decoded = codec.value.decode(
            ids, byte_lengths(batch["ids"]) // TOKEN_ID_DTYPE.itemsize
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": pa.array(decoded, pa.binary())}
        )
