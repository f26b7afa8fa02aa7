"""Batch tokenization with a cache, so each distinct word is encoded only once.

Between tasks and in results, a text's token ids are packed into one binary value of little-endian unsigned
32-bit integers. Read it with ``numpy.frombuffer(value, "<u4")``.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_LIST_TYPE = pa.large_list(pa.uint32())
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_vocabulary(path: str | Path) -> bytes:
    """Read a tokenizer file after checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()


def split_id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.LargeListArray:
    """Split ``ids`` into lists of the given lengths."""
    return pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(lengths, dtype=np.int64)),
        ids.astype(TOKEN_ID_DTYPE, copy=False),
    )


def pack_id_lists(id_lists: pa.LargeListArray) -> list[bytes]:
    """Pack each list of token ids into one binary value."""
    ids = id_lists.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
    offsets = id_lists.offsets.to_pylist()
    return [ids[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])]


class WordCache:
    """Caches token ids by word in two Arrow arrays, limited to roughly ``max_bytes`` in total.

    When the cache is full, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.LargeListArray],
        max_bytes: int = 64 * 1024 * 1024,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_ID_LIST_TYPE)

    def encode(self, texts: pa.ListArray) -> pa.LargeListArray:
        """Return the token ids for each text, given as a list of words."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        words = texts.flatten().dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        text_offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.LargeListArray:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(new_words := distinct_words.filter(cache_indices < 0)):
            new_ids = self._encode_words(new_words)
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)
