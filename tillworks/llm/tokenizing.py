"""Encode text to token ids using a Hugging Face ``tokenizers`` definition file."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.word_cache import (
    TOKEN_ID_DTYPE,
    TOKEN_ID_LIST_TYPE,
    WordCache,
    split_id_lists,
)

_WORDS_PER_CALL = 500


class TextEncoder:
    """Encodes batches of texts without truncation, padding or added special tokens.

    ``by_word`` encodes each distinct word once, which is several times faster. The ids are identical for tokenizers
    that discard whitespace and never merge across it. Raises ``ValueError`` if a sample text shows otherwise.
    """

    def __init__(self, definition: bytes, by_word: bool = False):
        self._definition = json.dumps(
            json.loads(definition) | {"truncation": None, "padding": None}
        )
        self._by_word = by_word
        if by_word and not _ignores_whitespace(Tokenizer.from_str(self._definition)):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be used word by word"
            )

    def encode(self, texts: list[bytes]) -> pa.LargeListArray:
        """Return the token ids for each UTF-8 text."""
        decoded = [text.decode(errors="replace") for text in texts]
        if self._by_word:
            return self._cache.encode(
                pc.ascii_split_whitespace(pa.array(decoded, pa.string()))
            )
        return pa.array(
            (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in decoded
            ),
            TOKEN_ID_LIST_TYPE,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        return split_id_lists(np.concatenate(ids), np.concatenate(lengths))


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    sample = " Two  words,\tthen 3 more\r\nand a line. "
    per_word_ids = [
        token
        for word in sample.split()
        for token in tokenizer.encode(word, add_special_tokens=False).ids
    ]
    return per_word_ids == tokenizer.encode(sample, add_special_tokens=False).ids
