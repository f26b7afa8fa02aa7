"""Pre-tokenization: split text into the words that byte-level BPE encodes independently.

What ``\\p{L}`` and ``\\p{N}`` match depends on the Unicode version of the regex engine. The ``regex`` package
may recognize letters that tiktoken still treats as symbols, and splitting on them differently would change the ids.
"""

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

# The split pattern used with the public 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER_OR_NUMBER = r"[\p{L}\p{N}]"
# A private-use character, which no Unicode version classifies as a letter, number or whitespace.
_PLACEHOLDER_CODE_POINT = 0xE000


class WordSplitter:
    """Splits text by ``pattern``, treating characters as letters or numbers only if tiktoken does too."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._is_newer = _build_unsupported_char_mask()

    def split(self, text: str) -> list[str]:
        """Return the pattern's matches in order."""
        code_points = _to_code_points(text)
        is_unsupported = self._is_newer.take(code_points)
        if not is_unsupported.any():
            return self._pattern.findall(text, concurrent=False)
        masked_text = _from_code_points(
            np.where(is_unsupported, _PLACEHOLDER_CODE_POINT, code_points)
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]


@cache
def _build_unsupported_char_mask() -> np.ndarray:
    """Build a mask of the code points that ``regex`` classifies as letters or numbers but tiktoken does not."""
    is_unsupported = np.zeros(sys.maxunicode + 1, bool)
    alnum_chars = "".join(
        regex.findall(
            f"{_LETTER_OR_NUMBER}+", _from_code_points(np.arange(len(is_unsupported)))
        )
    )
    # Without merges, the token ids are the raw bytes of the matched text.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "classes",
        pat_str=_LETTER_OR_NUMBER,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    is_unsupported[_to_code_points(alnum_chars)] = True
    is_unsupported[
        _to_code_points(bytes(matcher.encode_ordinary(alnum_chars)).decode())
    ] = False
    return is_unsupported


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le", errors="ignore")
