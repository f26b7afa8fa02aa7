"""Line-level feature extraction for the quality model.

The features do not depend on any language's vocabulary. They deliberately ignore how a line starts and ends,
since the model would otherwise reject prose that is merely hard-wrapped or lowercase.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURES = (
    "log_length",
    "capital_share",
    "digit_share",
    "symbol_share",
    "doubled_sign_share",
    "stutter_share",
    "repeated_pair_share",
    "stutters",
)
_LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
# Punctuation found in ordinary prose; any other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?!'\"()-‘’“”«»¿¡、。，"
_HIGH_REPETITION_THRESHOLD = 1 / 3


class LineBatch(NamedTuple):
    """Features and lengths of the non-blank lines in a batch of texts, concatenated, with line counts per text."""

    features: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def extract_line_features(texts: Sequence[bytes]) -> LineBatch:
    """Split UTF-8 texts on line feeds and compute `FEATURES` for each stripped, non-blank line."""
    by_text = [
        list(filter(None, map(str.strip, text.decode(errors="replace").split("\n"))))
        for text in texts
    ]
    lines = [line for text_lines in by_text for line in text_lines]
    line_counts = np.array([len(text_lines) for text_lines in by_text], np.int64)
    lengths = np.array([len(line) for line in lines], np.int64)
    if not lines:
        return LineBatch(np.zeros((0, len(FEATURES)), np.float32), lengths, line_counts)
    features = _extract_character_features(lines, lengths) | _extract_word_features(
        lines
    )
    return LineBatch(
        np.column_stack([features[name] for name in FEATURES]).astype(np.float32),
        lengths,
        line_counts,
    )


@cache
def _build_char_class_table() -> np.ndarray:
    by_category = {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "Z": _SPACE}
    names = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (
            _CAPITAL if name == "Lu" else by_category.get(name[0], _SYMBOL)
            for name in names
        ),
        np.uint8,
    )
    classes[[ord(char) for char in _PROSE_PUNCTUATION]] = _PUNCTUATION
    classes[ord("\t")] = _SPACE
    return classes


def _extract_character_features(
    lines: list[str], lengths: np.ndarray
) -> dict[str, np.ndarray]:
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    classes = _build_char_class_table()[code_points]
    line_offsets = np.cumsum(lengths) - lengths

    def fraction_per_line(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, line_offsets, dtype=np.int32) / lengths

    is_repeated_symbol = (code_points == np.roll(code_points, 1)) & (
        classes >= _PUNCTUATION
    )
    is_repeated_symbol[line_offsets] = False
    return {
        "log_length": np.log(lengths),
        "capital_share": fraction_per_line(classes == _CAPITAL),
        "digit_share": fraction_per_line(classes == _DIGIT),
        "symbol_share": fraction_per_line(classes == _SYMBOL),
        "doubled_sign_share": fraction_per_line(is_repeated_symbol),
    }


def _extract_word_features(lines: list[str]) -> dict[str, np.ndarray]:
    """Compute the fractions of words that repeat the previous word or complete a bigram seen earlier in the line."""
    tokens = pc.ascii_split_whitespace(pa.array(lines, pa.large_string()))
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    line_idx = pc.list_parent_indices(tokens).to_numpy()
    word_counts = np.bincount(line_idx, minlength=len(lines))
    same_line = line_idx[1:] == line_idx[:-1]
    prev_ids = word_ids[:-1][same_line]
    curr_ids = word_ids[1:][same_line]
    bigram_line_idx = line_idx[1:][same_line]
    bigram_ids = (
        pa.array(prev_ids * len(word_ids) + curr_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Sorting preserves line order, so ``bigram_line_idx`` stays aligned with the sorted keys.
    sorted_keys = np.sort(bigram_line_idx * len(word_ids) + bigram_ids)
    is_duplicate = sorted_keys[1:] == sorted_keys[:-1]
    repeated_word_fraction = (
        np.bincount(bigram_line_idx[prev_ids == curr_ids], minlength=len(lines))
        / word_counts
    )
    return {
        "stutter_share": repeated_word_fraction,
        "repeated_pair_share": np.bincount(
            bigram_line_idx[1:][is_duplicate], minlength=len(lines)
        )
        / word_counts,
        "stutters": repeated_word_fraction > _HIGH_REPETITION_THRESHOLD,
    }
