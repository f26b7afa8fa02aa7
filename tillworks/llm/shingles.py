"""Word shingling and tensored MinHash LSH keys for a single text."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_SHINGLE_BATCH_SIZE = 4096


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return all ASCII-lowercased ``width``-word shingles. Shorter text yields one shingle; blank text yields none."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the shingles of `shingle_set` as sorted, distinct 64-bit hashes."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    count = max(len(words) - width + 1, 1)
    shingles = np.sort(
        _combine_hashes(
            [
                hashes[offset : offset + count]
                for offset in range(min(width, len(words)))
            ]
        )
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine the columns into one hash per row and apply the SplitMix64 finalizer."""
    hashes = columns[0]
    for column in columns[1:]:
        hashes = hashes * _GOLDEN + column
    hashes = (hashes ^ (hashes >> 30)) * _FIRST_MIX
    hashes = (hashes ^ (hashes >> 27)) * _SECOND_MIX
    return hashes ^ (hashes >> 31)


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding scheme whose hash tables are keyed by pairs of half keys (Andoni and Indyk, 2006).

    Each collection of minhashes produces one half key, and each pair of collections defines one table. The
    defaults build 190 tables of 6 minhashes from only 60 minhashes; independent bands would need 1,140.
    """

    collections: int = 20
    hashes_per_collection: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity do not collide in any table."""
        match_prob = similarity**self.hashes_per_collection
        return (1 - match_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * match_prob
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.collections * self.hashes_per_collection, 1)
        masks, multipliers = np.random.RandomState(self.seed).randint(
            0, 2**32, shape, np.uint32
        )
        return masks, multipliers | 1

    def half_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Compute one signed 64-bit key per collection from a non-empty set of shingle hashes."""
        masks, multipliers = self._permutations
        hashes32 = shingles.astype(np.uint32)
        batches = (
            hashes32[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE)
        )
        minhashes = np.min(
            [((batch ^ masks) * multipliers).min(axis=1) for batch in batches], axis=0
        ).astype(np.uint64)
        collection_ids = np.arange(self.collections, dtype=np.uint64)
        return _combine_hashes(
            [collection_ids, *minhashes.reshape(-1, self.collections)]
        ).view(np.int64)
