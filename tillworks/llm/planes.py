"""Compress blocks of token ids using bit-plane shuffling.

The block is transposed so that plane ``k`` holds bit or byte ``k`` of every id. High-order planes have low
entropy, and zstandard adapts its coding to each plane separately. Planes above the highest set bit of the
block's largest id are omitted.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

from tillworks.llm.word_cache import TOKEN_ID_DTYPE

BIT_PLANES, BYTE_PLANES = 1, 8


def compress_planes(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Compress a non-empty block into one checksummed zstandard frame per plane, least significant first."""
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    planes = (
        (ids >> shift).astype(np.uint8)
        for shift in range(0, int(ids.max()).bit_length(), plane_bits)
    )
    if plane_bits == BIT_PLANES:
        planes = (np.packbits(plane & 1) for plane in planes)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decompress_planes(
    frames: Sequence[bytes], plane_bits: int, count: int
) -> np.ndarray:
    """Decompress ``count`` token ids from the ``frames`` produced by `compress_planes`."""
    decompressor = zstandard.ZstdDecompressor()
    ids = np.zeros(count, TOKEN_ID_DTYPE)
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if plane_bits == BIT_PLANES:
            plane = np.unpackbits(plane, count=count)
        ids |= plane.astype(TOKEN_ID_DTYPE) << (plane_index * plane_bits)
    return ids
