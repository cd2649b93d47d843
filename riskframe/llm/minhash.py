"""Word shingling and MinHash signatures, whose fraction of matching labels estimates Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

LABEL_TYPE = np.dtype("<u2")

# An odd number near 2**64 divided by the golden ratio, which gives good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 1024


def shingles(text: bytes, size: int) -> Iterable[tuple[bytes, ...]]:
    """Return all word n-grams of length ``size``. A shorter text gives one shingle of all its words, possibly empty."""
    words = text.split()
    return (
        zip(*(words[offset:] for offset in range(size)))
        if len(words) > size
        else [tuple(words)]
    )


def combine_hashes(
    columns: Iterable[np.ndarray], shape: int | tuple[int, ...]
) -> np.ndarray:
    """Combine unsigned integer arrays element-wise into order-dependent 64-bit hashes."""
    hashes = np.ones(shape, np.uint64)
    for column in columns:
        hashes = (hashes + column) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


@cache
def _permutation_multipliers(count: int) -> np.ndarray:
    """Return a column vector of odd multipliers, each of which permutes the 32-bit integers."""
    return np.array(
        [[xxh3_64_intdigest(b"%d" % i) >> 32 | 1] for i in range(count)], np.uint32
    )


def signature(text: bytes, shingle_size: int, n_permutations: int) -> np.ndarray:
    """Compute the MinHash signature: for each permutation, 16 bits of the minimum hash of the text's :func:`shingles`."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    n_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    shifted_hashes = (
        word_hashes[offset : offset + n_shingles]
        for offset in range(min(shingle_size, len(word_hashes)))
    )
    # Force hashes to be odd, since a multiple of a high power of two would be the minimum in too many permutations.
    shingle_hashes = combine_hashes(shifted_hashes, n_shingles).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = np.full(n_permutations, 2**32 - 1, np.uint32)
    for start in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        permuted = (
            _permutation_multipliers(n_permutations)
            * shingle_hashes[start : start + _SHINGLES_PER_CHUNK]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return (min_hashes >> 1).astype(LABEL_TYPE)
