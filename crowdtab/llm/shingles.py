"""Word shingle sets: hashing, MinHash sketches, and exact Jaccard similarity between two blocks of sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdtab.llm.words import Words, hash_strings, scrambled

SKETCH_TOKENS = 128

_MULTIPLIERS = (
    scrambled(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's lowercased ``width``-word shingles.

    A text with fewer than ``width`` words has a single shingle, and a text without words has none.
    """
    words = Words.of(texts)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    windows = _window_hashes(hashes, width)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < width:
            yield _window_hashes(hashes[start:stop], max(stop - start, 1))
        else:
            shingles = np.sort(windows[start : stop - width + 1])
            yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def minhash_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return ``SKETCH_TOKENS`` 16-bit MinHash values. The match rate of two sketches estimates Jaccard similarity."""
    hashes = shingles.astype(np.uint32) | 1
    min_hashes = np.full(SKETCH_TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            (_MULTIPLIERS[:, None] * hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
        )
    return (min_hashes >> 1).astype(np.uint16)


def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def pairwise_jaccard(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left-right pair of sets using a product of incidence matrices."""
    sizes = np.array([len(shingles) for shingles in (*left, *right)])
    all_shingles = np.concatenate([*left, *right])
    order = np.argsort(all_shingles)
    all_shingles = all_shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = np.flatnonzero(
        np.concatenate(([True], all_shingles[1:] != all_shingles[:-1]))
    )
    is_shared = (np.minimum.reduceat(set_ids, starts) < len(left)) & (
        np.maximum.reduceat(set_ids, starts) >= len(left)
    )
    counts = np.diff(starts, append=len(set_ids))
    set_ids = set_ids[np.repeat(is_shared, counts)]
    columns = np.repeat(np.arange(is_shared.sum()), counts[is_shared])

    intersection_sizes = np.zeros((len(left), len(right)))
    for first_column in range(0, is_shared.sum(), _SHINGLE_BATCH_SIZE):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _SHINGLE_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - first_column] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[len(left) :].T
    return intersection_sizes / (
        sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes
    )


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        windows = scrambled(windows + hashes[offset : offset + n_windows])
    return windows
