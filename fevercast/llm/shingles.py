"""Word shingle sets ordered by ascending frequency, and overlap checks for Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa

from fevercast.llm.batches import (
    distinct_per_run,
    to_list_array,
    split_lowercase_words,
    lengths_to_offsets,
    ranges,
    splitmix64_mix,
)
from fevercast.llm.documents import WHITESPACE

# A token is a shingle's frequency class followed by this many bits of its hash, so that rare shingles sort first.
HASH_BITS = 56
CLASSES_PER_DOUBLING = 3
PARITY_WORDS = 4
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SUFFIX_FILTER_DEPTH = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in words, and the minimum Jaccard similarity at which two texts count as similar."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    def is_reached(self, intersection: Any, union: Any) -> Any:
        """Check the threshold in integer arithmetic so ties are exact. Accepts scalars, arrays or columns."""
        fraction = Fraction(self.threshold).limit_denominator(1_000_000)
        return fraction.denominator * intersection >= fraction.numerator * union

    def suffices(self, overlap: Any, size: Any, other_size: Any) -> Any:
        """Return whether two sets of the given sizes meet the threshold when they share ``overlap`` elements."""
        return self.is_reached(overlap, size + other_size - overlap)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, and the number of hashes per text."""
    words = split_lowercase_words(texts, WHITESPACE.encode())
    n_shingles = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    offsets = lengths_to_offsets(n_shingles + shingle_words - 1)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(shingle_words):
        hashes = hashes * _HASH_BASE + padded[step : step + len(hashes)]
    return distinct_per_run(
        splitmix64_mix(hashes[ranges(offsets[:-1], n_shingles)]), n_shingles
    )


def encode_tokens_by_rarity(
    hashes: np.ndarray, doc_frequencies: np.ndarray
) -> np.ndarray:
    """Encode shingle hashes as tokens that sort by ascending document frequency class."""
    frequency_classes = np.searchsorted(
        2 ** (np.arange(1, 128) / CLASSES_PER_DOUBLING), doc_frequencies, "right"
    )
    return frequency_classes << HASH_BITS | (hashes >> (64 - HASH_BITS)).astype(
        np.int64
    )


def build_parity_bitmaps(
    tokens: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> pa.ListArray:
    """Build a bitmap per set, where each bit indicates whether a hash bucket holds an odd number of its tokens."""
    bitmaps = np.zeros(n_sets * PARITY_WORDS, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        set_indices * PARITY_WORDS + (tokens >> 6) % PARITY_WORDS,
        1 << (tokens & 63),
    )
    return to_list_array(np.arange(n_sets + 1) * PARITY_WORDS, bitmaps)


def overlap_upper_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_FILTER_DEPTH
) -> int:
    """Return an upper bound on the overlap of two sorted sets, using suffix filtering.

    Both sets are split at the median token of ``right``. On each side, the overlap is at most the smaller part's size.
    """
    if depth == 0 or not len(left) or not len(right):
        return min(len(left), len(right))
    mid = len(right) // 2
    split_index = int(left.searchsorted(right[mid]))
    pivot_found = int(split_index < len(left) and left[split_index] == right[mid])
    prefix_bound = overlap_upper_bound(left[:split_index], right[:mid], depth - 1)
    return (
        prefix_bound
        + pivot_found
        + overlap_upper_bound(
            left[split_index + pivot_found :], right[mid + 1 :], depth - 1
        )
    )


def count_overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted token sets. Both must be non-empty."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
