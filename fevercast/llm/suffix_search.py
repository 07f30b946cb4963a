"""Build a word-level suffix array over one shard of training texts and search it for test suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fevercast.llm.batches import (
    Words,
    split_lowercase_words,
    lengths_to_offsets,
    lengths_to_run_ids,
    lookup_indices,
    ranges,
    find_run_starts,
)


class SuffixMatches(NamedTuple):
    """The test suffixes whose first ``length`` words occur in a shard. Identical prefixes share one passage.

    Each suffix has a test item, a start offset in that item and a passage index. ``places`` lists the start positions
    of the occurrences in the shard, grouped by passage, and ``n_places`` holds each passage's occurrence count.
    """

    length: int
    items: np.ndarray
    item_starts: np.ndarray
    passages: np.ndarray
    places: np.ndarray
    n_places: np.ndarray


def build_suffix_array_by_doubling(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text with a unique last symbol by prefix doubling (Larsson and Sadakane 2007).

    Only suffixes that are still tied are re-sorted. With words as symbols, few ties remain after two iterations.
    """
    suffixes = np.arange(len(text))
    tied_slots = np.arange(len(text))
    ranks = text.astype(np.int64)
    step = 1
    while len(tied_slots):
        tied = suffixes[tied_slots]
        keys = ranks[tied] << 32 | ranks.take(tied + step, mode="clip")
        order = keys.argsort()
        suffixes[tied_slots] = tied = tied[order]
        starts = find_run_starts(keys[order])
        sizes = np.diff(starts, append=len(tied))
        ranks[tied] = tied_slots[starts].repeat(sizes)
        tied_slots = tied_slots[(sizes > 1).repeat(sizes)]
        step = 2 * step
    return suffixes


class Shard:
    """Training texts concatenated into one word sequence. Unique sentinels keep matches from spanning texts."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_lowercase_words(texts)
        self.n_words = words.counts
        self.text_starts = lengths_to_offsets(words.counts + 1)
        self.text_of = lengths_to_run_ids(words.counts + 1)
        self._vocabulary = words.vocabulary
        self._symbols = np.insert(
            words.ids + len(texts),
            lengths_to_offsets(words.counts)[1:],
            np.arange(len(texts)),
        )
        self._suffixes = build_suffix_array_by_doubling(self._symbols)

    def _first_at_least(
        self, symbols: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound of the next word within each range of suffixes sharing their first ``depth`` words."""
        for _ in range(int((high - low).max()).bit_length()):
            middle = (low + high) >> 1
            middle_symbols = self._symbols.take(
                self._suffixes.take(middle, mode="clip") + depth, mode="clip"
            )
            is_before = (middle_symbols < symbols) & (low < high)
            low = np.where(is_before, middle + 1, low)
            high = np.where(is_before, high, middle)
        return low

    def search(self, test_words: Words) -> Iterator[SuffixMatches]:
        """Binary-search all test suffixes at once, extending the prefix by one word per step until none matches."""
        vocab_indices = lookup_indices(test_words.vocabulary, self._vocabulary)
        symbols = np.where(vocab_indices < 0, -1, vocab_indices + len(self.n_words))[
            test_words.ids
        ]
        queries = np.insert(symbols, lengths_to_offsets(test_words.counts)[1:], -1)
        item_ids = lengths_to_run_ids(test_words.counts + 1)
        item_starts = ranges(0, test_words.counts + 1)

        active, depth = np.flatnonzero(queries >= 0), 0
        low, high = np.zeros(len(active), np.int64), np.full(
            len(active), len(self._suffixes)
        )
        while len(active):
            word = queries[active + depth]
            low, high = (
                self._first_at_least(bound, depth, low, high)
                for bound in (word, word + 1)
            )
            active, low, high, depth = (
                active[low < high],
                low[low < high],
                high[low < high],
                depth + 1,
            )
            if len(active):
                range_starts, first_indices, passages = np.unique(
                    low, return_index=True, return_inverse=True
                )
                n_occurrences = high[first_indices] - range_starts
                positions = self._suffixes[ranges(range_starts, n_occurrences)]
                yield SuffixMatches(
                    depth,
                    item_ids[active],
                    item_starts[active],
                    passages,
                    positions,
                    n_occurrences,
                )
