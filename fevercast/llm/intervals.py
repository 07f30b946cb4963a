"""Align two tokenizations by grouping overlapping byte ranges and linking the tokens within each group."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fevercast.llm.batches import lengths_to_offsets, lengths_to_run_ids, ranges

# A pair of ids is packed into one integer, with the second id in the low bits.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1


def group_overlapping_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Group overlapping intervals and return each interval's group id, numbered from left to right."""
    order = np.lexsort((ends, starts))
    running_max_end = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= running_max_end[:-1])
    return groups


def assign_token_groups(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the group id of each token in two tokenizations of the same bytes, given the token lengths."""
    a = lengths_to_offsets(a_lengths).astype(np.int32)
    b = lengths_to_offsets(b_lengths).astype(np.int32)
    return np.split(
        group_overlapping_intervals(
            np.concatenate([a[:-1], b[:-1]]), np.concatenate([a[1:], b[1:]])
        ),
        [len(a_lengths)],
    )


class TokenLinks(NamedTuple):
    """The distinct id pairs in each group, ordered by group and weighted by their number of token pairs."""

    groups: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray


def link_tokens_within_groups(
    a_groups: np.ndarray, a_ids: np.ndarray, b_groups: np.ndarray, b_ids: np.ndarray
) -> TokenLinks:
    """Cross join the tokens of the two tokenizations within each group.

    Duplicate ids are pre-aggregated, so a long run with no shared token boundary produces only a few weighted links.
    """
    a_keys, a_counts = np.unique(a_groups << ID_BITS | a_ids, return_counts=True)
    b_keys, b_counts = np.unique(b_groups << ID_BITS | b_ids, return_counts=True)
    groups = a_keys >> ID_BITS
    b_per_group = np.bincount(b_keys >> ID_BITS)
    left = lengths_to_run_ids(b_per_group[groups])
    right = ranges(lengths_to_offsets(b_per_group)[groups], b_per_group[groups])
    return TokenLinks(
        groups[left],
        (a_keys[left] & ID_MASK) << ID_BITS | b_keys[right] & ID_MASK,
        a_counts[left] * b_counts[right],
    )
