"""Per-shard suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan 2009), and LCP computation.

A text is an integer array terminated by a sentinel 0, which must not appear anywhere else.
"""

from __future__ import annotations

import math

import numpy as np

from fevercast.llm.batches import lengths_to_offsets, ranges, find_run_starts

_PENDING = -1
_FEW = 64
_COMPARISONS_PER_BATCH = 1 << 20


def classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next) rather than L-type. The last suffix is S-type."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True
    )


def _induce_pass(slots: np.ndarray, heads: np.ndarray, buckets: np.ndarray) -> None:
    """Scan ``slots`` and insert each suffix's predecessor at the head of its bucket, skipping bucket 0.

    All slots before the first pending one are final, so they are processed as one vectorized batch. When batches are
    small, as in a run of a single symbol, a scalar loop is cheaper.
    """
    slots_view = memoryview(slots)
    heads_view = memoryview(heads)
    buckets_view = memoryview(buckets)
    pos, width = 0, 4 * _FEW
    while pos < len(slots):
        lookahead = slots[pos : pos + width]
        min_index = int(lookahead.argmin())
        ready = lookahead[:min_index] if lookahead[min_index] == _PENDING else lookahead
        width = 2 * len(ready) + 2 * _FEW
        if len(ready) < _FEW:
            for suffix in slots_view[pos : pos + _FEW]:
                if bucket := buckets_view[suffix]:
                    slots_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            pos += _FEW
            continue
        pos += len(ready)
        targets = buckets.take(ready)
        indices = targets.nonzero()[0]
        indices = indices.take(targets.take(indices).argsort(kind="stable"))
        targets = targets.take(indices)
        starts = find_run_starts(targets)
        bucket_ids = targets.take(starts)
        counts = np.append(starts[1:], len(targets))[: len(starts)] - starts
        slots[(heads[bucket_ids] - starts).repeat(counts) + np.arange(len(targets))] = (
            ready.take(indices) - 1
        )
        heads[bucket_ids] += counts


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce the suffix order from the leftmost S-type (LMS) suffixes, presorted by at least their first symbol."""
    bounds = lengths_to_offsets(np.bincount(text))
    starts, ends = bounds[:-1], bounds[1:]
    n_l_type = np.bincount(text[~is_s_type], minlength=len(starts))
    n_lms = np.bincount(text[lms_starts], minlength=len(starts))
    type_sizes = np.column_stack([n_l_type, ends - starts - n_l_type]).ravel()
    is_l_slot = np.tile([True, False], len(starts)).repeat(type_sizes)
    prev_symbols = np.roll(text, 1)
    prev_is_s_type = np.roll(is_s_type, 1)

    slots = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    slots[ranges(ends - n_lms, n_lms)] = lms_starts
    _induce_pass(slots, starts.copy(), prev_symbols * ~prev_is_s_type)

    slots[1:][~is_l_slot[1:]] = _PENDING
    reversed_slots = slots[::-1].copy()
    _induce_pass(reversed_slots, len(text) - ends, prev_symbols * prev_is_s_type)
    return reversed_slots[::-1].copy()


def _names(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings, so that equal substrings share a rank."""
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    left = ranges(starts[same_length], lengths[same_length])
    right = left + np.repeat(
        starts[same_length + 1] - starts[same_length], lengths[same_length]
    )
    is_new = np.ones(len(starts), bool)
    is_new[same_length + 1] = np.logical_or.reduceat(
        text[left] != text[right], lengths_to_offsets(lengths[same_length])[:-1]
    )
    return np.cumsum(is_new, dtype=np.int32) - 1


def _build_reduced_text(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its rank."""
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_starts] = np.arange(len(lms_starts))
    order = lms_index[
        _induced_sort(
            text, is_s_type, lms_starts[text[lms_starts].argsort(kind="stable")]
        )
    ]
    order = order[order >= 0]
    reduced = np.empty(len(lms_starts), np.int32)
    reduced[order] = _names(
        text, lms_starts[order], (np.diff(lms_starts, append=lms_starts[-1]) + 1)[order]
    )
    return reduced


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Each recursion level at least halves the text."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    text = text.astype(np.min_scalar_type(text.max()), copy=False)
    is_s_type = classify_suffix_types(text)
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    reduced = _build_reduced_text(text, is_s_type, lms_starts)
    if reduced.max() + 1 < len(reduced):
        return _induced_sort(text, is_s_type, lms_starts[build_suffix_array(reduced)])
    sorted_lms = np.empty_like(lms_starts)
    sorted_lms[reduced] = lms_starts
    return _induced_sort(text, is_s_type, sorted_lms)


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: float = math.inf
) -> np.ndarray:
    """Return the LCP length of each suffix pair, which must differ before the text ends. May stop at ``limit``."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    depth = 0
    while len(active) and depth < limit:
        width = max(1, min(depth + 2, _COMPARISONS_PER_BATCH // len(active)))
        offsets = np.arange(depth, depth + width)[:, None]
        matches = text.take(left + offsets, mode="clip") == text.take(
            right + offsets, mode="clip"
        )
        all_match = matches.all(axis=0)
        lengths[active[~all_match]] = depth + matches[:, ~all_match].argmin(axis=0)
        active = active[all_match]
        left = left[all_match]
        right = right[all_match]
        depth = depth + width
    lengths[active] = depth
    return lengths


def permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its suffix array predecessor.

    Only irreducible values are computed by comparison. Every other value is the previous one minus one (Kärkkäinen,
    Manzini and Puglisi 2009).
    """
    if len(text) == 1:
        return np.zeros(1, np.int32)
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols[predecessors])
    match_ends = np.zeros(len(text), np.int32)
    match_ends[irreducible] = irreducible + common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    match_ends[-1] = len(text) - 1
    return np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32)
