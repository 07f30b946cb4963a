"""A BPE vocabulary compiled into a deterministic transducer that reads characters and emits token counts.

A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair (Berglund and van
der Merwe 2023), so each prefix of a text has exactly one such sequence. A state tracks the partial token matches. For
each possible start position it stores the prefix read since, the candidate tokens that have this prefix and may follow
the previous token, and the number of earlier tokens not yet emitted. A transition emits the tokens that have become
final. States and transitions are compiled on first use, as in the lazy DFA of a regular expression engine.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np

START = 0
END_OF_TEXT = 0
# Symbols 1 to 4 represent characters that never merge. The symbol is the token count: one, or one per UTF-8 byte.
_FIRST_LETTER = 5
_UTF8_LENGTH_STEPS = (0x80, 0x800, 0x10000)
_COUNT_BITS = 8

Edge = list[tuple[str, float]]


def _get_merge_edges(
    token: str, ranks: Mapping[str, float]
) -> tuple[Edge, Edge] | None:
    """Return a token's successive leftmost and rightmost parts, each with the rank of the merge that replaces it.

    Returns ``None`` if no sequence of merges produces the token.
    """
    parts = list(token)
    left = []
    right = []
    prev_rank = -math.inf
    while len(parts) > 1:
        rank, pos = min(
            (ranks.get(parts[pos] + parts[pos + 1], math.inf), pos)
            for pos in range(len(parts) - 1)
        )
        if rank == math.inf:
            return None
        if rank < prev_rank:
            raise ValueError(
                f"{token!r} needs a merge that outranks its own parts, which no trained vocabulary has"
            )
        if pos == 0:
            left.append((parts[0], rank))
        if pos == len(parts) - 2:
            right.append((parts[-1], rank))
        parts[pos : pos + 2], prev_rank = [parts[pos] + parts[pos + 1]], rank
    return [*left, (token, math.inf)], [*right, (token, math.inf)]


class Vocabulary:
    """Sorted BPE tokens (pieces) and their adjacency constraints. Token sets are bitmasks in that sort order."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        edges = {
            token: token_edges
            for token in sorted(ranks)
            if (token_edges := _get_merge_edges(token, ranks))
        }
        self.letters = sorted(
            {char for token in edges if len(token) > 1 for char in token}
        )
        if not all(char in ranks for char in self.letters):
            raise ValueError("Every character of a piece must be a piece itself")
        self.starting_with: dict[str, range] = {}
        self._right_edge = {token: right for token, (_, right) in edges.items()}
        self._opened_by = defaultdict(list)
        self._merges = defaultdict(list)
        self._reach = {}
        for token_id, (token, (left, _)) in enumerate(edges.items()):
            for part, replacement_rank in left:
                self._opened_by[part].append((token_id, replacement_rank))
            for split_pos in range(1, len(token) + 1):
                prefix = token[:split_pos]
                suffix = token[split_pos:]
                self.starting_with[prefix] = range(
                    self.starting_with.get(prefix, [token_id])[0], token_id + 1
                )
                if prefix in edges and suffix in edges:
                    self._merges[prefix, suffix[0]].append((suffix, ranks[token]))

    def is_piece(self, text: str) -> bool:
        return text in self._right_edge

    def _still_opened_by(self, part: str, rank: float) -> int:
        if (part, rank) not in self._reach:
            first_id = self.starting_with[part[0]].start
            token_ids = [
                token_id
                for token_id, replacement_rank in self._opened_by[part]
                if rank <= replacement_rank
            ]
            self._reach[part, rank] = sum(
                1 << (token_id - first_id) for token_id in token_ids
            )
        return self._reach[part, rank]

    def followers(self, token: str | None, char: str) -> int:
        """Return the bitmask of tokens that start with ``char`` and can follow ``token`` with no merge across them."""
        mask = (1 << len(self.starting_with[char])) - 1
        for part, replacement_rank in self._right_edge.get(token, ()):
            for suffix, rank in self._merges.get((part, char), ()):
                if rank < replacement_rank:
                    mask &= ~self._still_opened_by(suffix, rank)
        return mask

    def narrowed(self, mask: int, prefix: str, char: str) -> int:
        """Restrict a bitmask of tokens starting with ``prefix`` to those that continue with ``char``."""
        ids = self.starting_with.get(prefix + char)
        return (
            (mask >> (ids.start - self.starting_with[prefix].start))
            & ((1 << len(ids)) - 1)
            if ids
            else 0
        )


class CountingTransducer:
    """Token-counting transducer for a vocabulary with byte fallback. Merges apply by rank, then from left to right."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        self._vocabulary = Vocabulary(ranks)
        alphabet = self._vocabulary.letters
        self.symbol_of = (
            1 + np.searchsorted(_UTF8_LENGTH_STEPS, np.arange(0x110000), "right")
        ).astype(np.uint16)
        self.symbol_of[[ord(token) for token in ranks if len(token) == 1]] = 1
        self.symbol_of[list(map(ord, alphabet))] = _FIRST_LETTER + np.arange(
            len(alphabet)
        )
        self._n_symbols = _FIRST_LETTER + len(alphabet)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states. This invalidates previously returned state ids."""
        self.states: list[tuple] = [(None, 0, ())]
        self._numbers = {self.states[START]: START}
        self._table = np.full(self._n_symbols, -1, np.int32)

    def _follow(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        last_token, n_pending, partial_matches = state
        if symbol < _FIRST_LETTER:
            return self.states[START], n_pending + symbol
        vocab = self._vocabulary
        char = vocab.letters[symbol - _FIRST_LETTER]
        extended = [
            (text + char, vocab.narrowed(mask, text, char), count)
            for text, mask, count in partial_matches
        ]
        active_matches = []
        for text, mask, count in [
            *extended,
            (char, vocab.followers(last_token, char), n_pending),
        ]:
            if mask & 1 and vocab.is_piece(text):
                last_token, n_pending, mask = text, count + 1, mask - 1
            if mask:
                active_matches.append((text, mask, count))
        n_emitted = min([n_pending, *[count for _, _, count in active_matches]])
        partial_matches = tuple(
            (text, mask, count - n_emitted) for text, mask, count in active_matches
        )
        return (last_token, n_pending - n_emitted, partial_matches), n_emitted

    def _compile(self, table_index: int) -> None:
        state_id, symbol = divmod(table_index, self._n_symbols)
        next_state, n_emitted = self._follow(self.states[state_id], symbol)
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self.states)
            self.states.append(next_state)
            if len(self.states) * self._n_symbols > len(self._table):
                self._table = np.pad(
                    self._table, (0, len(self._table)), constant_values=-1
                )
        self._table[table_index] = self._numbers[next_state] << _COUNT_BITS | n_emitted

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all rows of symbols in lockstep, each from its own state. Return final states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            table_indices = states * self._n_symbols + symbols
            transitions = self._table[table_indices]
            if transitions.min() < 0:
                for table_index in set(table_indices[transitions < 0].tolist()):
                    self._compile(table_index)
                transitions = self._table[table_indices]
            states = transitions >> _COUNT_BITS
            token_counts += transitions & ((1 << _COUNT_BITS) - 1)
        return states, token_counts
