"""Minimum-cost repair of a conversation's role sequence, using min-plus dynamic programming over runs.

A conversation is valid if it is empty, or is an optional system turn followed by user/assistant pairs. A four-state
automaton validates this. Each turn is encoded as a **symbol**: ``s``, ``u``, ``a`` or ``o`` for any other role, in
upper case if it is truncated, or ``x`` if it must be deleted. A **transition** consumes one turn: zero or more Inserts
followed by a Delete, Keep or Rerole, encoded by their initials. The encoding is prefix-free, so edit scripts can be
compared one transition at a time.

Each symbol has a transition cost matrix. Runs of the same symbol are processed by repeated squaring, with caching.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from itertools import groupby
from math import inf
from operator import add
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
OTHER_ROLE, MUST_GO, NO_ROLE = "o", "x", "-"
_STATE_AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
# A third consecutive insert would only return to the state reached after the first.
_MAX_INSERTS = 2

StateCosts = tuple[float, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; ``truncated`` is a penalty per retained truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if (
            not all(isinstance(cost, int) and cost >= 0 for cost in astuple(self))
            or self.insert == 0
        ):
            raise ValueError(
                "Costs must be whole numbers of 0 or more, and inserting must cost something"
            )


class Transition(NamedTuple):
    """A sequence of edits, with the resulting role initial for each, the total cost and the end state."""

    edits: str
    roles: str
    cost: int
    state: int

    def then(self, edit: str, role: str, cost: int) -> Transition:
        return Transition(
            self.edits + edit,
            self.roles + role,
            self.cost + cost,
            _STATE_AFTER.get(role, self.state),
        )

    @property
    def due(self) -> str:
        return "a" if self.state == AFTER_USER else "u"


def only(state: int) -> StateCosts:
    """Return terminal costs that force a sequence of turns to end in ``state``."""
    return tuple(0 if other == state else inf for other in STATES)


def min_plus_product(
    matrix: Sequence[Sequence[float]], remaining_costs: StateCosts
) -> StateCosts:
    """Compute the min-plus product: the minimum cost from each state, given ``remaining_costs`` after a transition."""
    return tuple(min(map(add, row, remaining_costs)) for row in matrix)


def _normalize_costs(remaining_costs: StateCosts) -> StateCosts:
    """Subtract the minimum cost to form a cache key. Choices depend only on cost differences, which take few values."""
    min_cost = min(remaining_costs)
    return tuple(cost - min_cost for cost in remaining_costs)


class EditPlanner:
    """Plans repairs for the given edit costs, memoizing matrix powers and per-run results."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._moves, self._power = cache(self._moves), cache(self._power)
        self._advance, self._unroll = cache(self._advance), cache(self._unroll)
        self.endings = [
            next(
                transition
                for transition in self._inserts(state)
                if transition.state in (START, AFTER_ASSISTANT)
            )
            for state in STATES
        ]
        self.ending_costs = tuple(transition.cost for transition in self.endings)

    def _inserts(self, state: int) -> Iterator[Transition]:
        transition = Transition("", "", 0, state)
        for _ in range(_MAX_INSERTS + 1):
            yield transition
            transition = transition.then("I", transition.due, self._costs.insert)

    def _moves(self, symbol: str, state: int) -> list[Transition]:
        role = symbol.lower()
        penalty = self._costs.truncated * symbol.isupper()
        transitions = []
        for prefix in self._inserts(state):
            transitions.append(prefix.then("D", NO_ROLE, self._costs.delete))
            if role == prefix.due or (role == "s" and prefix.state == START):
                transitions.append(prefix.then("K", role, penalty))
            if role not in (prefix.due, MUST_GO):
                transitions.append(
                    prefix.then("R", prefix.due, self._costs.rerole + penalty)
                )
        return transitions

    def _power(self, symbol: str, length: int) -> tuple[StateCosts, ...]:
        """Return the state-to-state minimum cost matrix for a run whose length is a power of two."""
        if length == 1:
            transitions_by_state = [self._moves(symbol, state) for state in STATES]
            return tuple(
                tuple(
                    min(
                        (
                            transition.cost
                            for transition in transitions
                            if transition.state == end
                        ),
                        default=inf,
                    )
                    for end in STATES
                )
                for transitions in transitions_by_state
            )
        half_power = self._power(symbol, length // 2)
        return tuple(
            zip(*(min_plus_product(half_power, column) for column in zip(*half_power)))
        )

    def _advance(
        self, symbol: str, length: int, remaining_costs: StateCosts
    ) -> StateCosts:
        """Propagate the remaining costs backward through a run and normalize them."""
        for bit in range(length.bit_length()):
            if length >> bit & 1:
                remaining_costs = min_plus_product(
                    self._power(symbol, 1 << bit), remaining_costs
                )
        return _normalize_costs(remaining_costs)

    def _unroll(
        self, symbol: str, length: int, state: int, remaining_costs: StateCosts
    ) -> tuple[Transition, ...]:
        """Reconstruct the optimal transitions for a run by recursively splitting off a power-of-two suffix."""
        if length == 1:
            return (
                min(
                    self._moves(symbol, state),
                    key=lambda t: (t.cost + remaining_costs[t.state], t.edits),
                ),
            )
        suffix_length = 1 << (length - 1).bit_length() - 1
        prefix = self._unroll(
            symbol,
            length - suffix_length,
            state,
            self._advance(symbol, suffix_length, remaining_costs),
        )
        return prefix + self._unroll(
            symbol, suffix_length, prefix[-1].state, remaining_costs
        )

    def plan(
        self, symbols: str, state: int, remaining_costs: StateCosts
    ) -> list[Transition] | None:
        """Return one transition per symbol, minimizing total cost including ``remaining_costs``, or None if infeasible.

        Ties go to the lexicographically smallest edit script.
        """
        runs = []
        for symbol, run in groupby(reversed(symbols)):
            runs.append((symbol, len(list(run)), remaining_costs))
            remaining_costs = self._advance(*runs[-1])
        if remaining_costs[state] == inf:
            return None
        transitions = []
        for symbol, length, costs_after_run in reversed(runs):
            transitions += self._unroll(
                symbol,
                length,
                transitions[-1].state if transitions else state,
                costs_after_run,
            )
        return transitions
