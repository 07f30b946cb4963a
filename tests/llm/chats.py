"""Synthetic chat turns and a brute-force reference implementation of conversation repair."""

import heapq
import random
import re
from itertools import pairwise

from fevercast.llm.role_edits import EditCosts
from fevercast.operators.frames import create_local_df

ROLES = ["user", "assistant"] * 3 + ["system", "tool", "agent", "User", "", None]
TEXTS = ["Hello.", "Why? \n", "Stop!", "cut off", "Done. ", "", " \t\x0b", None]


def make_turns_df(spark, rows, id_type="long"):
    return create_local_df(
        spark, rows, f"conv_id {id_type}, turn long, role string, text string"
    ).repartition(3)


def generate_turns(conv_id, n_turns, longest_run=1):
    """Generate runs of turns that share a role and base text, with gaps, duplicates and nulls in the turn numbers."""
    rng, rows = random.Random(str(conv_id)), []
    while len(rows) < n_turns:
        role = rng.choice(ROLES)
        text = rng.choice(TEXTS)
        is_unique = rng.random() < 0.8
        for _ in range(rng.randint(1, longest_run)):
            turn = None if rng.random() < 0.03 else len(rows) + rng.choice([0, 0, 0, 1])
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    (
                        f"{len(rows)} {text}"
                        if is_unique and (text or "").strip()
                        else text
                    ),
                )
            )
    return rows


def find_violations(turns):
    violations, seen = [], set()
    for role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_truncated = non_whitespace and non_whitespace[-1] not in ".!?"
        checks = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in seen,
            "truncated": is_truncated,
        }
        violations.append(
            next((name for name, is_violated in checks.items() if is_violated), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns, costs=EditCosts()):
    """Search all edit sequences by cost, then audit string. Return the cost, audit and repaired (role, text) pairs."""
    violations = find_violations(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        last_role = repaired[-1][0][0] if repaired else ""
        if position == len(turns) and re.fullmatch(
            "(s?(ua)+)?", "".join(role[0] for role, _ in repaired)
        ):
            return cost, audit, list(repaired)
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        candidates = [("I", costs.insert, (role, "")) for role in ("user", "assistant")]
        if position < len(turns):
            heapq.heappush(
                queue, (cost + costs.delete, audit + "D", position + 1, repaired)
            )
        if position < len(turns) and violations[position] not in ("blank", "duplicate"):
            penalty = costs.truncated * (violations[position] == "truncated")
            candidates += [
                ("R", costs.rerole + penalty, (role, turns[position][1]))
                for role in ("user", "assistant")
            ]
            candidates.append(("K", penalty, turns[position]))
        for edit, edit_cost, turn in candidates:
            if (last_role, turn[0][:1]) in [
                ("", "s"),
                ("", "u"),
                ("s", "u"),
                ("u", "a"),
                ("a", "u"),
            ]:
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        audit + edit,
                        position + (edit != "I"),
                        (*repaired, turn),
                    ),
                )


def expected_repairs(rows, costs=EditCosts()):
    """Map each conversation to its expected report columns (``gaps`` to ``audit``) and repaired (role, text) pairs."""
    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_rows = sorted(
            (n is not None, n, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        turns, turn_numbers = [row[2:] for row in conv_rows], {
            row[1] for row in conv_rows
        } - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_violations(turns).count, ("blank", "duplicate", "truncated")
        )
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns, costs)
        expected[conv_id] = (
            gaps,
            *violation_counts,
            n_invalid_transitions,
            cost,
            audit,
        ), repaired
    return expected
