"""Repair conversation structure with minimum-cost edits and record an audit trail.

A turn is a row with ``conv_id``, an integer ``turn``, ``role`` and ``text``. It gets the first fault that applies:
**blank** if it contains only ASCII whitespace, **duplicate** if its role and text occur earlier in the conversation, or
**truncated** if it doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted. The rest are kept,
assigned a new role or deleted, and empty turns are inserted, so that the role initials match ``(s?(ua)+)?``. See
:mod:`.role_edits`.

The table may be heavily skewed towards one conversation, so all turns are sorted and split into pages, which are
planned in parallel using one symbol per turn. Each conversation segment at a page boundary is first summarized as a
state-to-state cost matrix. These summaries determine the conversation's entry and exit states on each page.

A null ``conv_id`` is treated as a regular conversation, null turn numbers sort first, and a null role or text is
treated as empty. Ties on ``turn`` are broken by role, the first 64 characters of the text, then the hash, so identical
rows are adjacent and all but one are marked as duplicates. Texts of any length are checked in full and are never sent
to Python. Among equal-cost repairs, the one with the lexicographically smallest audit string is chosen.
"""

from __future__ import annotations

from itertools import pairwise
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fevercast.llm.batches import find_run_starts
from fevercast.llm.documents import WHITESPACE, null_to_empty
from fevercast.llm.role_edits import (
    MUST_GO,
    NO_ROLE,
    OTHER_ROLE,
    START,
    STATES,
    EditCosts,
    EditPlanner,
    min_plus_product,
    only,
)
from fevercast.llm.staging import stage, stage_result
from fevercast.operators.keys import with_key_aggregates

PAGE_TURNS = 1 << 15
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
EDIT_COLUMNS = (
    "edit_no",
    "edit",
    "cost",
    "fault",
    "illegal",
    "repaired_turn",
    "repaired_role",
)

_TIEBREAK_CHARS = 64
_SUMMARY_DDL = """page long, first_row long, last_role string,
    options array<array<struct<cost: double, preference: int, n_edits: long, n_turns: long>>>"""
_PAGE_BOUNDARY_DDL = "on_page long, first_row long, entry int, exit int, previous_role string, edit_no long, turn_no long"
_PLAN_DDL = "row_no long, fault string, illegal boolean, edits string, roles string, edit_no long, turn_no long"


def _table(rows: list[tuple], row_type: pa.StructType) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, row_type))


def _ddl_to_arrow_struct(ddl: str) -> pa.StructType:
    return pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))


def _hash_turn(role_col: str = "role", text_col: str = "text") -> Column:
    return F.unhex(
        F.sha2(
            F.concat_ws(
                ":",
                F.length(null_to_empty(role_col)),
                null_to_empty(role_col),
                null_to_empty(text_col),
            ),
            256,
        )
    )


def _sort_and_number_turns(turns: DataFrame) -> DataFrame:
    """Sort turns globally and return each as a ``row`` struct with a monotonically increasing ``row_no``."""
    keys = [
        F.col("conv_id"),
        F.col("turn"),
        null_to_empty("role"),
        F.left(null_to_empty(), F.lit(_TIEBREAK_CHARS)),
        _hash_turn(),
    ]
    # Use the partition id as the last key so that even identical rows can be spread across tasks.
    sort_keys = {
        f"key_{i}": key for i, key in enumerate([*keys, F.spark_partition_id()])
    }
    keyed = turns.select(
        F.struct("*").alias("row"),
        *[key.alias(name) for name, key in sort_keys.items()],
    )
    sorted_turns = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_turns.select(F.monotonically_increasing_id().alias("row_no"), "row")


def _symbols(sorted_turns: DataFrame, page_turns: int) -> DataFrame:
    """Compute each turn's ``fault``, ``symbol``, ``page`` and role ``initial`` (mapped to the symbol alphabet)."""
    initial = F.left(null_to_empty("row.role"), F.lit(1))
    features = sorted_turns.select(
        "row_no",
        "row.conv_id",
        _hash_turn("row.role", "row.text").alias("digest"),
        F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE).alias("initial"),
        F.right(F.rtrim(null_to_empty("row.text"), F.lit(WHITESPACE)), F.lit(1)).alias(
            "ending"
        ),
    )
    with_earliest = with_key_aggregates(
        features, ["conv_id", "digest"], ["row_no"], earliest=(F.min, F.col("row_no"))
    )
    fault = (
        F.when(F.col("ending") == "", BLANK)
        .when(F.col("row_no") > F.col("earliest"), DUPLICATE)
        .when(~F.col("ending").isin(*SENTENCE_ENDS), TRUNCATED)
    )
    symbol = (
        F.when(fault.isNull(), F.col("initial"))
        .when(fault == TRUNCATED, F.upper("initial"))
        .otherwise(MUST_GO)
    )
    page = (F.col("row_no") - F.col("row_no") % page_turns).alias("page")
    return with_earliest.select(
        "row_no",
        "conv_id",
        "initial",
        fault.alias("fault"),
        symbol.alias("symbol"),
        page,
    )


class _Page:
    """A page of sorted turns. ``stretches`` holds the (start, end) range of each conversation segment."""

    def __init__(self, turns: pa.Table) -> None:
        self.turns = turns.sort_by("row_no").combine_chunks()
        self.row_nos = self.turns["row_no"].to_pylist()
        self.symbols, self.initials = (
            "".join(self.turns[name].to_pylist()) for name in ("symbol", "initial")
        )
        conv_indices = (
            self.turns["conv_id"]
            .chunk(0)
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        self.stretches = list(
            pairwise([*find_run_starts(conv_indices).tolist(), len(turns)])
        )


def _compute_exit_options(
    planner: EditPlanner, symbols: str, entry_state: int
) -> list[tuple]:
    """Return (cost, audit string rank, edit count, output turn count) for each exit state of a segment."""
    plans = [
        planner.plan(symbols, entry_state, only(exit_state)) or []
        for exit_state in STATES
    ]
    audits = ["".join(move.edits for move in moves) for moves in plans]
    costs = [sum(move.cost for move in moves) if moves else inf for moves in plans]
    return [
        (cost, sorted(audits).index(audit), len(audit), len(audit) - audit.count("D"))
        for cost, audit in zip(costs, audits)
    ]


def _resolve_page_boundaries(symbols: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the entry and exit states, previous role and starting offsets of each segment at a page boundary.

    ``exit`` is null for the last segment of a conversation.
    """
    summary_type = _ddl_to_arrow_struct(_SUMMARY_DDL)
    boundary_type = _ddl_to_arrow_struct(_PAGE_BOUNDARY_DDL)

    def summarize_page(turns: pa.Table) -> pa.Table:
        page = _Page(turns)
        planner = EditPlanner(costs)
        summaries = []
        boundary_segments = sorted({page.stretches[0], page.stretches[-1]})
        for start, end in boundary_segments:
            options = [
                _compute_exit_options(planner, page.symbols[start:end], entry_state)
                for entry_state in STATES
            ]
            summaries.append(
                (
                    turns["page"][0].as_py(),
                    page.row_nos[start],
                    page.initials[end - 1],
                    options,
                )
            )
        conv_ids = page.turns["conv_id"].take([start for start, _ in boundary_segments])
        return _table(summaries, summary_type).append_column("conv_id", conv_ids)

    def resolve_states(summaries: pa.Table) -> pa.Table:
        segments = summaries.sort_by("first_row").to_pylist()
        remaining_costs = EditPlanner(costs).ending_costs
        for segment in reversed(segments):
            segment["after"] = remaining_costs
            remaining_costs = min_plus_product(
                [[option["cost"] for option in row] for row in segment["options"]],
                remaining_costs,
            )
        boundaries = []
        entry_state = START
        previous_role = ""
        edit_no = 0
        turn_no = 0
        for segment in segments:
            options = segment["options"][entry_state]
            *_, best_state = min(
                (option["cost"] + segment["after"][state], option["preference"], state)
                for state, option in enumerate(options)
            )
            exit_state = None if segment is segments[-1] else best_state
            boundaries.append(
                (
                    segment["page"],
                    segment["first_row"],
                    entry_state,
                    exit_state,
                    previous_role,
                    edit_no,
                    turn_no,
                )
            )
            entry_state = best_state
            previous_role = segment["last_role"]
            edit_no = edit_no + options[best_state]["n_edits"]
            turn_no = turn_no + options[best_state]["n_turns"]
        return _table(boundaries, boundary_type)

    schema = StructType.fromDDL(_SUMMARY_DDL).add(symbols.schema["conv_id"])
    summaries = symbols.groupBy("page").applyInArrow(summarize_page, schema)
    return summaries.groupBy("conv_id").applyInArrow(resolve_states, _PAGE_BOUNDARY_DDL)


def _plan_turn_edits(symbols: DataFrame, costs: EditCosts) -> DataFrame:
    """Plan each turn's edit and adjacent insertions, along with their starting edit and turn numbers."""
    plan_type = _ddl_to_arrow_struct(_PLAN_DDL)

    def plan_page(turns: pa.Table, boundaries: pa.Table) -> pa.Table:
        page = _Page(turns)
        planner = EditPlanner(costs)
        rows = []
        faults = page.turns["fault"].to_pylist()
        boundary_by_row = {
            first_row: rest
            for _, first_row, *rest in zip(*boundaries.to_pydict().values())
        }
        for start, end in page.stretches:
            entry_state, exit_state, previous_role, edit_no, turn_no = (
                boundary_by_row.get(page.row_nos[start], (START, None, "", 0, 0))
            )
            remaining_costs = (
                planner.ending_costs if exit_state is None else only(exit_state)
            )
            moves = planner.plan(page.symbols[start:end], entry_state, remaining_costs)
            for i, (edits, roles, _, state) in enumerate(moves, start):
                if i == end - 1 and exit_state is None:
                    edits = edits + planner.endings[state].edits
                    roles = roles + planner.endings[state].roles
                is_illegal = (
                    previous_role != ""
                    and previous_role + page.initials[i] not in VALID_ROLE_TRANSITIONS
                )
                rows.append(
                    (
                        page.row_nos[i],
                        faults[i],
                        is_illegal,
                        edits,
                        roles,
                        edit_no,
                        turn_no,
                    )
                )
                previous_role = page.initials[i]
                edit_no = edit_no + len(edits)
                turn_no = turn_no + len(roles) - roles.count(NO_ROLE)
        return _table(rows, plan_type)

    boundaries = stage(_resolve_page_boundaries(symbols, costs))
    return (
        symbols.groupBy("page")
        .cogroup(boundaries.groupBy("on_page"))
        .applyInArrow(plan_page, _PLAN_DDL)
    )


def _build_edit_rows(
    sorted_turns: DataFrame, plans: DataFrame, costs: EditCosts
) -> DataFrame:
    edit = F.col("edit")
    edit_offset = F.col("place")
    initial = F.substring("roles", F.col("place") + 1, 1)
    is_inserted = edit == "I"
    is_retained = edit != "D"
    inserted_row = F.struct(
        *[
            {"conv_id": F.col("row.conv_id"), "text": F.lit("")}
            .get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in sorted_turns.schema["row"].dataType
        ]
    )
    fault = F.when(~is_inserted, F.col("fault"))
    edit_cost = (
        F.when(is_inserted, costs.insert)
        .when(~is_retained, costs.delete)
        .when(edit == "R", costs.rerole)
        .otherwise(0)
    )
    new_role = F.when(initial == "u", "user").when(initial == "a", "assistant")
    turn_offset = F.length(F.replace(F.left("roles", edit_offset), F.lit(NO_ROLE)))
    planned_turns = sorted_turns.join(plans.hint("merge"), "row_no")
    edits = planned_turns.select(
        "*", F.posexplode(F.split("edits", "")).alias("place", "edit")
    ).select(
        F.when(is_inserted, inserted_row)
        .otherwise(F.col("row"))
        .dropFields(*EDIT_COLUMNS)
        .alias("row"),
        (F.col("edit_no") + edit_offset).alias("edit_no"),
        edit,
        (
            edit_cost
            + F.when(is_retained & (fault == TRUNCATED), costs.truncated).otherwise(0)
        )
        .cast("long")
        .alias("cost"),
        fault.alias("fault"),
        (~is_inserted & F.col("illegal")).alias("illegal"),
        F.when(is_retained, F.col("turn_no") + turn_offset).alias("repaired_turn"),
        F.when(edit == "K", F.col("row.role"))
        .otherwise(new_role)
        .alias("repaired_role"),
    )
    return edits.select("row.*", *EDIT_COLUMNS)


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), page_turns: int = PAGE_TURNS
) -> DataFrame:
    """Return one row per edit. Input turns keep their columns; inserted turns have only ``conv_id`` and empty text.

    ``edit`` is ``K`` (keep), ``R`` (reassign role), ``D`` (delete) or ``I`` (insert), and ``edit_no`` is its zero-based
    position in the conversation. ``cost`` includes the truncation penalty. ``illegal`` flags an invalid role transition
    in the input. ``repaired_turn`` (zero-based) and ``repaired_role`` are null for deleted turns. ``page_turns`` does
    not affect the result.
    """

    def build_edits() -> DataFrame:
        sorted_turns = stage(_sort_and_number_turns(turns))
        symbols = stage(_symbols(sorted_turns, page_turns))
        return _build_edit_rows(sorted_turns, _plan_turn_edits(symbols, costs), costs)

    return stage_result(turns.sparkSession, build_edits)


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations with the input columns and turns renumbered from 0."""
    repaired = edits.withColumns(
        {"turn": F.col("repaired_turn"), "role": F.col("repaired_role")}
    )
    return repaired.where(F.col("edit") != "D").drop(*EDIT_COLUMNS)


def _concat_in_order(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ""
    )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Report each conversation's fault counts, ``illegal`` transitions, total ``cost`` and edit codes (``audit``).

    ``gaps`` counts the missing turn numbers between the minimum and maximum, and is null if it overflows a long.
    """
    count_conditions = {
        **{name: F.col("fault") == name for name in FAULTS},
        "illegal": F.col("illegal"),
    }
    bucket = (F.col("edit_no") - F.col("edit_no") % PAGE_TURNS).alias("part")
    partial_totals = edits.groupBy("conv_id", bucket).agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.sum("cost").alias("cost"),
        _concat_in_order("edit_no", "edit").alias("audit"),
    )
    totals = partial_totals.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in [*count_conditions, "cost"]],
        _concat_in_order("part", "audit").alias("audit"),
    )
    turn = F.col("turn").cast("decimal(20)")
    gaps = (
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count(turn), F.lit(0))
        .try_cast("long")
        .alias("gaps")
    )
    gap_counts = (
        edits.select(F.col("conv_id").alias("numbered"), "turn")
        .distinct()
        .groupBy("numbered")
        .agg(gaps)
    )
    reports = totals.join(
        gap_counts.hint("merge"), F.col("conv_id").eqNullSafe(F.col("numbered"))
    )
    return reports.select("conv_id", "gaps", *count_conditions, "cost", "audit")
