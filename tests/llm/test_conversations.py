"""Test conversation repair against a brute-force search over all edits. All chat turns are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fevercast.llm.conversations import (
    PAGE_TURNS,
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from fevercast.llm.role_edits import START, EditCosts, EditPlanner
from tests import support
from tests.llm.chats import (
    find_min_cost_repair,
    expected_repairs,
    generate_turns,
    make_turns_df,
)
from tests.support import assert_rows_equal

ROLE_BY_SYMBOL = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "o": "tool",
    "x": "user",
}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_plan_has_min_cost(planner, symbols, costs):
    texts = [
        "" if symbol == "x" else f"{i}{'' if symbol.isupper() else '.'}"
        for i, symbol in enumerate(symbols)
    ]
    moves = planner.plan(symbols, START, planner.ending_costs)
    moves.append(planner.endings[moves[-1].state if moves else START])
    actual = sum(move.cost for move in moves), "".join(move.edits for move in moves)
    assert (
        actual
        == find_min_cost_repair(
            list(zip(map(ROLE_BY_SYMBOL.get, symbols.lower()), texts)), costs
        )[:2]
    )


def test_all_short_sequences_get_min_cost_plan_with_ties_broken_by_audit():
    planner = EditPlanner(EditCosts())
    for symbols in (
        symbols for length in range(5) for symbols in product("suaoxSUA", repeat=length)
    ):
        assert_plan_has_min_cost(planner, "".join(symbols), EditCosts())


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("suaoxSUAO"), st.integers(1, 70)), max_size=6),
    st.builds(
        EditCosts,
        st.integers(1, 9),
        st.integers(0, 20),
        st.integers(1, 6),
        st.integers(0, 6),
    ),
)
def test_plan_has_min_cost_for_arbitrary_run_lengths_and_costs(runs, costs):
    assert_plan_has_min_cost(
        EditPlanner(costs), "".join(symbol * length for symbol, length in runs), costs
    )


def test_planning_steps_are_logarithmic_in_run_length():
    planner = EditPlanner(EditCosts())
    moves = planner.plan("u" * 1_000_001, START, planner.ending_costs)
    assert "".join(move.edits for move in moves) == "D" + "KR" * 500_000
    assert planner._unroll.cache_info().misses < 200


@pytest.mark.parametrize(
    "page_turns, costs",
    [
        (PAGE_TURNS, EditCosts()),
        (7, EditCosts()),
        (3, EditCosts(rerole=4, delete=6, insert=2)),
    ],
)
def test_repairs_match_brute_force_regardless_of_page_size(spark, page_turns, costs):
    rows = [
        row
        for conv_id in [None, *range(120)]
        for row in generate_turns(conv_id, 1 + (conv_id or 5) % 9)
    ]
    rows += (
        generate_turns(500, 450, longest_run=12)
        + [(501, None, "user", "Again.")] * 40
        + rows[:30]
    )
    with support.settings(spark, NO_COALESCE_SETTINGS):
        edits_df = plan_repairs(make_turns_df(spark, rows), costs, page_turns)
    expected = expected_repairs(rows, costs)
    assert_rows_equal(
        build_repair_report(edits_df),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    expected_turns = [
        (conv_id, i, *turn)
        for conv_id, (_, repaired) in expected.items()
        for i, turn in enumerate(repaired)
    ]
    assert_rows_equal(apply_repairs(edits_df), expected_turns)


def test_repairs_match_hand_computed_example(spark):
    long_text = "word " * 1_000_000 + "end."
    messages = [
        ("system", "Be brief."),
        ("user", long_text),
        ("user", long_text),
        ("user", "Hello?"),
        ("assistant", "I"),
    ]
    rows = [
        ("chat", turn, *message) for turn, message in zip([0, 1, 1, 4, 5], messages)
    ]
    edits_df = plan_repairs(make_turns_df(spark, rows, "string"))
    assert_rows_equal(
        edits_df.drop("conv_id", "role", "text"),
        [
            (0, 0, "K", 0, None, False, 0, "system"),
            (1, 1, "K", 0, None, False, 1, "user"),
            (1, 2, "D", 2, "duplicate", True, None, None),
            (4, 3, "R", 1, None, True, 2, "assistant"),
            (5, 4, "D", 2, "truncated", False, None, None),
        ],
    )
    assert_rows_equal(
        build_repair_report(edits_df), [("chat", 2, 0, 1, 1, 2, 5, "KKDRD")]
    )


def test_extra_columns_pass_through_despite_name_collisions(spark):
    names = "row row_no page symbol edits roles place digest key_0 part numbered a.b".split()
    turns_df = make_turns_df(spark, [(1, 0, "user", "Hello.")]).withColumns(
        {name: F.lit(name) for name in [*names, "cost"]}
    )
    edits_df = plan_repairs(turns_df, EditCosts(insert=1))
    inserted_row = (1, 1, "assistant", "", *[None] * len(names))
    assert_rows_equal(
        apply_repairs(edits_df), [(1, 0, "user", "Hello.", *names), inserted_row]
    )
    assert_rows_equal(build_repair_report(edits_df), [(1, 0, 0, 0, 0, 0, 1, "KI")])


def test_extreme_turn_numbers_do_not_overflow(spark):
    rows = [
        (conv_id, turn, "user", "")
        for conv_id, low in enumerate([0, -(2**63)])
        for turn in (low, 2**63 - 1)
    ]
    report_df = build_repair_report(plan_repairs(make_turns_df(spark, rows)))
    assert_rows_equal(report_df.select("conv_id", "gaps"), [(0, 2**63 - 2), (1, None)])


def test_empty_input_produces_empty_output(spark):
    edits_df = plan_repairs(make_turns_df(spark, []))
    assert (
        edits_df.collect()
        == build_repair_report(edits_df).collect()
        == apply_repairs(edits_df).collect()
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
