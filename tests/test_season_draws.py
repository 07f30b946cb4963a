"""Tests for the execution cost of sampling and summarizing seasons, using simulated series."""

from datetime import date

import pytest

from fevercast.model import draws
from fevercast.plans import outlooks
from tests.support import assert_rows_equal, finished_tasks, total
from tests.test_families import trained
from tests.test_model import EXPERIMENT, simulate_series
from tests.test_plan_shapes import get_physical_plan

DAYS = [date(1900, 1, 1), date(2023, 1, 2), date(2023, 1, 3), date(9999, 12, 27)]


def test_finds_earliest_peak_week_without_sorting_for_counts_of_any_size(spark):
    seasons = [
        ([3, 7, 7, 1], DAYS[1]),
        ([6, 0, None, 7], DAYS[3]),
        ([None, -2, -1, -(2**40)], DAYS[2]),
        ([2**30, 2**30 + 1, 2**30 + 1, 5], DAYS[1]),
        ([2**61, 9, 2**30, 2**61 + 1], DAYS[3]),
        ([-(2**40), None, -(2**40), -(2**41)], DAYS[0]),
    ]
    rows = [
        (season_id, *week)
        for season_id, (counts, _) in enumerate(seasons)
        for week in zip(DAYS, counts)
    ]
    weekly_df = spark.createDataFrame(
        [*rows, (-1, DAYS[0], None)][::-1], "season int, week_date date, cases bigint"
    )
    summary_df = weekly_df.groupBy("season").agg(*draws.total_and_peak("cases"))
    expected = [
        (season_id, sum(filter(None, counts)), peak)
        for season_id, (counts, peak) in enumerate(seasons)
    ]
    assert_rows_equal(summary_df, [*expected, (-1, None, None)])
    assert "Sort" not in get_physical_plan(summary_df)


def test_shuffle_size_does_not_grow_with_draw_block_count(spark, warehouse):
    def measure_shuffle(num_draws):
        with finished_tasks(spark) as tasks:
            outlooks.simulate_season(
                warehouse, EXPERIMENT, draws=num_draws
            ).write.format("noop").mode("append").save()
        return total(tasks, "shuffled")

    trained(warehouse, simulate_series("a"))
    assert measure_shuffle(4 * draws.DRAWS_PER_BLOCK) == measure_shuffle(
        draws.DRAWS_PER_BLOCK
    )


@pytest.mark.parametrize("blocks", [1, 2])
def test_draws_do_not_depend_on_blocks_per_task(warehouse, monkeypatch, blocks):
    trained(warehouse, simulate_series("a"))
    expected = (
        outlooks.simulate_season(warehouse, EXPERIMENT, draws=1001)
        .orderBy("draw", "week_date")
        .toArrow()
    )
    monkeypatch.setattr(draws, "DRAWS_PER_TASK", blocks * draws.DRAWS_PER_BLOCK)
    actual = (
        outlooks.simulate_season(warehouse, EXPERIMENT, draws=1001)
        .orderBy("draw", "week_date")
        .toArrow()
    )
    assert len(expected) == 1001 * 52 and actual.equals(expected)
