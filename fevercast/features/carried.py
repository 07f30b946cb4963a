"""Compute rolling features incrementally from saved state, without rereading the full history.

The windows need only a few historical rows per series, its **state**: heat and dry days for the most recent weeks, the
top strains of the last two serotyped weeks, and the age of the dominant strains. The state is a single DataFrame whose
``source`` column identifies the row type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fevercast.features.climate import (
    WINDOW_WEEKS,
    compute_rolling_dry_days,
    compute_rolling_heat,
    weekly_dry_days,
    compute_weekly_mean,
)
from fevercast.features.strains import compute_strain_runs, aggregate_weekly_returns
from fevercast.functions.dates import Period
from fevercast.operators.frames import union_by_name, union_with_label
from fevercast.operators.series import series_window
from fevercast.sources.stored import TableSource

HEAT, RAIN, STRAINS = "heat", "rain", "strains"


def _merge_strain_weeks(
    new_df: DataFrame, state_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Union new weeks with state rows and compute ``age``. A run that extends from the state continues its age."""
    runs_df = compute_strain_runs(union_by_name([new_df, *state_dfs]), keys)
    age = F.col("run_age")
    if state_dfs:
        cumulative_window = series_window([*keys, "is_typed"]).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_week_count = F.count_if(F.col("source").isNull()).over(cumulative_window)
        last_age = F.last("age", ignorenulls=True).over(cumulative_window)
        age = F.coalesce(
            F.when(age >= new_week_count, last_age + new_week_count), age
        ).cast("int")
    return runs_df.select(
        *keys,
        "week_start",
        "cases",
        "leaders",
        F.when(F.col("is_typed"), age).alias("age"),
    )


def _is_source(source: str) -> Column:
    return F.col("source") == source


def aggregate_weekly_values(
    tables: TableSource,
    period: Period,
    keys: Sequence[str],
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate a period's readings and strains by week and union them with ``state_df``, the state as of its start."""
    returns_df = aggregate_weekly_returns(tables.read("strain_weeks"), period, keys)
    state_dfs = [] if state_df is None else [state_df]
    weekly_by_source = {
        HEAT: compute_weekly_mean(tables.read("temperature"), "dbt_max", period, keys),
        RAIN: weekly_dry_days(tables.read("rainfall"), period, keys).drop("days"),
        STRAINS: _merge_strain_weeks(
            returns_df, [df.filter(_is_source(STRAINS)) for df in state_dfs], keys
        ),
    }
    return union_by_name(
        [
            union_with_label("source", weekly_by_source),
            *[df.filter(_is_source(HEAT) | _is_source(RAIN)) for df in state_dfs],
        ]
    )


def extract_state(weekly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of :func:`aggregate_weekly_values` needed to compute later weeks."""
    recency_window = Window.partitionBy(*keys, "source").orderBy(F.desc("week_start"))
    eligible_df = weekly_df.filter(~_is_source(STRAINS) | F.col("age").isNotNull())
    # Spark pushes a constant rank limit down before the shuffle.
    recent_df = eligible_df.withColumn(
        "recency", F.row_number().over(recency_window)
    ).filter(F.col("recency") < WINDOW_WEEKS)
    return recent_df.filter(~_is_source(STRAINS) | (F.col("recency") <= 2)).drop(
        "recency"
    )


def compute_rolling_features(
    weekly_df: DataFrame, keys: Sequence[str], centres: DataFrame
) -> tuple[DataFrame, ...]:
    """Return DataFrames of heat, strain age with cases, and dry days. Only valid for weeks after the state."""
    strains_df = weekly_df.filter(_is_source(STRAINS)).selectExpr(
        *keys, "week_start", "age * 7 AS days_since_switch", "cases"
    )
    heat_df = compute_rolling_heat(
        weekly_df.filter(_is_source(HEAT)), keys, centres=centres
    )
    return (
        heat_df,
        strains_df,
        compute_rolling_dry_days(weekly_df.filter(_is_source(RAIN)), keys),
    )
