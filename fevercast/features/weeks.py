"""Assign rows to weeks by date. Weekly DataFrames are keyed by ``week_start``, the Monday of the week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fevercast.functions.dates import ALL_TIME, Period, iso_week_key, week_start

DISTRICT_KEYS = ("district_id",)


def assign_weeks_in_period(
    df: DataFrame, period: Period = ALL_TIME, date_column: str = "obs_date"
) -> DataFrame:
    """Filter rows to the period and add ``week_start``."""
    return df.filter(period.contains(date_column)).withColumn(
        "week_start", week_start(date_column)
    )


def assign_return_weeks_in_period(
    strain_weeks: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Apply :func:`assign_weeks_in_period` to weekly case returns, assuming one district if there is no such column."""
    if "district_id" not in strain_weeks.columns:
        strain_weeks = strain_weeks.withColumn("district_id", F.lit(0))
    return assign_weeks_in_period(strain_weeks, period, "week_date")


def with_week_key(weekly_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace the ``week_start`` key with ``iso_year`` and ``eweek``."""
    value_columns = [
        name for name in weekly_df.columns if name not in (*keys, "week_start")
    ]
    return weekly_df.select(*keys, *iso_week_key("week_start"), *value_columns)
