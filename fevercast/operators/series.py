"""Window expressions for time series.

Inputs should have at most one row per series and date, so window partition size is bounded by the date range rather
than the number of raw readings. Window frames and lags are row-based: missing weeks are skipped, not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fevercast.runtime import get_parallelism


def repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series to parallelize expensive per-row work. Later windows by series need no further shuffle."""
    return df.repartition(get_parallelism(df.sparkSession), *keys) if keys else df


def series_window(
    keys: Sequence[str | Column], time_column: str = "week_start"
) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by time. With no keys, all rows form a single series."""
    return Window.partitionBy(*keys).orderBy(time_column)


def _trailing_window(order: WindowSpec, rows: int) -> WindowSpec:
    if rows < 1:
        raise ValueError(f"A window must span at least one row, not {rows}")
    return order.rowsBetween(1 - rows, Window.currentRow)


def mean_centre(value: str, keys: Sequence[str]) -> Column:
    """Subtract the unweighted series mean from ``value``."""
    return F.col(value) - F.avg(value).over(Window.partitionBy(*keys))


def rolling_mean(value: Column | str, order: WindowSpec, rows: int) -> Column:
    """Return the mean of the last ``rows`` rows, ignoring nulls. The first rows of a series use a partial window."""
    return F.avg(value).over(_trailing_window(order, rows))


def rolling_sum(value: Column | str, order: WindowSpec, rows: int) -> Column:
    """Return the sum of the last ``rows`` rows, ignoring nulls. The first rows of a series use a partial window."""
    return F.sum(value).over(_trailing_window(order, rows))


def lag_or_zero(value: Column, order: WindowSpec, rows: int) -> Column:
    """Lag ``value`` by ``rows`` rows, defaulting to 0 if there is no such row. Lagged nulls are preserved."""
    if rows < 0:
        raise ValueError(f"A lag cannot look ahead: {rows}")
    return F.lag(value, rows, 0).over(order) if rows else value


def has_changed(value: str, order: WindowSpec) -> Column:
    """Flag the first row of a series and every row whose value differs from the previous row's."""
    return (F.row_number().over(order) == 1) | ~F.col(value).eqNullSafe(
        F.lag(value).over(order)
    )


def with_run_age(df: DataFrame, value: str, order: WindowSpec) -> DataFrame:
    """Add ``run_age``, the number of rows since the value last changed (0 on the row where it changes)."""
    flagged = df.withColumns(
        {"_position": F.row_number().over(order), "_changed": has_changed(value, order)}
    )
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_start = F.max(F.when(F.col("_changed"), F.col("_position"))).over(
        running_window
    )
    return flagged.select(
        *df.columns, (F.col("_position") - run_start).alias("run_age")
    )
