"""Incremental loads of the district training table, reusing the temperature centring that its models were fitted with.

The companion table ``<dataset>_state`` checkpoints the rolling window state of the closed weeks. An incremental run
reads that state plus the readings and strain reports of the open weeks, so its cost doesn't grow with the history.
Bulletins arrive late and revise earlier weeks, so for sea surface data the state stores only the lookback start date.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.features import carried
from fevercast.features.climate import (
    SEA_LAG_WEEKS,
    WINDOW_WEEKS,
    compute_heat_centres,
    compute_weekly_mean,
)
from fevercast.features.strains import compute_strain_runs, aggregate_weekly_returns
from fevercast.features.training import match_weeks, build_training_table
from fevercast.features.weeks import DISTRICT_KEYS
from fevercast.functions.dates import Period
from fevercast.operators.frames import create_local_df, union_by_name
from fevercast.plans.training import HISTORY_PERIOD
from fevercast.runtime import cached, staged
from fevercast.schemas import TableSpec
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import FilteredTableSource, ParquetFolder, TableSource

# The ``source`` value of the watermark row that holds the Monday of the first open week.
_OPEN = "open"
# The ``source`` value of the watermark row that holds the lookback start for that week's rolling, lagged sea anomaly.
_SEA = "sea"
_SEA_ROWS = WINDOW_WEEKS + SEA_LAG_WEEKS - 1


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def _sea_lookback_period(tables: TableSource, closed_period: Period) -> Period:
    """Return the trailing part of a period whose sea surface rows are still needed for later weeks."""
    dates = (
        tables.read("sea_surface")
        .filter(closed_period.contains("obs_date"))
        .select("obs_date")
    )
    latest_rows = dates.orderBy(F.desc("obs_date")).take(_SEA_ROWS)
    return (
        Period(latest_rows[-1].obs_date, closed_period.end)
        if len(latest_rows) == _SEA_ROWS
        else closed_period
    )


def _checkpoint_weeks(
    warehouse: Warehouse, dataset: str, values: DataFrame, open_from: date, sea: Period
) -> None:
    """Checkpoint the weeks before the Monday ``open_from``. State and watermarks share a table to stay in sync."""
    state = carried.extract_state(
        values.filter(F.col("week_start") < open_from), DISTRICT_KEYS
    )
    watermarks = create_local_df(
        warehouse.spark,
        [(_OPEN, open_from), (_SEA, sea.start)],
        "source string, week_start date",
    )
    warehouse.publish(
        union_by_name([state, watermarks]),
        f"{dataset}_state",
        "What the windows carry over from the closed weeks",
    )


def _checkpoint_history(
    warehouse: Warehouse, dataset: str, tables: TableSource, period: Period
) -> None:
    # Dry-day counts reset each ISO year, so skip older rainfall, which makes up most of the data.
    last_year = Period(start=date.fromisocalendar(period.end.isocalendar().year, 1, 1))
    sources = FilteredTableSource(tables, {"rainfall": last_year.contains("obs_date")})
    values = carried.aggregate_weekly_values(sources, period, DISTRICT_KEYS)
    open_from = _week_start(period.end)
    _checkpoint_weeks(
        warehouse,
        dataset,
        values,
        open_from,
        _sea_lookback_period(tables, Period(period.start, open_from)),
    )


def _append_weeks(warehouse: Warehouse, dataset: str, weeks: DataFrame) -> DataFrame:
    spec = TableSpec.of(
        weeks, "Weekly climate and strain features, cases and population"
    )
    table = KeyedTable(
        warehouse,
        dataset,
        replace(spec, key=(*DISTRICT_KEYS, "week_date"), date_column="week_date"),
    )
    return table.read(table.insert_checked(weeks).parts)


def start_dataset(
    warehouse: Warehouse,
    dataset: str,
    tables: TableSource | None = None,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Write the district training table for a period, and its temperature centring means to ``<dataset>_centres``.

    Existing centres and weeks are left unchanged. Returns the inserted rows.
    """
    tables = tables or warehouse
    heat = compute_weekly_mean(
        tables.read("temperature"), "dbt_max", period, DISTRICT_KEYS
    )
    strains = compute_strain_runs(
        aggregate_weekly_returns(tables.read("strain_weeks"), period, DISTRICT_KEYS),
        DISTRICT_KEYS,
    )
    # The centres, state and training table all derive from these weekly rows, so Spark reuses the cache in their plans.
    with cached(heat), cached(strains):
        means = compute_heat_centres(tables.read("temperature"), period, DISTRICT_KEYS)
        centres = KeyedTable(
            warehouse,
            f"{dataset}_centres",
            replace(TableSpec.of(means, "Mean heat"), key=DISTRICT_KEYS),
        )
        centres.insert_new(means)
        _checkpoint_history(warehouse, dataset, tables, period)
        return _append_weeks(
            warehouse,
            dataset,
            build_training_table(
                tables, period, DISTRICT_KEYS, heat_centres=centres.read()
            ),
        )


def extend_dataset(
    warehouse: Warehouse,
    dataset: str,
    tables: TableSource | None = None,
    period: Period = HISTORY_PERIOD,
    until: date | None = None,
    reopen: bool = False,
) -> DataFrame:
    """Append the missing weeks after a dataset's initial ``period`` and return the inserted rows.

    Windows, lags and strain age continue from earlier weeks. Stored weeks are immutable, so set ``until`` to the Monday
    of the first week that is still being reported. This closes the preceding weeks, and later runs don't reread their
    rows. If late data arrives for closed weeks, set ``reopen`` to rebuild the state from the history.
    """
    tables = tables or warehouse
    state_table = f"{dataset}_state"
    if reopen or not warehouse.exists(state_table):
        _checkpoint_history(warehouse, dataset, tables, period)
    state = warehouse.read(state_table)
    watermarks = dict(
        state.filter(F.col("source").isin(_OPEN, _SEA))
        .select("source", "week_start")
        .collect()
    )
    open_from = watermarks[_OPEN]
    sea_lookback_start = watermarks.get(_SEA, period.start)
    if until and until <= open_from:
        return warehouse.read(dataset).limit(0)

    values = staged(
        carried.aggregate_weekly_values(
            tables, Period(open_from, until), DISTRICT_KEYS, state
        )
    )
    features = carried.compute_rolling_features(
        values, DISTRICT_KEYS, warehouse.read(f"{dataset}_centres")
    )
    population = tables.read("district_population").filter(
        F.col("cal_year") >= open_from.year
    )
    weeks = match_weeks(
        *features,
        tables.read("sea_surface"),
        population,
        Period(sea_lookback_start, until),
        DISTRICT_KEYS,
    )
    inserted = _append_weeks(
        warehouse,
        dataset,
        weeks.filter(F.col("week_date") >= max(open_from, period.end)),
    )
    # Append before checkpointing: if the run fails in between, a rerun computes the same weeks and skips them.
    if until:
        _checkpoint_weeks(
            warehouse,
            dataset,
            values,
            _week_start(until),
            _sea_lookback_period(
                tables, Period(sea_lookback_start, _week_start(until))
            ),
        )
    return inserted


def training_table_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district training table for 2010 to 2023, then append and return the weeks from 2024 onwards."""
    warehouse = Warehouse.scratch(spark)
    tables = ParquetFolder(spark, data_dir)
    start_dataset(warehouse, "district_training", tables)
    return extend_dataset(warehouse, "district_training", tables)
