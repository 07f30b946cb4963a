"""Weekly dominant virus strains and the duration of their dominance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fevercast.features.weeks import assign_return_weeks_in_period
from fevercast.functions.codes import STRAIN_LABELS, is_strain_label, strain_code
from fevercast.functions.dates import ALL_TIME, Period, iso_year
from fevercast.functions.values import matching_numbers
from fevercast.operators.series import series_window, with_run_age

# A strain reported with a null count ranks above all strains with non-null counts.
NULL_COUNT_SENTINEL = 2**63 - 1
YEAR_COLUMNS = {"iso": "iso_year", "calendar": "cal_year"}


def aggregate_weekly_returns(
    strain_weeks: DataFrame, period: Period, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`find_weekly_top_strains`, but keep weeks without a valid strain label, with a null ``first_date``."""
    label = F.col("serotype_strain")
    count = F.col("serotype_count").cast("bigint")
    is_single_district = "district_id" in keys
    count_columns = {code: f"count_{code}" for code in STRAIN_LABELS}
    returns_df = assign_return_weeks_in_period(strain_weeks, period).withColumns(
        {
            "code": F.when(is_strain_label(label), strain_code(label)),
            "ranked": (
                F.coalesce(count, F.lit(NULL_COUNT_SENTINEL))
                if is_single_district
                else count
            ),
        }
    )
    weekly_df = returns_df.groupBy(
        *dict.fromkeys([*keys, "district_id", "week_start"])
    ).agg(
        F.max("cases_total").alias("cases"),
        F.expr("min(week_date) FILTER (WHERE code IS NOT NULL) AS first_date"),
        F.expr("bit_or(shiftleft(1, code)) AS reported"),
        *[
            F.expr(f"max(ranked) FILTER (WHERE code = {code}) AS {name}")
            for code, name in count_columns.items()
        ],
    )
    if not is_single_district:
        strain_aggs = [
            F.expr(
                f"CASE getbit(bit_or(reported), {code}) WHEN 1 THEN nvl(sum({name}), {NULL_COUNT_SENTINEL}) END AS {name}"
            )
            for code, name in count_columns.items()
        ]
        week_aggs = [
            F.sum("cases").alias("cases"),
            F.min("first_date").alias("first_date"),
        ]
        weekly_df = weekly_df.groupBy(*keys, "week_start").agg(*week_aggs, *strain_aggs)
    top_strains = matching_numbers(
        {code: F.expr(f"{name} = top_count") for code, name in count_columns.items()}
    )
    top_count_df = weekly_df.withColumn(
        "top_count", F.greatest(*count_columns.values())
    )
    return top_count_df.select(
        *keys,
        "week_start",
        "top_count",
        top_strains.alias("leaders"),
        "first_date",
        "cases",
    )


def find_weekly_top_strains(
    strain_weeks: DataFrame, period: Period = ALL_TIME, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each week's highest count as ``top_count`` and the matching strain codes, ascending, as ``leaders``.

    Rows with a malformed strain label are ignored. In a multi-district series, a strain's count is the sum of its
    per-district maximums, so duplicates and corrections are not double-counted.
    """
    valid_df = strain_weeks.filter(
        is_strain_label(F.col("serotype_strain"))
    ).withColumn("cases_total", F.lit(0))
    return aggregate_weekly_returns(valid_df, period, keys).drop("first_date", "cases")


def find_dominant_strains(
    top_strains_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each week's dominant ``strains`` and ``run_age``, the number of preceding weeks in the same run.

    The top strains are dominant, except that a tie goes to the previous week's sole top strain if it is among them. The
    tie-break uses the previous top strains, not the previous dominant set, so a two-week tie does count as a switch.
    """
    current = F.col("leaders")
    previous = F.col("previous")
    previous_stays_dominant = (F.size(previous) == 1) & F.arrays_overlap(
        current, previous
    )
    lagged_df = top_strains_df.withColumn(
        "previous", F.lag(current).over(series_window(keys))
    )
    resolved_df = lagged_df.withColumn(
        "strains", F.when(previous_stays_dominant, previous).otherwise(current)
    )
    return with_run_age(
        resolved_df.drop("top_count", "leaders", "previous"),
        "strains",
        series_window(keys),
    )


def compute_strain_runs(returns_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_typed`` and ``run_age`` to :func:`aggregate_weekly_returns` rows, partitioning runs by ``is_typed``."""
    flagged_df = returns_df.withColumns(
        {"is_typed": F.size("leaders") > 0, "own_leaders": F.col("leaders")}
    )
    return (
        find_dominant_strains(flagged_df, [*keys, "is_typed"])
        .drop("strains")
        .withColumnRenamed("own_leaders", "leaders")
    )


def compute_strain_age_and_cases(
    strain_weeks: DataFrame, period: Period, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``days_since_switch``, ``cases`` and the strains' ``first_date`` per reported week in a single scan.

    A week without a valid strain label has only ``cases`` populated, and neither extends nor breaks a run.
    """
    runs_df = compute_strain_runs(
        aggregate_weekly_returns(strain_weeks, period, keys), keys
    )
    age_days = F.when(F.col("is_typed"), F.col("run_age") * 7).alias(
        "days_since_switch"
    )
    return runs_df.select(*keys, "week_start", "first_date", age_days, "cases")


def days_since_switch(
    strain_weeks: DataFrame, period: Period, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute days since the dominant strains changed: 0 in the week of the change, plus 7 per later reported week."""
    dominant_df = find_dominant_strains(
        find_weekly_top_strains(strain_weeks, period, keys), keys
    )
    return dominant_df.select(
        *keys, "week_start", (F.col("run_age") * 7).alias("days_since_switch")
    )


def _year_columns_by_mode() -> dict[str, Column]:
    return {"iso": iso_year("first_date"), "calendar": F.year("first_date")}


def compute_strain_ages_by_week_key(
    strain_weeks: DataFrame,
    period: Period,
    keys: Sequence[str] = (),
    year_mode: str = "iso",
) -> DataFrame:
    """Return :func:`days_since_switch` keyed by ``eweek`` and ``iso_year`` (``cal_year`` if ``year_mode="calendar"``).

    Legacy tables pair the ISO week with the calendar year of its first date. At year boundaries that key is off by one
    year, so it may be duplicated or missing.
    """
    if year_mode not in YEAR_COLUMNS:
        raise ValueError(
            f"The year mode is one of {list(YEAR_COLUMNS)}, not {year_mode!r}"
        )
    weekly_df = compute_strain_age_and_cases(strain_weeks, period, keys).dropna(
        subset="first_date"
    )
    year = _year_columns_by_mode()[year_mode].alias(YEAR_COLUMNS[year_mode])
    return weekly_df.select(
        *keys, year, F.weekofyear("first_date").alias("eweek"), "days_since_switch"
    )


def find_week_key_mismatches(
    strain_weeks: DataFrame, period: Period, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the keys where the year modes of :func:`compute_strain_ages_by_week_key` differ, with their values."""
    weekly_df = compute_strain_age_and_cases(strain_weeks, period, keys).dropna(
        subset="first_date"
    )
    year_by_mode = _year_columns_by_mode()
    key_year = F.col("key_year")
    age_days = F.col("days_since_switch")
    keyed_df = weekly_df.withColumn(
        "key_year", F.explode(F.array_distinct(F.array(*year_by_mode.values())))
    )
    calendar_ages = F.sort_array(
        F.collect_list(
            F.when(
                key_year == year_by_mode["calendar"], F.struct("first_date", age_days)
            )
        )
    )
    comparison_df = keyed_df.groupBy(
        *keys, key_year, F.weekofyear("first_date").alias("eweek")
    ).agg(
        F.max(F.when(key_year == year_by_mode["iso"], age_days)).alias("iso_days"),
        calendar_ages["days_since_switch"].alias("calendar_days"),
    )
    return comparison_df.filter(F.col("calendar_days") != F.array("iso_days"))


def compute_dominance_periods(
    top_strains_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per maximal run of reported weeks with the same dominant strains, plus the prior run's strains."""
    cumulative_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs_df = find_dominant_strains(top_strains_df, keys).withColumns(
        {
            "first_week": F.max(
                F.when(F.col("run_age") == 0, F.col("week_start"))
            ).over(cumulative_window),
            "ends_spell": F.lead("run_age", 1, 0).over(series_window(keys)) == 0,
        }
    )
    return runs_df.filter("ends_spell").select(
        *keys,
        "first_week",
        F.col("week_start").alias("last_week"),
        (F.col("run_age") + 1).cast("bigint").alias("n_weeks"),
        "strains",
        F.lag("strains").over(series_window(keys)).alias("previous_strains"),
    )
