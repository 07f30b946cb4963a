"""Case counts and population: the forecast's target and exposure."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fevercast.features.weeks import (
    assign_weeks_in_period,
    assign_return_weeks_in_period,
)
from fevercast.functions.codes import SEROTYPES, STRAIN_LABELS, contains_serotype
from fevercast.functions.dates import ALL_TIME, Period
from fevercast.operators.keys import last_per_key

REPORT_ORDER = ("received_at", "report_id")


def aggregate_weekly_cases(
    strain_weeks: DataFrame,
    period: Period = ALL_TIME,
    keys: Sequence[str] = (),
    collapse: bool = True,
) -> DataFrame:
    """Aggregate reported ``cases`` by week.

    A district repeats its total on each strain's row and appends corrections as new rows, so its count is the maximum
    total for the week. Multi-district series sum these counts. With ``collapse=False``, rows are not aggregated.
    """
    group_keys = dict.fromkeys([*keys, "district_id", "week_start"])
    returns_df = assign_return_weeks_in_period(strain_weeks, period)
    if not collapse:
        return returns_df.select(
            *keys, "week_start", F.col("cases_total").alias("cases")
        )
    district_cases_df = returns_df.groupBy(*group_keys).agg(
        F.max("cases_total").alias("cases")
    )
    if "district_id" in keys:
        return district_cases_df
    return district_cases_df.groupBy(*keys, "week_start").agg(
        F.sum("cases").alias("cases")
    )


def aggregate_yearly_population(
    population: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum population by series and calendar year, and count the ``districts`` with a non-null value."""
    return population.groupBy(*keys, "cal_year").agg(
        F.sum("population").alias("population"),
        F.count("population").alias("districts"),
    )


def filter_identified_reports(reports: DataFrame) -> DataFrame:
    """Keep reports whose ``case_id`` is neither null nor empty."""
    return reports.filter(F.col("case_id") != "")


def current_cases(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest report for each case."""
    projected_df = filter_identified_reports(reports).select(
        "case_id", *REPORT_ORDER, *columns
    )
    return last_per_key(projected_df, ["case_id"], REPORT_ORDER).select(*columns)


def strain_counts_by_week(reports: DataFrame) -> DataFrame:
    """Aggregate the line list to the schema of the weekly district returns: one row per strain, with weekly totals.

    A case with two strains counts towards both. A week with no serotyped cases gets one row with a null strain.
    """
    return count_strains(
        current_cases(reports, "district_id", "onset_date", "serotype")
    )


def count_strains(cases_df: DataFrame) -> DataFrame:
    """Compute :func:`strain_counts_by_week` from already deduplicated cases."""
    cases_df = assign_weeks_in_period(cases_df, date_column="onset_date")
    labels = [STRAIN_LABELS[serotype] for serotype in SEROTYPES]
    flagged_df = cases_df.withColumns(
        {
            STRAIN_LABELS[code]: contains_serotype(F.col("serotype"), code)
            for code in SEROTYPES
        }
    )
    weekly_df = flagged_df.groupBy(
        "district_id", F.col("week_start").alias("week_date")
    ).agg(
        F.count("*").alias("cases_total"),
        F.count_if(reduce(operator.or_, map(F.col, labels))).alias("cases_serotyped"),
        *[F.count_if(label).alias(label) for label in labels],
    )
    label_counts = [(F.lit(label), F.col(label)) for label in labels] + [
        (F.lit(None), F.lit(0))
    ]
    strain_structs = [
        F.struct(label.alias("serotype_strain"), count.alias("serotype_count"))
        for label, count in label_counts
    ]
    unpivoted_df = weekly_df.select(
        "district_id",
        "week_date",
        F.inline(F.array(*strain_structs)),
        "cases_total",
        "cases_serotyped",
    )
    return unpivoted_df.filter(
        "serotype_count > 0 OR (serotype_strain IS NULL AND cases_serotyped = 0)"
    )
