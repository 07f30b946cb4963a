"""Data quality checks to run on the stored tables before or after a load."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fevercast.functions import dates
from fevercast.functions.codes import is_strain_label
from fevercast.functions.values import is_measured, nan_to_null, zero_if_null
from fevercast.operators.frames import union_by_name, union_with_label
from fevercast.operators.series import series_window
from fevercast.runtime import get_parallelism
from fevercast.sources.stored import read_table

DATE_AND_MEASURE = {
    "rainfall": ("obs_date", "rainfall_amt_total"),
    "temperature": ("obs_date", "dbt_max"),
    "sea_surface": ("obs_date", "ssta"),
    "strain_weeks": ("week_date", "cases_total"),
    "site_release": ("release_date", "total_dwelling"),
    "case_reports": ("onset_date", "cluster_size"),
}
CATEGORY_COLUMNS = {
    "case_reports": ("serotype", "residential"),
    "site_release": ("premise_type",),
    "strain_weeks": ("serotype_strain",),
}
# Weekly surveillance returns compress to a few bytes per row, so size on disk is a poor estimate of memory usage.
RETURNS_PER_TASK = 500_000


def summarize_table(df: DataFrame, date_column: str, measure: str) -> DataFrame:
    """Return a one-row summary: row count, date range, and the missing count and maximum of ``measure``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
        F.count_if(nan_to_null(measure).isNull()).alias("missing_values"),
        F.max(nan_to_null(measure)).cast("double").alias("max_value"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each exact value, including null, in each of the given string columns in a single scan."""
    values = df.unpivot([], list(columns), "column_name", "value_text")
    return values.groupBy("column_name", "value_text").agg(F.count("*").alias("n_rows"))


def _count_duplicates_per_batch(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, adding a ``copies`` count. Duplicates may remain across batches.

    Spark's own partial aggregation would hold every distinct row of an input split, which can be tens of millions.
    """
    columns = df.columns
    schema = StructType([*df.schema, StructField("copies", LongType())])

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                schema.names
            ).to_batches()

    return df.mapInArrow(count_per_batch, schema)


def find_suspect_strain_weeks(strain_weeks: DataFrame) -> DataFrame:
    """Return district-weeks with duplicate rows, conflicting counts, malformed strain labels or a null date.

    Repartitions once by district-week, scaling the partition count with the row count. Distinct values are then counted
    by comparing adjacent rows in sort order.
    """
    week_key = ["district_id", "week_date"]
    strain = F.col("serotype_strain")
    total = F.col("cases_total")
    value_columns = [
        name
        for name in strain_weeks.columns
        if name not in (*week_key, "serotype_strain")
    ]
    strain_window = Window.partitionBy(*week_key, strain).orderBy(*value_columns)
    total_window = Window.partitionBy(*week_key).orderBy(total)
    full_strain_window = strain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_differ = F.min("serotype_count").over(full_strain_window) < F.max(
        "serotype_count"
    ).over(full_strain_window)
    position = F.row_number().over(strain_window)
    num_partitions = max(
        get_parallelism(strain_weeks.sparkSession),
        strain_weeks.count() // RETURNS_PER_TASK + 1,
    )
    partitioned = _count_duplicates_per_batch(strain_weeks).repartition(
        num_partitions, *week_key
    )
    flagged = partitioned.withColumns(
        {
            "new_row": position == F.rank().over(strain_window),
            "new_conflict": (position == 1) & strain.isNotNull() & counts_differ,
            "new_total": total.isNotNull()
            & ~total.eqNullSafe(F.lag(total).over(total_window)),
        }
    )
    weekly_stats = flagged.groupBy(*week_key).agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count_if("new_row")).alias("repeated_rows"),
        F.count_if("new_conflict").alias("conflicting_strains"),
        F.count_if("new_total").alias("distinct_totals"),
        zero_if_null(F.sum(F.when(~is_strain_label(strain), F.col("copies")))).alias(
            "bad_strain_rows"
        ),
    )
    issue_count = (
        F.col("repeated_rows") + F.col("conflicting_strains") + F.col("bad_strain_rows")
    )
    return weekly_stats.filter(
        (issue_count > 0)
        | (F.col("distinct_totals") != 1)
        | F.col("week_date").isNull()
    )


def audit_week_keys(df: DataFrame, date_column: str) -> DataFrame:
    """Return the week key of each distinct date. ``misfiled`` flags dates whose calendar and ISO years differ."""
    date_counts = (
        df.dropna(subset=date_column)
        .groupBy(date_column)
        .agg(F.count("*").alias("n_rows"))
    )
    keyed = date_counts.select(
        "*",
        dates.iso_year(date_column).alias("iso_year"),
        *dates.calendar_week_key(date_column),
    )
    year, week = F.col("iso_year"), F.col("eweek")
    return keyed.select(
        date_column,
        year,
        week,
        "cal_year",
        dates.year_week_code(year, week).alias("year_week"),
        dates.format_date(dates.iso_week_start(year, week)).alias("monday_text"),
        (F.col("cal_year") != year).alias("misfiled"),
        "n_rows",
    )


def find_outages(readings: DataFrame, measure: str, min_days: int) -> DataFrame:
    """Return gaps of at least ``min_days`` days between a station's consecutive measurements.

    Each station has one row per day, so window partition size is bounded by the date range.
    """
    previous_date = F.lag("obs_date").over(series_window(["station_id"], "obs_date"))
    gaps = readings.filter(is_measured(measure)).select(
        "station_id",
        F.date_add(previous_date, 1).alias("first_day"),
        F.date_sub("obs_date", 1).alias("last_day"),
        (F.datediff("obs_date", previous_date) - 1).alias("days"),
    )
    return gaps.filter(F.col("days") >= min_days)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range, missing value count and maximum value of each stored table."""
    summaries = {
        name: summarize_table(read_table(spark, data_dir, name), *columns)
        for name, columns in DATE_AND_MEASURE.items()
    }
    return union_with_label("table_name", summaries)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical columns, to help detect new or misspelled codes."""
    return union_by_name(
        value_counts(read_table(spark, data_dir, name), columns)
        for name, columns in CATEGORY_COLUMNS.items()
    )


def strain_weeks_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district-weeks that would fan out or distort a naively joined training table."""
    return find_suspect_strain_weeks(read_table(spark, data_dir, "strain_weeks"))


def week_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the week keys of the dates in ``strain_weeks``."""
    return audit_week_keys(read_table(spark, data_dir, "strain_weeks"), "week_date")


def station_outages(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Return rainfall and temperature station outages of at least ``min_days`` days, which bias the weekly features."""
    measures = {name: DATE_AND_MEASURE[name][1] for name in ("rainfall", "temperature")}
    outages = {
        name: find_outages(read_table(spark, data_dir, name), measure, min_days)
        for name, measure in measures.items()
    }
    return union_with_label("table_name", outages)
