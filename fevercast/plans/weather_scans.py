"""Per-era scans and data quality audits of the weather source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.functions.values import first_matching_label
from fevercast.operators.frames import (
    union_by_name,
    union_with_label,
    with_columns_computed_once,
)
from fevercast.operators.keys import first_per_key, find_duplicate_rows
from fevercast.operators.lines import summarize_files, without_second_header
from fevercast.runtime import staged
from fevercast.sinks.quarantine import filter_accepted, quarantine
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources import weather
from fevercast.sources.files import LINE_ID, Delivery
from fevercast.sources.stored import read_table
from fevercast.sources.weather import (
    ARCHIVE,
    PRECEDENCE,
    RAIN,
    SPLIT_DATE,
    STATION_DAY,
    TEMPERATURE,
    WEEKLY,
    Feed,
)

_TEMPERATURE_LINE_COLUMNS = (*LINE_ID, *STATION_DAY, *TEMPERATURE.measures)


def _quarantine_and_filter(
    parsed_df: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Stage the parsed lines, quarantine rejected ones in ``<name>_rejected`` and return the accepted ones."""
    parsed_df = staged(parsed_df)
    quarantine(parsed_df, warehouse, name)
    return filter_accepted(parsed_df)


def scan_archives(warehouse: Warehouse, delivery: Delivery, feed: Feed) -> DataFrame:
    """Read the historical archives, quarantining lines without a valid date in ``<feed>_archive_rejected``."""
    lines = weather.read_weather_lines(warehouse.spark, delivery, feed, [ARCHIVE])
    readings = weather.parse_weather_readings(lines, feed, [ARCHIVE])
    return _quarantine_and_filter(
        weather.with_rejection_reason(readings, need_station=False),
        warehouse,
        f"{feed.name}_archive",
    )


def scan_2022(
    warehouse: Warehouse, delivery: Delivery, feed: Feed, need_station: bool = False
) -> DataFrame:
    """Return readings with a valid date from the 2022 split-date files and that year's subsequent weekly files.

    Invalid lines are quarantined in ``<feed>_2022_rejected``.
    """
    path, (folder,) = F.col("file_path"), weather.FOLDERS[SPLIT_DATE]
    is_2022_file = path.contains(folder) & path.rlike(
        rf"/(?:{folder}|{weather.WEEKLY_FOLDER_2022})/[^/]*\z"
    )
    lines = weather.read_weather_lines(
        warehouse.spark, delivery, feed, [SPLIT_DATE, WEEKLY]
    ).filter(is_2022_file)
    readings = weather.parse_weather_readings(lines, feed, [SPLIT_DATE, WEEKLY])
    return _quarantine_and_filter(
        weather.with_rejection_reason(readings, need_station),
        warehouse,
        f"{feed.name}_2022",
    )


def scan_weekly_files(spark: SparkSession, delivery: Delivery, feed: Feed) -> DataFrame:
    """Parse every data line in the weekly files, using each file's own header and date range."""
    return weather.parse_weather_readings(
        weather.read_weather_lines(spark, delivery, feed, [WEEKLY]), feed, [WEEKLY]
    )


def count_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count data lines by feed, layout and validation outcome (accepted, or the rejection reason)."""

    def count_feed_outcomes(feed: Feed) -> DataFrame:
        outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
        return (
            weather.parse_and_validate_readings(lines, feed)
            .groupBy("layout", outcome)
            .agg(F.count("*").alias("data_lines"))
        )

    return union_with_label(
        "kind", {feed.name: count_feed_outcomes(feed) for feed in weather.FEEDS}
    )


def find_duplicate_rain_lines(lines: DataFrame) -> DataFrame:
    """Return valid rain lines with a duplicate station-day key, flagging the ones that deduplication keeps."""
    valid_df = filter_accepted(weather.parse_and_validate_readings(lines, RAIN))
    readings = staged(valid_df.select(*PRECEDENCE, *STATION_DAY, "rainfall_amt_total"))
    precedence = F.struct(*PRECEDENCE)
    amount = F.struct("rainfall_amt_total")
    duplicates = find_duplicate_rows(
        readings,
        STATION_DAY,
        LINE_ID,
        best=(F.min, precedence),
        lowest=(F.min, amount),
        highest=(F.max, amount),
    )
    return duplicates.select(
        *LINE_ID,
        *STATION_DAY,
        "rainfall_amt_total",
        "copies",
        (precedence == F.col("best")).alias("kept"),
        (F.col("lowest") != F.col("highest")).alias("conflicting"),
    )


def find_header_variants(lines: DataFrame) -> DataFrame:
    """Return the distinct normalised headers of the weekly files, listing column names that match no known alias."""
    kind = first_matching_label(
        {feed.name: feed.layout([WEEKLY]).isNotNull() for feed in weather.FEEDS}
    )
    candidates = summarize_files(lines.filter(weather.ANY_WEEKLY.may_own([WEEKLY])))
    files = with_columns_computed_once(
        candidates, kind=kind, names=weather.parse_header_names(F.col("header_text"))
    ).dropna(subset="kind")
    variants = files.groupBy("kind", F.array_join("names", ",").alias("header")).agg(
        F.count("*").alias("files"),
        F.sum("data_lines").alias("data_lines"),
        F.min("names").alias("names"),
    )
    fields = F.transform("names", lambda name: weather.resolve_header_field(name))
    return variants.withColumns(
        {
            "unknown_names": F.filter(
                "names", lambda name: weather.resolve_header_field(name).isNull()
            ),
            "has_key": F.size(F.array_intersect(fields, F.lit(["station_id", "date"])))
            == 2,
        }
    ).drop("names")


def summarize_date_resolution(lines: DataFrame) -> DataFrame:
    """Count the day-first, month-first, unresolved and ambiguous dates in each weekly file."""
    dates = weather.parse_weather_readings(lines, weather.ANY_WEEKLY, [WEEKLY]).select(
        *LINE_ID, "day_first", "month_first"
    )
    files = with_columns_computed_once(
        lines.select("file_path").distinct(), layout=weather.ANY_WEEKLY.layout([WEEKLY])
    ).dropna()
    day_first = F.col("day_first")
    month_first = F.col("month_first")
    return (
        union_by_name([dates, files])
        .groupBy("file_path")
        .agg(
            F.count("line_no").alias("data_lines"),
            F.count(day_first).alias("day_first"),
            F.count_if(day_first.isNull() & month_first.isNotNull()).alias(
                "month_first"
            ),
            (F.count("line_no") - F.count(F.coalesce(day_first, month_first))).alias(
                "no_date"
            ),
            F.count_if(day_first != month_first).alias("ambiguous"),
        )
    )


def _read_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines")


def rainfall_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical rain archives as typed rows, with exact duplicates removed."""
    readings = scan_archives(
        Warehouse.scratch(spark), _read_lines_table(spark, data_dir), RAIN
    )
    return readings.select(*STATION_DAY, *RAIN.measures).distinct()


def rainfall_split_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the 2022 rain readings by station-day; monthly files take precedence over weekly files."""
    readings = scan_2022(
        Warehouse.scratch(spark),
        _read_lines_table(spark, data_dir),
        RAIN,
        need_station=True,
    )
    columns = [*STATION_DAY, *RAIN.measures, "layout"]
    return first_per_key(
        readings.select(*columns, *PRECEDENCE), STATION_DAY, PRECEDENCE
    ).select(*columns)


def rainfall_weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings from the weekly rain files by station-day, keeping each row's source file path."""
    readings = scan_weekly_files(spark, _read_lines_table(spark, data_dir), RAIN)
    return first_per_key(
        readings.select(*STATION_DAY, *RAIN.measures, *LINE_ID), STATION_DAY, LINE_ID
    ).drop("line_no")


def temperature_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature archive lines that have a valid date, including all humidity columns."""
    return scan_archives(
        Warehouse.scratch(spark), _read_lines_table(spark, data_dir), TEMPERATURE
    ).select(*_TEMPERATURE_LINE_COLUMNS)


def temperature_split_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2022 temperature lines that have a valid date, without deduplicating overlapping files."""
    return scan_2022(
        Warehouse.scratch(spark), _read_lines_table(spark, data_dir), TEMPERATURE
    ).select(*_TEMPERATURE_LINE_COLUMNS)


def temperature_weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line in the weekly temperature files."""
    return scan_weekly_files(
        spark, _read_lines_table(spark, data_dir), TEMPERATURE
    ).select(*_TEMPERATURE_LINE_COLUMNS)


def weather_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both weather loads, counting the accepted lines and the rejected lines per reason."""
    return count_line_outcomes(_read_lines_table(spark, data_dir))


def rainfall_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rain lines that share a station-day key, and which one the load keeps."""
    return find_duplicate_rain_lines(_read_lines_table(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header variants found in the weekly files."""
    return find_header_variants(_read_lines_table(spark, data_dir))


def weekly_file_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how ambiguous dates were resolved in each weekly file."""
    return summarize_date_resolution(_read_lines_table(spark, data_dir))


def drop_repeated_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered data lines of each CSV file, dropping the first if it is a second header."""
    csv_lines = _read_lines_table(spark, data_dir).filter(
        F.col("file_path").endswith(".csv")
    )
    return without_second_header(csv_lines).select(*LINE_ID, "row_no", "line_text")
