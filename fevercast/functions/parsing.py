"""Parse strings into typed values. Malformed input returns null, whether or not ANSI mode is enabled."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fevercast.functions.values import sentinel_to_null

MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Repeated groups use possessive quantifiers to avoid a regex stack overflow on long lines.
_CELL_AFTER_COMMA_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'
_NUMBER_LIST_PATTERN = r" *+(?:\d{1,9} *+(?:, *+\d{1,9} *+)*+)?"
_VALUE_AND_ANOMALY_PATTERN = r"^(\d+\.\d) *([+-]?\d+\.\d)\z"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"^(?:{pattern})\z")


def file_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return sentinel_to_null(F.trim(text), "")


def split_cells(line: Column) -> Column:
    """Split a CSV line into raw cells on commas outside double quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def cell_value(cell: Column) -> Column:
    """Remove double quotes and surrounding spaces from a raw cell, returning null if the result is empty."""
    return trim_to_null(F.replace(cell, F.lit('"')))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this avoids loading the Unicode case tables in each JVM."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalized_name(name: Column) -> Column:
    """Lowercase a header name and remove byte-order marks, spaces, double quotes and surrounding whitespace."""
    cleaned = F.regexp_replace(F.translate(name, '\ufeff "', ""), r"(?U)^\s+|\s+\z", "")
    return F.when(
        name.rlike(r"[\p{IsUppercase}\p{IsTitlecase}&&[^A-Z]]"), F.lower(cleaned)
    ).otherwise(ascii_lower(cleaned))


def parse_measure(text: Column) -> Column:
    """Parse a plain decimal as a double. Values such as ``NA``, ``NaN`` and ``Trace`` return null."""
    return F.when(is_full_match(text, r"[+-]?\d+(?:\.\d+)?"), text.try_cast("double"))


def parse_digits(text: Column) -> Column:
    """Parse a string of digits as a bigint, ignoring surrounding spaces."""
    return F.when(is_full_match(text, r" *\d+ *"), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse an optionally signed integer, allowing a zero fractional part as in ``12.00``."""
    return F.regexp_extract(text, r"^([+-]?\d+)(?:\.0*)?\z", 1).try_cast("int")


def is_number_list(text: Column) -> Column:
    """Check whether a string is null, blank, or a comma-separated list of numbers with one to nine digits."""
    return text.isNull() | is_full_match(text, _NUMBER_LIST_PATTERN)


def parse_number_list(text: Column) -> Column:
    """Parse ``"1, 3"`` as ``[1, 3]``. Null or blank input returns an empty array; malformed input returns null."""
    without_spaces = F.replace(F.coalesce(text, F.lit("")), F.lit(" "))
    empty = F.array().cast("array<int>")
    return F.when(without_spaces == "", empty).when(
        is_number_list(text), F.split(without_spaces, ",").try_cast("array<int>")
    )


def split_value_anomaly(text: Column) -> tuple[Column, Column]:
    """Parse a string such as ``27.4-0.6`` or ``28.2 1.1`` into a value and an anomaly."""
    value, anomaly = (
        F.regexp_extract(text, _VALUE_AND_ANOMALY_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return value, anomaly


def parse_iso_date(text: Column) -> Column:
    """Parse a year-month-day date with a four-digit year."""
    return F.when(
        is_full_match(text, r"(?!0000)\d{4}-\d\d?-\d\d?"), text.try_cast("date")
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from numeric or string parts, returning null if the date is invalid."""
    return parse_iso_date(F.concat_ws("-", year, month, day))


def parse_slashed_date(text: Column, day_first: bool = True) -> Column:
    """Parse a day/month/year date, or month/day/year if ``day_first`` is false."""
    first = F.substring_index(text, "/", 1)
    second = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    day, month = (first, second) if day_first else (second, first)
    iso_text = F.concat_ws("-", F.substring_index(text, "/", -1), month, day)
    return F.when(
        is_full_match(text, r"\d\d?/\d\d?/(?!0000)\d{4}"), iso_text.try_cast("date")
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a ``YYYYMMDD`` date."""
    return F.when(
        F.length(text) == 8,
        date_from_parts(text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)),
    )


def parse_named_month_date(text: Column) -> Column:
    """Parse a date such as ``06JAN1982``, ignoring case."""
    month = F.find_in_set(ascii_lower(text.substr(3, 3)), F.lit(MONTH_NAMES))
    return F.when(
        is_full_match(text, r"\d\d[A-Za-z]{3}\d{4}"),
        date_from_parts(text.substr(6, 4), month, text.substr(1, 2)),
    )


def extract_date_range(name: Column) -> tuple[Column, Column]:
    """Extract the start and end dates from the first ``YYYYMMDD-YYYYMMDD`` in a file name."""
    start, end = (
        parse_compact_date(F.regexp_extract(name, r"(\d{8})-(\d{8})", group))
        for group in (1, 2)
    )
    return start, end


def date_in_range_or_null(day: Column, start: Column, end: Column) -> Column:
    """Return ``day`` if it is between ``start`` and ``end`` inclusive, otherwise null."""
    return F.when(day.between(start, end), day)


def resolve_ambiguous_date(
    day_first: Column, month_first: Column, start: Column, end: Column
) -> Column:
    """Return the interpretation of a date that falls within the known range, preferring day-first if both do."""
    return F.coalesce(
        date_in_range_or_null(day_first, start, end),
        date_in_range_or_null(month_first, start, end),
    )
