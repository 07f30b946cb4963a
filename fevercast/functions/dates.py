"""Date ranges and calendar keys. Weeks are ISO weeks, so they run from Monday through Sunday."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). Either side may be unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start >= self.end:
            raise ValueError(
                f"A period must start before it ends: {self.start} to {self.end}"
            )

    def contains(self, column: str) -> Column:
        """Return a predicate for dates in the period that can be pushed down to the Parquet scan."""
        day = F.col(column)
        condition = day.isNotNull()
        if self.start:
            condition &= day >= self.start
        if self.end:
            condition &= day < self.end
        return condition

    def contains_week(self, year_week: Column) -> Column:
        """Check whether a ``yyyyww`` week is between the weeks of ``start`` (inclusive) and ``end`` (exclusive)."""
        condition = year_week.isNotNull()
        if self.start:
            condition &= year_week >= year_week_of(F.lit(self.start))
        if self.end:
            condition &= year_week < year_week_of(F.lit(self.end))
        return condition

    def first_and_last_week(self) -> tuple[Column, Column]:
        """Return the Mondays of the first and last weeks that overlap this period."""
        if not (self.start and self.end):
            raise ValueError("An open period has no first or no last week")
        return week_start(F.lit(self.start)), week_start(
            F.lit(self.end - timedelta(days=1))
        )


ALL_TIME = Period()


def in_any_week(column: str, week_starts: Collection[date]) -> Column:
    """Match dates in the weeks starting on the given Mondays, using ranges to allow Parquet predicate pushdown."""
    week, week_starts = timedelta(weeks=1), set(week_starts)
    starts = sorted(
        monday for monday in week_starts if monday - week not in week_starts
    )
    ends = sorted(
        monday + week for monday in week_starts if monday + week not in week_starts
    )
    predicates = [
        f"`{column}` >= DATE '{start}' AND `{column}` < DATE '{end}'"
        for start, end in zip(starts, ends)
    ]
    return F.expr(" OR ".join(predicates) or "false")


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year of a date, e.g. 2020 for 2019-12-30."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def iso_week_key(day: Column | str) -> tuple[Column, Column]:
    """Return the ``iso_year`` and ``eweek`` key columns for a date."""
    return iso_year(day).alias("iso_year"), F.weekofyear(day).alias("eweek")


def calendar_week_key(day: Column | str) -> tuple[Column, Column]:
    """Return the ``cal_year`` and ``eweek`` key columns. Near a year boundary, this key can be off by a year."""
    return F.year(day).alias("cal_year"), F.weekofyear(day).alias("eweek")


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return F.trunc(day, "week")


def iso_week_start(year: Column, week: Column) -> Column:
    """Return the Monday of an ISO year and week. Week 1 is the week containing 4 January."""
    return F.date_add(week_start(F.make_date(year, F.lit(1), F.lit(4))), (week - 1) * 7)


def year_week_code(year: Column, week: Column) -> Column:
    """Encode a year and week as a sortable ``yyyyww`` integer."""
    return year * 100 + week


def year_week_of(day: Column | str) -> Column:
    """Return the ``yyyyww`` code of a date's ISO week."""
    return year_week_code(iso_year(day), F.weekofyear(day))


def year_month_code(day: Column | str) -> Column:
    """Encode a date's year and month as a sortable ``yyyymm`` integer."""
    return F.year(day) * 100 + F.month(day)


def format_date(day: Column | str) -> Column:
    """Format a date as a ``YYYY-MM-DD`` string."""
    return F.date_format(day, "yyyy-MM-dd")


def truncate_to_grain(day: Column | str, grain: str) -> Column:
    """Truncate ``day`` to the start of its day, week, month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown time grain {grain!r}; use one of {GRAINS}")
    return F.to_date(day) if grain == "day" else F.trunc(day, grain)
