"""Read rain and temperature CSV deliveries, handling schema drift across years.

Layouts are defined as configuration. Each file's header is resolved to cell positions once, and a single query plan
then parses every file using its own positions, regardless of the number of header variants.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast.functions import parsing
from fevercast.functions.values import first_matching_label
from fevercast.operators.frames import with_columns_computed_once
from fevercast.operators.lines import (
    get_block_headers,
    data_lines,
    assemble_multiline_records,
)
from fevercast.runtime import staged
from fevercast.sources.files import LINE_ID, Delivery, read_lines

# All normalised header aliases for each field. The "sttaioncode" typo comes from the source files.
HEADER_ALIASES = {
    "station_id": ("id_station", "stationcode", "sttaioncode", "station"),
    "date": (
        "date",
        "dateasia/singapore(+0730)",
        "dateasia/singapore(+0800)",
        "datesingapore(+0800)",
        "date.singapore...0800.",
    ),
    "rainfall_amt_total": (
        "totalrain",
        "totalrainfall(mm)",
        "dailyrainamount(mm)",
        "rainamount(mm)",
        "dailyrainamount",
        "rainamount",
    ),
    "rainfall_duration_min": (
        "totalduration",
        "dailyduration(minutes)",
        "dailyduration(minute)",
    ),
    "dbt_max": ("maxdbt",),
    "dbt_min": ("mindbt",),
    "dbt_mean": ("meandbt",),
    "rh_max": ("maxrh",),
    "rh_min": ("minrh",),
    "rh_mean": ("meanrh",),
}
DATE_PARTS = ("year", "month", "day")

RAIN_MEASURES = ("rainfall_amt_total", "rainfall_duration_min")
DRY_BULB_MEASURES = ("dbt_max", "dbt_min", "dbt_mean")
HUMIDITY_MEASURES = ("rh_max", "rh_min", "rh_mean")

# The three layouts in order of precedence: day-first archives, 2022 files with the date split over three cells, and
# weekly files whose dates may be day-first or month-first.
ARCHIVE, SPLIT_DATE, WEEKLY = LAYOUTS = ("archive", "2022", "weekly")
WEEKLY_FOLDER_2022 = "weather_2022/From 27Jun2022"
WEEKLY_FOLDERS = (WEEKLY_FOLDER_2022, "weather_2023", "weather_2024")
ANY_FOLDER = ("*",)
FOLDERS = {ARCHIVE: ("weather_1982_2021",), SPLIT_DATE: ("weather_2022",)}

STATION_DAY = ("station_id", "obs_date")
PRECEDENCE = ("layout_rank", *LINE_ID)


def _globs_to_regex(patterns: Sequence[str]) -> str:
    return (
        "(?:"
        + "|".join(re.escape(pattern).replace(r"\*", "[^/]*") for pattern in patterns)
        + ")"
    )


@dataclass(frozen=True)
class Feed:
    """Configuration for a weather feed.

    ``file_names`` maps each layout to its file name patterns, where ``*`` is a wildcard. ``split_date_cells`` lists the
    fields of the 2022 layout by position, for feeds whose header is unreliable.
    """

    name: str
    file_names: Mapping[str, tuple[str, ...]]
    measures: tuple[str, ...] = ()
    station_length: int | None = None
    split_date_cells: tuple[str, ...] = ()
    weekly_folders: tuple[str, ...] = WEEKLY_FOLDERS

    def with_weekly_folders(self, folders: Sequence[str]) -> Feed:
        """Return a copy with different weekly folder patterns, such as ``weather_20*`` or :data:`ANY_FOLDER`."""
        return replace(self, weekly_folders=tuple(folders))

    def path_pattern(self, layout: str) -> str:
        """Build a regular expression that matches the path suffix of a layout's files."""
        folders = self.weekly_folders if layout == WEEKLY else FOLDERS[layout]
        folder_pattern = (
            "(?:^|/)" if "*" in folders else f"/{_globs_to_regex(folders)}/"
        )
        return rf"{folder_pattern}{_globs_to_regex(self.file_names[layout])}\z"

    def layout(self, layouts: Sequence[str]) -> Column:
        """Return the first layout that matches a row's ``file_path``, or null if none does."""
        return first_matching_label(
            {
                name: F.col("file_path").rlike(self.path_pattern(name))
                for name in layouts
            }
        )

    def may_own(self, layouts: Sequence[str]) -> Column:
        """Build a cheap per-line ``file_path`` prefilter that matches all files of the layouts, and possibly others."""
        prefixes = [
            name.partition("*")[0]
            for layout in layouts
            for name in self.file_names[layout]
        ]
        return reduce(
            operator.or_, [F.col("file_path").contains(prefix) for prefix in prefixes]
        )


RAIN = Feed(
    name="rain",
    file_names={
        ARCHIVE: ("Daily Rain 1982-2021.csv",),
        SPLIT_DATE: ("Rain*.csv",),
        WEEKLY: ("Weekly Rain*.csv",),
    },
    measures=RAIN_MEASURES,
    station_length=10,
)
TEMPERATURE = Feed(
    name="temperature",
    file_names={
        ARCHIVE: ("Daily DBT 2009-2021.csv",),
        SPLIT_DATE: ("Temp*.csv",),
        WEEKLY: ("Weekly DBT_RH*.csv",),
    },
    measures=DRY_BULB_MEASURES + HUMIDITY_MEASURES,
    station_length=50,
    split_date_cells=(
        "station_id",
        "year",
        "month",
        "day",
        "dbt_mean",
        "rh_mean",
        "dbt_max",
        "dbt_min",
    ),
)
FEEDS = (RAIN, TEMPERATURE)
ANY_WEEKLY = Feed(
    name="weekly",
    file_names={WEEKLY: RAIN.file_names[WEEKLY] + TEMPERATURE.file_names[WEEKLY]},
)


def read_weather_lines(
    spark: SparkSession,
    delivery: Delivery,
    feed: Feed | None = None,
    layouts: Sequence[str] = LAYOUTS,
) -> DataFrame:
    """Read the lines of a weather delivery. Given a ``feed``, a folder's files of other feeds or layouts aren't opened.

    The 2022 temperature files are Latin-1 and all others UTF-8.
    """
    globs = (
        [name for layout in layouts for name in feed.file_names[layout]]
        if feed
        else ["*.csv"]
    )
    return read_lines(
        spark,
        delivery,
        "{" + ",".join(globs) + "}",
        latin1_paths=TEMPERATURE.path_pattern(SPLIT_DATE),
    )


def parse_header_names(header: Column) -> Column:
    """Split a header line into normalised column names."""
    return F.transform(parsing.split_cells(header), parsing.normalized_name)


def resolve_header_field(name: Column, extra_fields: Sequence[str] = ()) -> Column:
    """Map a normalised header name to its canonical field name, or null if it matches no known alias."""
    aliases_by_field = HEADER_ALIASES | {field: (field,) for field in extra_fields}
    pairs = ", ".join(
        f"'{alias}', '{field}'"
        for field, aliases in aliases_by_field.items()
        for alias in aliases
    )
    return F.try_element_at(F.expr(f"map({pairs})"), name)


def _resolve_file_layouts(
    lines: DataFrame, feed: Feed, layouts: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return each file's layout, the date range in its name, and each field's 0-based cell index (-1 if missing)."""
    cell_fields = F.transform(
        parse_header_names(F.col("header_text")),
        lambda name: resolve_header_field(name, DATE_PARTS),
    )
    if feed.split_date_cells:
        positional_fields = F.lit(list(feed.split_date_cells))
        cell_fields = F.when(
            F.col("layout") == SPLIT_DATE, positional_fields
        ).otherwise(cell_fields)
    range_start, range_end = parsing.extract_date_range(parsing.file_name("file_path"))
    positions = {
        f"{field}_cell": F.array_position("cell_fields", field).cast("int") - 1
        for field in fields
    }
    return (
        with_columns_computed_once(
            get_block_headers(lines), layout=feed.layout(layouts)
        )
        .filter(F.col("layout").isNotNull())
        .withColumns(
            {
                "cell_fields": cell_fields,
                "range_start": range_start,
                "range_end": range_end,
            }
        )
        .withColumns(
            {
                **positions,
                "layout_rank": F.array_position(F.lit(list(LAYOUTS)), F.col("layout")),
            }
        )
        .drop("header_text", "cell_fields")
    )


def parse_weather_readings(
    lines: DataFrame, feed: Feed, layouts: Sequence[str] = LAYOUTS
) -> DataFrame:
    """Parse each data line of the feed's files in the given layouts into a typed row, without rejecting any.

    Adds ``layout``, ``layout_rank``, ``station_id``, ``obs_date`` and the feed's measures to the input columns, along
    with the candidate dates ``day_first`` and ``month_first``, which are null if outside the file's date range.
    """
    fields = ("station_id", "date", *DATE_PARTS, *feed.measures)
    feed_lines = lines.filter(feed.may_own(layouts))
    raw_readings = (
        data_lines(feed_lines, _resolve_file_layouts(feed_lines, feed, layouts, fields))
        .withColumn("cells", parsing.split_cells(F.col("line_text")))
        .withColumns(
            {
                field: parsing.cell_value(F.get("cells", f"{field}_cell"))
                for field in fields
            }
        )
    )
    with_dates = raw_readings.withColumns(
        {
            "day_first": parsing.parse_slashed_date(F.col("date")),
            "month_first": parsing.parse_slashed_date(F.col("date"), day_first=False),
        }
    )
    day_first = F.col("day_first")
    month_first = F.col("month_first")
    file_range = F.col("range_start"), F.col("range_end")
    obs_date = (
        F.when(F.col("layout") == ARCHIVE, day_first)
        .when(
            F.col("layout") == SPLIT_DATE,
            parsing.date_from_parts(*map(F.col, DATE_PARTS)),
        )
        .otherwise(parsing.resolve_ambiguous_date(day_first, month_first, *file_range))
    )
    return with_columns_computed_once(
        with_dates, station_id=F.col("station_id"), obs_date=obs_date
    ).select(
        *lines.columns,
        "layout",
        "layout_rank",
        *STATION_DAY,
        *[parsing.parse_measure(F.col(name)).alias(name) for name in feed.measures],
        parsing.date_in_range_or_null(day_first, *file_range).alias("day_first"),
        parsing.date_in_range_or_null(month_first, *file_range).alias("month_first"),
    )


def with_rejection_reason(
    readings: DataFrame, need_station: bool = True, station_length: int | None = None
) -> DataFrame:
    """Add a rejection ``reason`` column. For valid readings, both ``reason`` and ``line_text`` are set to null."""
    rules = {"no valid date": F.col("obs_date").isNull()}
    if need_station:
        rules["no station"] = F.col("station_id").isNull()
    if station_length:
        rules[f"station over {station_length} characters"] = (
            F.length("station_id") > station_length
        )
    validated = readings.drop("day_first", "month_first").withColumn(
        "reason", first_matching_label(rules)
    )
    return validated.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def parse_and_validate_readings(
    lines: DataFrame, feed: Feed, layouts: Sequence[str] = LAYOUTS
) -> DataFrame:
    """Parse the feed's readings and set a ``reason`` on those that violate the target table's constraints."""
    return with_rejection_reason(
        parse_weather_readings(lines, feed, layouts), station_length=feed.station_length
    )


def read_validated_readings(
    spark: SparkSession,
    delivery: Delivery,
    feed: Feed,
    layouts: Sequence[str] = LAYOUTS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV lines from a folder or a landing table and apply :func:`parse_and_validate_readings`.

    With ``multiline``, lines spanned by a quoted cell are merged into one record that keeps the first line number.
    """
    lines = read_weather_lines(spark, delivery, feed, layouts)
    if multiline:
        lines = staged(
            assemble_multiline_records(lines.filter(feed.may_own(layouts))).drop(
                "record_no"
            )
        )
    return parse_and_validate_readings(lines, feed, layouts)
