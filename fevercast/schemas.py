"""Schemas, comments and keys of the tables that the loaders create."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from fevercast.operators.frames import conform_columns


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its comment, its columns as ``name: (type, comment)``, and its key.

    A table with a ``date_column`` is sorted by it, and read and rewritten in date partitions of the given ``grain``.
    A table looked up by other columns sets ``bucket_columns`` instead, and is hash-partitioned into ``buckets`` buckets.
    """

    comment: str
    columns: Mapping[str, tuple[str, str]]
    key: tuple[str, ...]
    date_column: str | None = None
    grain: str = "month"
    bucket_columns: tuple[str, ...] = ()
    buckets: int = 64

    def __post_init__(self) -> None:
        if self.date_column and self.bucket_columns:
            raise ValueError("A table is divided either by date or into buckets")
        if not set(self.bucket_columns) <= set(self.key):
            raise ValueError("The bucket columns must be part of the key")

    @classmethod
    def of(cls, df: DataFrame, comment: str) -> TableSpec:
        """Create a spec with no key from a DataFrame's schema."""
        return cls(comment, {name: (dtype, "") for name, dtype in df.dtypes}, key=())

    def conform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with exactly this table's columns and types."""
        return conform_columns(
            df, {name: dtype for name, (dtype, _) in self.columns.items()}
        )

    def with_columns(self, comment: str, **columns: tuple[str, str]) -> TableSpec:
        """Return a copy of this spec with a new comment and additional columns."""
        return replace(self, comment=comment, columns={**self.columns, **columns})


STATION_ID = ("string", "Weather station")
OBS_DATE = ("date", "Day of the observation")
DISTRICT_ID = ("bigint", "District")
WEEK_START = ("date", "Monday of the ISO week")
FILE_PATH = ("string", "Delivered file")
LINE_NO = ("bigint", "Line of the file")
RECEIVED_AT = ("timestamp_ntz", "Local time of arrival")
REASON = ("string", "Why the row was not loaded")

RAINFALL = TableSpec(
    "Daily rain per station",
    {
        "station_id": STATION_ID,
        "obs_date": OBS_DATE,
        "rainfall_amt_total": ("double", "Rain over the day, in millimetres"),
        "rainfall_duration_min": ("double", "Minutes of rain over the day"),
    },
    key=("station_id", "obs_date"),
    date_column="obs_date",
)

TEMPERATURE = TableSpec(
    "Daily dry-bulb temperature per station",
    {
        "station_id": STATION_ID,
        "obs_date": OBS_DATE,
        "dbt_max": ("double", "Highest temperature, in degrees Celsius"),
        "dbt_min": ("double", "Lowest temperature, in degrees Celsius"),
        "dbt_mean": ("double", "Mean temperature, in degrees Celsius"),
    },
    key=("station_id", "obs_date"),
    date_column="obs_date",
)

TEMPERATURE_HUMIDITY = TEMPERATURE.with_columns(
    "Daily dry-bulb temperature and relative humidity per station",
    rh_max=("double", "Highest relative humidity, in percent"),
    rh_min=("double", "Lowest relative humidity, in percent"),
    rh_mean=("double", "Mean relative humidity, in percent"),
)

SEA_SURFACE = TableSpec(
    "Weekly surface temperature of Pacific region 3.4",
    {
        "obs_date": ("date", "Middle of the week"),
        "sst": ("double", "Sea-surface temperature, in degrees Celsius"),
        "ssta": ("double", "Departure from the seasonal norm, in degrees Celsius"),
    },
    key=("obs_date",),
)

SITE_RELEASE = TableSpec(
    "Addresses in the mosquito release programme",
    {
        "postal": ("bigint", "Postal code of the site"),
        "sector_id": ("string", "Release sector"),
        "premise_type": ("string", "Kind of housing"),
        "release_date": (
            "date",
            "First day of sustained releases; null if there were none",
        ),
        "total_dwelling": ("bigint", "Dwellings at the site"),
    },
    key=("postal",),
    bucket_columns=("postal",),
    buckets=8,
)

CASES = TableSpec(
    "Line list of fever cases",
    {
        "case_id": ("string", "Case"),
        "cluster_id": ("bigint", "Outbreak cluster; null if the case is in none"),
        "onset_date": ("date", "First day of symptoms"),
        "serotype": ("array<int>", "Serotypes found; empty if the case was not typed"),
        "residential": ("string", "Kind of home"),
        "postal": ("bigint", "Postal code of the home"),
    },
    key=("case_id",),
    date_column="onset_date",
)

POPULATION = TableSpec(
    "National population per year, the exposure of the forecast",
    {
        "cal_year": ("int", "Calendar year"),
        "population": ("bigint", "Residents"),
        "districts": (
            "bigint",
            "Districts behind the figure; null if it was given directly",
        ),
    },
    key=("cal_year",),
)

LOADED_TABLES = {
    "rainfall": RAINFALL,
    "temperature": TEMPERATURE,
    "sea_surface": SEA_SURFACE,
    "site_release": SITE_RELEASE,
    "population": POPULATION,
}

REJECTED_LINES = TableSpec(
    "Delivered lines that could not be loaded",
    {
        "file_path": FILE_PATH,
        "line_no": LINE_NO,
        "line_text": ("string", "The line as delivered"),
        "reason": REASON,
    },
    key=("file_path", "line_no"),
)
