"""Schemas and readers for tables stored in a Parquet folder or a catalog database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from fevercast.runtime import get_file_system

LINES_SCHEMA = (
    "file_path string, line_no bigint, line_text string, received_at timestamp_ntz"
)
FILES_SCHEMA = "file_path string, file_bytes binary, received_at timestamp_ntz"

SCHEMAS = {
    "weather_lines": LINES_SCHEMA,
    "bulletin_lines": LINES_SCHEMA,
    "release_workbooks": FILES_SCHEMA,
    "case_layers": FILES_SCHEMA,
    "case_reports": """
        report_id bigint, case_id string, cluster_id string, onset_date date, serotype string, residential string,
        postal bigint, cluster_size int, district_id bigint, received_at timestamp_ntz""",
    "rainfall": """
        station_id string, obs_date date, rainfall_amt_total double, rainfall_duration_min double,
        district_id bigint""",
    "temperature": """
        station_id string, obs_date date, dbt_max double, dbt_min double, dbt_mean double, district_id bigint""",
    "sea_surface": "obs_date date, sst double, ssta double",
    "strain_weeks": """
        district_id bigint, week_date date, serotype_strain string, serotype_count int, cases_total int,
        cases_serotyped int""",
    "site_release": "postal bigint, sector_id string, premise_type string, release_date date, total_dwelling int",
    "district_population": "district_id bigint, cal_year int, population bigint",
    "population": "cal_year int, population bigint",
    "forecast_inputs": """
        series_id bigint, week_date date, iso_year int, eweek int, max_t_scale_12_wk_avg_0 double,
        days_since_switch int, nino34_12_wk_avg_4 double, days_no_rain_12_wk_total_0 int, cases int,
        population bigint""",
}


class TableSource(Protocol):
    """Interface for reading tables by name: a :class:`ParquetFolder`, a ``Warehouse`` or a JDBC ``Database``."""

    def exists(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder in which table ``name`` is the file or directory ``name.parquet``."""

    spark: SparkSession = field(repr=False)
    path: str

    def exists(self, name: str) -> bool:
        fs, path = get_file_system(self.spark, f"{self.path}/{name}.parquet")
        return fs.exists(path)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)


@dataclass(frozen=True)
class RenamedTableSource:
    """A source wrapper that renames tables and columns. Both mappings go from library names to source names."""

    source: TableSource
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def exists(self, name: str) -> bool:
        return self.source.exists(self.tables.get(name, name))

    def read(self, name: str) -> DataFrame:
        expected_columns = get_column_types(name) if name in SCHEMAS else self.columns
        renames = {
            old_name: new_name
            for new_name, old_name in self.columns.items()
            if new_name in expected_columns
        }
        return self.source.read(self.tables.get(name, name)).withColumnsRenamed(renames)


@dataclass(frozen=True)
class FilteredTableSource:
    """A source wrapper that applies an optional row filter to each table."""

    source: TableSource
    conditions: Mapping[str, Column]

    def exists(self, name: str) -> bool:
        return self.source.exists(name)

    def read(self, name: str) -> DataFrame:
        df = self.source.read(name)
        return df.filter(self.conditions[name]) if name in self.conditions else df


def read_population(tables: TableSource) -> DataFrame:
    """Read the yearly population by district, falling back to the national table if there is no district table."""
    return tables.read(
        "district_population" if tables.exists("district_population") else "population"
    )


def get_column_types(table_name: str) -> dict[str, str]:
    """Return a mapping of column names to SQL types for a stored table."""
    return dict(column.split() for column in SCHEMAS[table_name].split(","))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a Parquet folder. Known tables use their declared schema to avoid a schema inference job."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")
