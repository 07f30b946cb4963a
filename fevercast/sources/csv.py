"""Reader for standard CSV files with a single header row, ISO dates and empty fields for nulls."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def normalize_header(name: str) -> str:
    """Lowercase a column name and remove byte-order marks, whitespace and double quotes."""
    return re.sub(r'[\ufeff\s"]', "", name).lower()


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    aliases: Mapping[str, str] | None = None,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read the given columns from CSV files as the given SQL types.

    Columns are matched by normalized name, falling back to ``aliases``. The read fails on a missing column that is not
    in ``optional_columns``, a malformed value, or headers that differ between files.
    """
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    headers = reader.csv(path).columns
    header_map = {normalize_header(header): header for header in headers}
    header_map = {
        name: header_map[alias]
        for alias, name in (aliases or {}).items()
        if alias in header_map
    } | header_map
    column_map = {
        name: header_map[normalize_header(name)]
        for name in column_types
        if normalize_header(name) in header_map
    }
    if missing_columns := [
        name
        for name in column_types
        if name not in column_map and name not in optional_columns
    ]:
        raise ValueError(f"{path} has no column named {', '.join(missing_columns)}")
    source_types = dict.fromkeys(headers, "string") | {
        header: column_types[name] for name, header in column_map.items()
    }
    df = reader.schema(
        ", ".join(
            f"`{header}` {data_type}" for header, data_type in source_types.items()
        )
    ).csv(path)
    return df.select(
        *[F.col(f"`{header}`").alias(name) for name, header in column_map.items()]
    )
