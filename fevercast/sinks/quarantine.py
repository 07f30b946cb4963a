"""Quarantine for rows rejected during a load. Parsed rows have a ``reason`` column, which is null for valid rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fevercast.operators.keys import first_per_key, last_per_key
from fevercast.schemas import REJECTED_LINES, TableSpec
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one loader run. ``skipped_rows`` counts valid rows whose key already existed."""

    table: str
    loaded_rows: int
    skipped_rows: int
    rejected_rows: int


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNotNull())


def deduplicate_accepted(
    parsed_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
    last: bool = False,
) -> DataFrame:
    """Deduplicate accepted rows by key, keeping the first (or ``last``) one. All rejected rows are retained.

    ``order_by`` must uniquely identify each row. Rejected rows go through the same aggregation as single-row groups,
    so the input is parsed only once.
    """
    tagged_df = parsed_df.withColumn(
        "_rejected", F.when(F.col("reason").isNotNull(), F.struct(*order_by))
    )
    return (last_per_key if last else first_per_key)(
        tagged_df, [*key, "_rejected"], order_by, *aggregates
    ).drop("_rejected")


def quarantine(
    parsed_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    spec: TableSpec = REJECTED_LINES,
) -> int:
    """Insert rejected rows into ``<table>_rejected`` idempotently and return their count, including skipped rows.

    By default, rows are clustered by their first key column, usually the file path. A delivery is therefore compared
    only with rows rejected from the same files, rather than with the whole quarantine table.
    """
    if not (spec.bucket_columns or spec.date_column):
        spec = replace(spec, bucket_columns=spec.key[:1], buckets=1)
    result = KeyedTable(warehouse, f"{table}_rejected", spec).insert_new(
        filter_rejected(parsed_df)
    )
    return result.rows + result.skipped
