"""Ingestion of the sea surface temperature index from saved bulletins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fevercast import schemas
from fevercast.runtime import cached, run_concurrently
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.quarantine import (
    LoadReport,
    filter_accepted,
    deduplicate_accepted,
    quarantine,
)
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.bulletins import bulletin_weeks
from fevercast.sources.files import ARRIVAL_ORDER, Delivery, read_lines
from fevercast.sources.stored import read_table


def load_sea_surface(
    warehouse: Warehouse, delivery: Delivery, table: str = "sea_surface"
) -> LoadReport:
    """Load Niño 3.4 region readings from the bulletins under a folder.

    Every download contains the full history and existing weeks are never updated, so deduplication keeps the
    earliest line for each week.
    """
    target = KeyedTable(warehouse, table, schemas.SEA_SURFACE)
    parsed = bulletin_weeks(read_lines(warehouse.spark, delivery))
    with cached(deduplicate_accepted(parsed, ["obs_date"], ARRIVAL_ORDER)) as batch:
        insert_result, rejected_count = run_concurrently(
            warehouse.spark,
            lambda: target.insert_new(filter_accepted(batch)),
            lambda: quarantine(batch, warehouse, table),
        )
    return LoadReport(
        target.name, insert_result.rows, insert_result.skipped, rejected_count
    )


def ingest_sst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved bulletins and return the sea surface temperature table."""
    warehouse = Warehouse.scratch(spark)
    return warehouse.read(
        load_sea_surface(warehouse, read_table(spark, data_dir, "bulletin_lines")).table
    )
