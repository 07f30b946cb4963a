"""Load raw rainfall and temperature files into tables with one row per station and day."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast import schemas
from fevercast.functions.values import nan_to_null
from fevercast.operators.frames import union_by_name
from fevercast.runtime import cached, run_concurrently, staged
from fevercast.schemas import TableSpec
from fevercast.sinks.buckets import BUCKET, BucketLayout
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.quarantine import (
    LoadReport,
    filter_accepted,
    deduplicate_accepted,
    quarantine,
)
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources import weather
from fevercast.sources.files import ARRIVAL_ORDER, LINE_ID, Delivery
from fevercast.sources.stored import read_table
from fevercast.sources.weather import RAIN, STATION_DAY, TEMPERATURE, WEEKLY_FOLDERS

SAMPLE_ONE_IN = 128

DUPLICATE_STATION_DAYS = TableSpec(
    "Station-days that the latest delivery held more than once",
    {
        "station_id": schemas.STATION_ID,
        "obs_date": schemas.OBS_DATE,
        "copies": ("bigint", "Lines for the station-day"),
        "conflicting": ("boolean", "Whether their measures differ"),
        "file_path": ("string", "File of the line that takes precedence"),
        "line_no": ("bigint", "Number of that line"),
    },
    key=STATION_DAY,
)


def deduplicate_readings(
    parsed_df: DataFrame, measures: Sequence[str], keys: Sequence[str] = STATION_DAY
) -> DataFrame:
    """Keep the highest-precedence line per station-day, adding a ``copies`` count and a ``conflicting`` flag.

    Precedence is by era, then file path, then line number, all ascending. The first line is kept even if its measures
    are all null. Rejected lines are not deduplicated.
    """
    measures_struct = F.struct(*measures)
    return deduplicate_accepted(
        parsed_df.select(*keys, *weather.PRECEDENCE, *measures, "line_text", "reason"),
        keys,
        weather.PRECEDENCE,
        F.count("*").alias("copies"),
        (F.min(measures_struct) != F.max(measures_struct)).alias("conflicting"),
    )


def deduplicate_and_bucket_readings(
    parsed_df: DataFrame, measures: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Apply :func:`deduplicate_readings` in a single shuffle, producing buckets that can be written directly to a table.

    Buckets are sized from a sample, which parses only the sampled lines. Skewed keys (station-days with very many
    duplicates) bypass bucketing so that their duplicates are reduced map-side.
    """
    line_hash = F.xxhash64(*LINE_ID)
    layout = BucketLayout.sized_by(
        parsed_df.filter(line_hash % SAMPLE_ONE_IN == 0), SAMPLE_ONE_IN, spec
    )
    bucketed_df = layout.arrange(
        parsed_df.filter(~layout.is_crowded()),
        F.when(F.col("reason").isNotNull(), line_hash),
    )
    deduped_df = deduplicate_readings(
        bucketed_df, measures, [BUCKET, *STATION_DAY]
    ).drop(BUCKET)
    return (
        union_by_name(
            [
                deduped_df,
                deduplicate_readings(parsed_df.filter(layout.is_crowded()), measures),
            ]
        )
        if layout.crowded
        else deduped_df
    )


def _load_feed(
    warehouse: Warehouse, parsed_df: DataFrame, table: str, spec: TableSpec
) -> LoadReport:
    measures = [name for name in spec.columns if name not in spec.key]
    target = KeyedTable(warehouse, table, spec)
    with cached(deduplicate_and_bucket_readings(parsed_df, measures, spec)) as batch_df:
        write_result, rejected_rows, _ = run_concurrently(
            warehouse.spark,
            lambda: target.insert_new(filter_accepted(batch_df), arranged=True),
            lambda: quarantine(batch_df, warehouse, table),
            lambda: warehouse.publish(
                batch_df.filter("copies > 1"),
                f"{table}_repeats",
                DUPLICATE_STATION_DAYS,
            ),
        )
    return LoadReport(
        target.name, write_result.rows, write_result.skipped, rejected_rows
    )


def load_rainfall(
    warehouse: Warehouse,
    delivery: Delivery,
    table: str = "rainfall",
    weekly_folders: Sequence[str] = WEEKLY_FOLDERS,
    multiline: bool = False,
) -> LoadReport:
    """Load the rainfall files from all eras under a folder. Existing station-days are never updated.

    Weekly files are loaded only from ``weekly_folders``. Invalid lines go to ``<table>_rejected`` with a reason, and
    duplicate station-days to ``<table>_repeats``. With ``multiline``, quoted fields may contain line breaks; without it,
    an unclosed quote cannot affect subsequent lines.
    """
    feed = RAIN.with_weekly_folders(weekly_folders)
    parsed_df = weather.read_validated_readings(
        warehouse.spark, delivery, feed, multiline=multiline
    )
    return _load_feed(warehouse, parsed_df, table, schemas.RAINFALL)


def load_temperature(
    warehouse: Warehouse,
    delivery: Delivery,
    table: str = "temperature",
    keep_humidity: bool = False,
    weekly_folders: Sequence[str] = WEEKLY_FOLDERS,
    multiline: bool = False,
) -> LoadReport:
    """Load the temperature files from all eras under a folder, following the same rules as :func:`load_rainfall`."""
    spec = schemas.TEMPERATURE_HUMIDITY if keep_humidity else schemas.TEMPERATURE
    feed = TEMPERATURE.with_weekly_folders(weekly_folders)
    parsed_df = weather.read_validated_readings(
        warehouse.spark, delivery, feed, multiline=multiline
    )
    return _load_feed(warehouse, parsed_df, table, spec)


def append_rain_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    table: str = "rainfall",
    weekly_folders: Sequence[str] = WEEKLY_FOLDERS,
) -> DataFrame:
    """Append a rainfall delivery to a table and return total, inserted and skipped row counts per station."""
    target = KeyedTable(warehouse, table, schemas.RAINFALL)
    feed = RAIN.with_weekly_folders(weekly_folders)
    batch_df = staged(
        deduplicate_readings(
            weather.read_validated_readings(warehouse.spark, delivery, feed),
            feed.measures,
        )
    )
    write_result, _ = run_concurrently(
        warehouse.spark,
        lambda: target.insert_new(filter_accepted(batch_df)),
        lambda: quarantine(batch_df, warehouse, table),
    )
    audit_df = union_by_name(
        [
            target.read().withColumn("held", F.lit(True)),
            target.read(write_result.parts).select(
                "station_id", F.lit(True).alias("inserted")
            ),
            filter_accepted(batch_df).select(
                "station_id", F.lit(True).alias("delivered")
            ),
        ]
    )
    return audit_df.groupBy("station_id").agg(
        F.count("held").alias("total_rows"),
        F.count("inserted").alias("inserted_rows"),
        (F.count("delivered") - F.count("inserted")).alias("skipped_rows"),
        F.max("obs_date").alias("last_date"),
        F.sum(nan_to_null("rainfall_amt_total")).alias("total_rain"),
    )


def merge_temperature_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    table: str = "temperature",
    weekly_folders: Sequence[str] = WEEKLY_FOLDERS,
) -> DataFrame:
    """Upsert weekly temperature files into a table, with the latest file overwriting earlier values.

    Returns the merged table's rows for the delivered station-days, each with the ``action`` that was taken.
    """
    feed = TEMPERATURE.with_weekly_folders(weekly_folders)
    measures = weather.DRY_BULB_MEASURES
    target = KeyedTable(warehouse, table, schemas.TEMPERATURE)
    parsed_df = weather.read_validated_readings(
        warehouse.spark, delivery, feed, [weather.WEEKLY]
    )
    projected_df = parsed_df.select(
        *STATION_DAY, *ARRIVAL_ORDER, *measures, "line_text", "reason"
    )
    batch_df = staged(
        deduplicate_accepted(projected_df, STATION_DAY, ARRIVAL_ORDER, last=True)
    )
    parts_before = target.parts()
    write_result, _ = run_concurrently(
        warehouse.spark,
        lambda: target.upsert(filter_accepted(batch_df)),
        lambda: quarantine(batch_df, warehouse, table),
    )

    replaced_df = target.read(parts_before - target.parts())
    old_values_df = replaced_df.select(
        *STATION_DAY,
        F.struct(*[nan_to_null(name).alias(name) for name in measures]).alias("old"),
    )
    is_unchanged = reduce(
        operator.and_,
        [F.col(name).eqNullSafe(F.col(f"old.{name}")) for name in measures],
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged_df = target.read(write_result.parts).join(
        filter_accepted(batch_df), list(STATION_DAY), "left_semi"
    )
    return merged_df.join(old_values_df, list(STATION_DAY), "left").select(
        *STATION_DAY, *measures, action.alias("action")
    )


def ingest_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rainfall files from all eras and return the resulting table."""
    warehouse = Warehouse.scratch(spark)
    return warehouse.read(
        load_rainfall(warehouse, read_table(spark, data_dir, "weather_lines")).table
    )


def ingest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the temperature files from all eras and return the resulting table."""
    warehouse = Warehouse.scratch(spark)
    return warehouse.read(
        load_temperature(warehouse, read_table(spark, data_dir, "weather_lines")).table
    )


def ingest_temperature_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the temperature table with humidity, which is null for older file layouts that lack it."""
    warehouse = Warehouse.scratch(spark)
    report = load_temperature(
        warehouse, read_table(spark, data_dir, "weather_lines"), keep_humidity=True
    )
    return warehouse.read(report.table)


def rainfall_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered rainfall files to a copy of the stored table and return load statistics per station."""
    warehouse = Warehouse.scratch(spark)
    KeyedTable(warehouse, "rainfall", schemas.RAINFALL).insert_new(
        read_table(spark, data_dir, "rainfall")
    )
    return append_rain_delivery(warehouse, read_table(spark, data_dir, "weather_lines"))


def temperature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekly temperature files into a copy of the stored table and return the merge results."""
    warehouse = Warehouse.scratch(spark)
    KeyedTable(warehouse, "temperature", schemas.TEMPERATURE).insert_new(
        read_table(spark, data_dir, "temperature")
    )
    return merge_temperature_delivery(
        warehouse, read_table(spark, data_dir, "weather_lines")
    )
