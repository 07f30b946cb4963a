"""Strict ingestion of a weather and sea surface temperature delivery, with a per-file audit report.

An archive, 2022 file or bulletin is rejected entirely if any of its data lines lacks a valid date. Weekly files often
contain malformed lines, so they are rejected only if none of their data lines is valid. Files that match no known
layout are ignored.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast import schemas
from fevercast.functions.values import first_matching_label
from fevercast.operators.frames import union_by_name, union_with_label
from fevercast.operators.keys import anti_join
from fevercast.operators.lines import summarize_files
from fevercast.runtime import run_concurrently, staged
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.quarantine import filter_accepted, deduplicate_accepted, quarantine
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources import weather
from fevercast.sources.bulletins import bulletin_weeks
from fevercast.sources.files import ARRIVAL_ORDER, Delivery, read_lines
from fevercast.sources.stored import read_table

log = logging.getLogger(__name__)

TARGET_TABLES = {"rain": "rainfall", "temperature": "temperature", "sea": "sea_surface"}
_FILE_KEY = ["feed", "file_path"]


class MalformedDeliveryError(ValueError):
    """Raised when a delivery contains malformed files."""


def _classify_files(files: DataFrame, parsed: Mapping[str, DataFrame]) -> DataFrame:
    """Assign each file a load status from its parsed data lines. ``files`` must have ``feed`` and ``is_weekly``."""
    lines = union_with_label("feed", parsed)
    line_counts = lines.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("parsed"),
        F.count("obs_date").alias("dated"),
        F.count("reason").alias("rejected"),
    )
    is_ignored = F.col("feed") == "none"
    undated_count = F.col("parsed") - F.col("dated")
    all_lines_rejected = (F.col("parsed") > 0) & (F.col("rejected") == F.col("parsed"))
    is_rejected = F.when(F.col("is_weekly"), all_lines_rejected).otherwise(
        undated_count > 0
    )
    file_stats = files.join(line_counts, _FILE_KEY, "left").fillna(
        0, ["parsed", "dated", "rejected"]
    )
    return file_stats.select(
        *_FILE_KEY,
        F.coalesce("data_lines", "parsed").alias("data_lines"),
        F.when(~is_ignored, undated_count).alias("undated_lines"),
        F.when(is_ignored, "ignored")
        .when(is_rejected, "refused")
        .otherwise("loaded")
        .alias("status"),
    )


def _write_feed(
    warehouse: Warehouse, feed: str, table: str, parsed: DataFrame, refused: DataFrame
) -> DataFrame:
    """Load a feed, excluding rejected files, and return the source ``file_path`` of stored rows in the batch's range.

    Each key's source file is written to ``<table>_origins`` before the row itself, so an interrupted run cannot lose
    lineage.
    """
    spec = schemas.LOADED_TABLES[TARGET_TABLES[feed]]
    rejected_files = refused.filter(F.col("feed") == feed).select(
        "file_path", F.lit("file refused").alias("refusal")
    )
    flagged = parsed.join(rejected_files, "file_path", "left").withColumn(
        "reason", F.coalesce("reason", "refusal")
    )
    order = ARRIVAL_ORDER if feed == "sea" else weather.PRECEDENCE
    batch = staged(
        deduplicate_accepted(
            flagged.select(*spec.columns, *order, "line_text", "reason"),
            spec.key,
            order,
        )
    )
    target = KeyedTable(warehouse, table, spec)
    quarantine(batch, warehouse, table)
    columns = {name: spec.columns[name] for name in spec.key} | {
        "file_path": schemas.FILE_PATH
    }
    lineage = KeyedTable(
        warehouse,
        f"{table}_origins",
        replace(spec, comment="Each row's file", columns=columns),
    )
    lineage.upsert(
        anti_join(filter_accepted(batch), target.read_around(batch), spec.key)
    )
    target.insert_new(filter_accepted(batch))
    return lineage.read_around(batch).select("file_path")


def load_strictly(
    warehouse: Warehouse,
    weather_files: Delivery,
    bulletins: Delivery,
    weekly_folders: Sequence[str] = weather.ANY_FOLDER,
    targets: Mapping[str, str] = TARGET_TABLES,
    report: str = "delivered_files",
    fail_if_refused: bool = False,
) -> DataFrame:
    """Validate all rain, temperature and bulletin files, load the valid ones, and write a per-file audit to ``report``.

    ``targets`` maps each feed to its table. Invalid lines and all lines of rejected files are quarantined in
    ``<table>_rejected``. Existing rows are never updated, and ``loaded_rows`` counts the rows loaded from a file in
    this or any earlier run. With ``fail_if_refused``, any rejected file raises :class:`MalformedDeliveryError` before
    anything is written.
    """
    spark = warehouse.spark
    feeds = [feed.with_weekly_folders(weekly_folders) for feed in weather.FEEDS]
    lines = read_lines(
        spark,
        weather_files,
        latin1_paths=weather.TEMPERATURE.path_pattern(weather.SPLIT_DATE),
    )
    sea_lines = read_lines(spark, bulletins)
    parsed = {
        feed.name: staged(weather.parse_and_validate_readings(lines, feed))
        for feed in feeds
    }
    parsed["sea"] = staged(bulletin_weeks(sea_lines))

    layouts = {feed.name: feed.layout(weather.LAYOUTS) for feed in feeds}
    feed_name = F.coalesce(
        first_matching_label(
            {name: layout.isNotNull() for name, layout in layouts.items()}
        ),
        F.lit("none"),
    )
    feed_cols = {
        "feed": feed_name,
        "is_weekly": F.coalesce(*layouts.values()) == weather.WEEKLY,
    }
    sea_files = sea_lines.select("file_path", F.lit("sea").alias("feed")).distinct()
    files = staged(
        _classify_files(
            union_by_name([summarize_files(lines).withColumns(feed_cols), sea_files]),
            parsed,
        )
    )

    rejected_files = staged(files.filter("status = 'refused'").select(*_FILE_KEY))
    if sample_paths := [row.file_path for row in rejected_files.take(3)]:
        message = (
            f"{rejected_files.count()} files are malformed, for example {sample_paths}"
        )
        if fail_if_refused:
            raise MalformedDeliveryError(message)
        log.warning("%s; see %s", message, warehouse.qualified(report))

    tasks = [
        partial(_write_feed, warehouse, feed, targets[feed], df, rejected_files)
        for feed, df in parsed.items()
    ]
    lineage = union_with_label(
        "feed", dict(zip(parsed, run_concurrently(spark, *tasks)))
    )
    loaded_counts = lineage.groupBy(*_FILE_KEY).agg(F.count("*").alias("loaded_rows"))
    audit = files.join(loaded_counts, _FILE_KEY, "left").fillna({"loaded_rows": 0})
    columns = [*_FILE_KEY, "status", "data_lines", "undated_lines", "loaded_rows"]
    warehouse.publish(
        audit.select(*columns),
        report,
        "What became of each file of the latest delivery",
    )
    return warehouse.read(report)


def strict_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load and return the load status and row counts of each weather file and bulletin."""
    deliveries = [
        read_table(spark, data_dir, name)
        for name in ("weather_lines", "bulletin_lines")
    ]
    return load_strictly(Warehouse.scratch(spark), *deliveries)
