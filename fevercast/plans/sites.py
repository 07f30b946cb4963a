"""Ingestion of mosquito release sites from workbooks, and joins to case reports by postal code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast import schemas
from fevercast.features.cases import current_cases
from fevercast.functions.parsing import file_name
from fevercast.functions.values import first_matching_label, zero_if_null
from fevercast.operators.frames import union_by_name
from fevercast.operators.keys import first_per_key, with_key_aggregates
from fevercast.runtime import cached, run_concurrently, staged
from fevercast.schemas import TableSpec
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.quarantine import (
    LoadReport,
    filter_accepted,
    quarantine,
    filter_rejected,
)
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.files import Delivery, open_files
from fevercast.sources.stored import read_table
from fevercast.sources.workbooks import date_cell, read_sheet, text_cell, whole_cell

# Workbooks expected from each office, and the header, column name and cell parser for each field.
SITE_WORKBOOKS = ("hdb.xlsx", "landed.xlsx", "rct.xlsx")
SITE_SHEET = "Sheet1"
SITE_CELLS = (
    ("Postal", "postal", whole_cell),
    ("PremiseType", "premise_type", text_cell),
    ("Sector_ID", "sector_id", text_cell),
    ("FirstSustainedReleaseDate_Postal", "release_date", date_cell),
    ("TotalDwelling", "total_dwelling", whole_cell),
)
SITE_KEY = ("postal", "premise_type", "sector_id", "release_date")
MAX_TEXT_LENGTHS = {"sector_id": 10, "premise_type": 50}
ROW_ID = ("file_path", "row_no")

REJECTED_SITES = TableSpec(
    "Workbooks and sheet rows that could not be loaded",
    {
        "file_path": schemas.FILE_PATH,
        "row_no": ("int", "Row of the sheet; null if the whole file is unreadable"),
        **schemas.SITE_RELEASE.columns,
        "reason": schemas.REASON,
    },
    key=ROW_ID,
)
CONFLICTING_SITES = TableSpec(
    "Postal codes that the latest delivery described in more than one way or workbook",
    {
        "postal": schemas.SITE_RELEASE.columns["postal"],
        "descriptions": ("bigint", "Groups of rows with the postal code"),
        "file_path": ("string", "Workbook of the group that takes precedence"),
        "row_no": ("int", "First row of that group"),
    },
    key=("postal",),
)


def parse_site_rows(files: DataFrame, sheet: str = SITE_SHEET) -> DataFrame:
    """Parse workbooks into typed rows, keeping the header and non-empty rows. Unreadable files get a ``reason``."""
    cells = read_sheet(files, sheet, {header: name for header, name, _ in SITE_CELLS})
    typed = cells.withColumns(
        {name: parse_cell(F.col(name)) for _, name, parse_cell in SITE_CELLS}
    )
    has_value = F.greatest(*[F.col(name).isNotNull() for _, name, _ in SITE_CELLS])
    return typed.filter(
        has_value | (F.col("row_no") == 1) | F.col("reason").isNotNull()
    )


def _drop_header_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("row_no").eqNullSafe(1))


def _read_delivered_site_rows(spark: SparkSession, delivery: Delivery) -> DataFrame:
    return parse_site_rows(
        open_files(spark, delivery, "*.xlsx").filter(
            file_name("file_path").isin(*SITE_WORKBOOKS)
        )
    )


def sum_dwellings(df: DataFrame) -> DataFrame:
    """Sum dwellings per workbook and site, keeping the site's first ``row_no``."""
    return df.groupBy("file_path", *SITE_KEY).agg(
        F.min("row_no").alias("row_no"), F.sum("total_dwelling").alias("total_dwelling")
    )


def scan_workbooks(
    warehouse: Warehouse,
    delivery: Delivery,
    sheet: str = SITE_SHEET,
    name: str = "workbooks",
) -> DataFrame:
    """Read one sheet of every workbook under a folder as typed rows. Unreadable files go to ``<name>_rejected``."""
    parsed = staged(
        _drop_header_rows(parse_site_rows(open_files(warehouse.spark, delivery), sheet))
    )
    quarantine(parsed, warehouse, name, REJECTED_SITES)
    return filter_accepted(parsed)


def load_release_sites(
    warehouse: Warehouse,
    delivery: Delivery,
    table: str = "site_release",
    keep_unreleased: bool = False,
) -> LoadReport:
    """Load the site workbooks under a folder, with one row per postal code and dwellings summed within a workbook.

    By default, only released sites with a complete site key are loaded; ``keep_unreleased`` accepts any row with a
    postal code. Duplicate postal codes resolve to the lowest file path and row number, and are listed in
    ``<table>_conflicts``.
    """
    rules = {
        f"no {name}": F.col(name).isNull()
        for name in (["postal"] if keep_unreleased else SITE_KEY)
    }
    if not keep_unreleased:
        rules |= {
            f"{name} over {limit} characters": F.length(name) > limit
            for name, limit in MAX_TEXT_LENGTHS.items()
        }
    site_rows = _drop_header_rows(_read_delivered_site_rows(warehouse.spark, delivery))
    parsed = site_rows.withColumn(
        "reason", F.coalesce("reason", first_matching_label(rules))
    )
    totals = sum_dwellings(filter_accepted(parsed))
    if not keep_unreleased:
        totals = totals.fillna({"total_dwelling": 0})

    target = KeyedTable(warehouse, table, schemas.SITE_RELEASE)
    with cached(parsed), cached(
        first_per_key(totals, ["postal"], ROW_ID, F.count("*").alias("descriptions"))
    ) as sites:
        insert_result, rejected_count, _ = run_concurrently(
            warehouse.spark,
            lambda: target.insert_new(sites),
            lambda: quarantine(parsed, warehouse, table, REJECTED_SITES),
            lambda: warehouse.publish(
                sites.filter("descriptions > 1"),
                f"{table}_conflicts",
                CONFLICTING_SITES,
            ),
        )
    return LoadReport(
        target.name, insert_result.rows, insert_result.skipped, rejected_count
    )


def load_sites_strictly(
    warehouse: Warehouse, delivery: Delivery, table: str = "site_release"
) -> DataFrame:
    """Append each site workbook on an all-or-nothing basis and return row counts per workbook.

    A workbook is rejected if any of its postal codes already exists in the table or is duplicated in the delivery. Its
    rows are quarantined in ``<table>_rejected``, where ``reason`` identifies the conflicting ones.
    """
    target = KeyedTable(warehouse, table, schemas.SITE_RELEASE)
    parsed = staged(_read_delivered_site_rows(warehouse.spark, delivery))
    totals = sum_dwellings(parsed.dropna(subset=SITE_KEY)).fillna({"total_dwelling": 0})
    existing_keys = target.lookup(parsed.dropna(subset=SITE_KEY)).select(
        "postal", F.lit(True).alias("stored")
    )
    flagged = staged(
        with_key_aggregates(totals, ["postal"], ROW_ID, uses=(F.sum, F.lit(1)))
        .join(existing_keys, "postal", "left")
        .withColumn("conflict", (F.col("uses") > 1) | F.col("stored").isNotNull())
    )

    readable_files = parsed.filter(F.col("row_no") == 1).select("file_path")
    file_counts = (
        union_by_name([flagged, readable_files])
        .groupBy("file_path")
        .agg(
            F.count("postal").alias("batch_rows"),
            F.count_if("conflict").alias("conflict_rows"),
        )
        .withColumn(
            "loaded_rows",
            F.when(F.col("conflict_rows") == 0, F.col("batch_rows")).otherwise(0),
        )
    )
    rejection_rules = {
        "postal code is taken": F.col("conflict"),
        "workbook has a conflict": F.col("conflict_rows") > 0,
    }
    validated = flagged.join(file_counts, "file_path").withColumn(
        "reason", first_matching_label(rejection_rules)
    )
    run_concurrently(
        warehouse.spark,
        lambda: target.insert_new(filter_accepted(validated), on_conflict="error"),
        lambda: quarantine(
            union_by_name([validated, filter_rejected(parsed)]),
            warehouse,
            table,
            REJECTED_SITES,
        ),
    )
    return file_counts


def look_up_site(sites: DataFrame, reports: DataFrame, postal: int | None) -> DataFrame:
    """Return the release site for a postal code, left-joined to its case reports."""
    # Sites are keyed by postal code, so at most one row is broadcast.
    site = sites.filter(F.col("postal") == postal)
    site_reports = reports.filter(F.col("postal") == postal).select(
        "postal", "report_id", "case_id", "onset_date"
    )
    unmatched_site = site.join(
        site_reports.select("postal").distinct(), "postal", "left_anti"
    )
    return union_by_name(
        [F.broadcast(site).join(site_reports, "postal"), unmatched_site]
    )


def release_effect(
    sites: DataFrame, reports: DataFrame, window_days: int = 365
) -> DataFrame:
    """Count cases at released sites per sector, within ``window_days`` before and after each site's first release."""
    released_sites = sites.filter(F.col("release_date").isNotNull())
    # Pre-aggregate to limit join skew: even a high-volume postal code has at most one row per day.
    daily_counts = (
        current_cases(reports, "postal", "onset_date")
        .groupBy("postal", "onset_date")
        .count()
    )
    counts_with_offset = daily_counts.join(released_sites, "postal").select(
        "sector_id", "count", F.datediff("onset_date", "release_date").alias("day")
    )

    def sum_cases_between(start_day: int, end_day: int) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("day").between(start_day, end_day), F.col("count")))
        )

    return (
        union_by_name(
            [
                released_sites.select("sector_id", "postal", "total_dwelling"),
                counts_with_offset,
            ]
        )
        .groupBy("sector_id")
        .agg(
            F.count("postal").alias("sites"),
            zero_if_null(F.sum("total_dwelling")).alias("dwellings"),
            sum_cases_between(-window_days, -1).alias("cases_before"),
            sum_cases_between(0, window_days - 1).alias("cases_after"),
        )
    )


def workbook_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site sheet of every readable input workbook as typed rows."""
    return scan_workbooks(
        Warehouse.scratch(spark), read_table(spark, data_dir, "release_workbooks")
    )


def ingest_release_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input workbooks and return the table of released sites."""
    warehouse = Warehouse.scratch(spark)
    return warehouse.read(
        load_release_sites(
            warehouse, read_table(spark, data_dir, "release_workbooks")
        ).table
    )


def ingest_sites_with_unreleased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input workbooks and return the site table, including sites with no release yet."""
    warehouse = Warehouse.scratch(spark)
    report = load_release_sites(
        warehouse,
        read_table(spark, data_dir, "release_workbooks"),
        keep_unreleased=True,
    )
    return warehouse.read(report.table)


def release_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load of each workbook into a copy of the site table and return per-workbook row counts."""
    warehouse = Warehouse.scratch(spark)
    KeyedTable(warehouse, "site_release", schemas.SITE_RELEASE).insert_new(
        read_table(spark, data_dir, "site_release")
    )
    return load_sites_strictly(
        warehouse, read_table(spark, data_dir, "release_workbooks")
    )


def site_lookup(
    spark: SparkSession, data_dir: str, postal: int | None = None
) -> DataFrame:
    """Return one release site and its case reports, defaulting to the site with the lowest postal code."""
    sites = read_table(spark, data_dir, "site_release")
    if postal is None:
        postal = sites.agg(F.min("postal")).first()[0]
    return look_up_site(sites, read_table(spark, data_dir, "case_reports"), postal)


def cases_around_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per sector in the year before and the year after each site's first release."""
    return release_effect(
        read_table(spark, data_dir, "site_release"),
        read_table(spark, data_dir, "case_reports"),
    )
