"""Load jobs for case data: map layers, case reports and their corrections, weekly strain counts and population."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fevercast import schemas
from fevercast.features.cases import (
    REPORT_ORDER,
    strain_counts_by_week,
    aggregate_yearly_population,
)
from fevercast.functions.codes import cluster_number
from fevercast.functions.parsing import (
    file_name,
    is_number_list,
    parse_digits,
    parse_number_list,
    parse_whole_number,
)
from fevercast.functions.values import first_matching_label
from fevercast.operators.frames import create_local_df
from fevercast.operators.keys import first_per_key, last_per_key
from fevercast.runtime import cached, run_concurrently
from fevercast.schemas import TableSpec
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.quarantine import LoadReport, filter_accepted, quarantine
from fevercast.sinks.versioned import VersionedTable
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.files import Delivery
from fevercast.sources.layers import (
    parse_attribute_date,
    open_layers,
    read_layers,
    find_unreadable_layers,
)
from fevercast.sources.stored import read_table

# DBF attribute files of the map layers and their field-to-column mappings.
CASE_LAYER = "DF_Cases.dbf"
CASE_FIELDS = {
    "CASE_ID": "case_id",
    "CLUSTER_ID": "cluster_id",
    "NEA_ONSET_": "onset_date",
    "SEROTYPE": "serotype",
    "RESIDENTIA": "residential",
    "POSTAL": "postal",
}
CLUSTER_LAYERS = {
    "confirmed": "Confirmed_Cluster.dbf",
    "active": "Cluster_Locallities_Active.dbf",
}
CLUSTER_FIELDS = {
    "CLUSTER_ID": "cluster_id",
    "LOCALITY": "locality",
    "SIZE_": "cluster_size",
}
MAX_TEXT_LENGTH = 20
RECORD_ID = ("file_path", "record_no")

REPORT_ID = ("bigint", "Report")
REJECTED_RECORDS = TableSpec(
    "Map layers and records that could not be loaded",
    {
        "file_path": schemas.FILE_PATH,
        "record_no": (
            "int",
            "Position in the file; null if the whole file is unreadable",
        ),
        "record": ("string", "The record as delivered"),
        "reason": schemas.REASON,
    },
    key=RECORD_ID,
)
REJECTED_REPORTS = TableSpec(
    "Case reports that could not be merged",
    {
        "report_id": REPORT_ID,
        "case_id": ("string", "Case, as reported"),
        "serotype": ("string", "Serotypes, as reported"),
        "reason": schemas.REASON,
    },
    key=("report_id",),
    bucket_columns=("report_id",),
)
_REPORTED_CASE = schemas.CASES.with_columns(
    "Every accepted case report",
    report_id=REPORT_ID,
    district_id=schemas.DISTRICT_ID,
    received_at=schemas.RECEIVED_AT,
)
REPORT_HISTORY = replace(
    _REPORTED_CASE,
    key=("case_id", *REPORT_ORDER),
    date_column=None,
    bucket_columns=("case_id",),
)
CURRENT_CASES = _REPORTED_CASE.with_columns(
    "Each case as its latest report describes it",
    reports=("bigint", "Accepted reports of the case"),
)
STRAIN_COUNTS = TableSpec(
    "Weekly cases per district and strain, counted from the line list",
    {
        "district_id": schemas.DISTRICT_ID,
        "week_date": schemas.WEEK_START,
        "serotype_strain": (
            "string",
            "D1 to D4; null if no case of the week was typed",
        ),
        "serotype_count": ("bigint", "Cases with the strain"),
        "cases_total": ("bigint", "All cases of the district and week"),
        "cases_serotyped": ("bigint", "Those among them that have a strain"),
    },
    key=("district_id", "week_date", "serotype_strain"),
)


def _case_validation_rules() -> dict[str, Column]:
    return {
        "no case_id": F.col("case_id").isNull() | (F.col("case_id") == ""),
        f"case_id over {MAX_TEXT_LENGTH} characters": F.length("case_id")
        > MAX_TEXT_LENGTH,
        "malformed serotype": ~is_number_list(F.col("serotype")),
    }


def _parse_case_codes(cases: DataFrame) -> DataFrame:
    return cases.withColumns(
        {
            "cluster_id": cluster_number(F.col("cluster_id")),
            "serotype": parse_number_list(F.col("serotype")),
        }
    )


def load_cases(
    warehouse: Warehouse, delivery: Delivery, table: str = "cases"
) -> LoadReport:
    """Load the case layers under a directory, deduplicating cases by lowest file path, then lowest record number."""
    files = open_layers(warehouse.spark, delivery, [CASE_LAYER])
    rules = _case_validation_rules() | {
        f"residential over {MAX_TEXT_LENGTH} characters": F.length("residential")
        > MAX_TEXT_LENGTH
    }
    validated = read_layers(files, CASE_FIELDS).withColumn(
        "reason", F.coalesce("reason", first_matching_label(rules))
    )
    parsed = _parse_case_codes(filter_accepted(validated).drop("record")).withColumns(
        {
            "onset_date": parse_attribute_date(F.col("onset_date")),
            "postal": parse_digits(F.col("postal")),
        }
    )
    target = KeyedTable(warehouse, table, schemas.CASES)
    with cached(validated):
        result, rejected_rows = run_concurrently(
            warehouse.spark,
            lambda: target.insert_new(first_per_key(parsed, ["case_id"], RECORD_ID)),
            lambda: quarantine(validated, warehouse, table, REJECTED_RECORDS),
        )
    return LoadReport(target.name, result.rows, result.skipped, rejected_rows)


def scan_cluster_layers(
    warehouse: Warehouse,
    delivery: Delivery,
    layers: Mapping[str, str] = CLUSTER_LAYERS,
    name: str = "cluster_layers",
) -> DataFrame:
    """Read the cluster layer records under a directory, quarantining unreadable files in ``<name>_rejected``.

    ``layers`` maps each layer label to its file name.
    """
    layer = first_matching_label(
        {label: file_name("file_path") == file for label, file in layers.items()}
    )
    files = open_layers(warehouse.spark, delivery, list(layers.values()))
    quarantine(find_unreadable_layers(files), warehouse, name, REJECTED_RECORDS)
    cluster_size = parse_whole_number(F.col("cluster_size")).alias("cluster_size")
    records = filter_accepted(read_layers(files, CLUSTER_FIELDS))
    return records.select(
        *RECORD_ID, layer.alias("layer"), "cluster_id", "locality", cluster_size
    )


def merge_case_reports(
    warehouse: Warehouse, reports: DataFrame, table: str = "current_cases"
) -> LoadReport:
    """Upsert a batch of case reports, including duplicates and corrections, into the current-state table.

    Accepted reports are inserted into ``<table>_history``, and the affected cases are recomputed from it. Batches can
    therefore overlap, be replayed or arrive out of order, and an older report never overwrites a newer one. A batch of
    up to a few thousand cases reads only the pages that contain them and writes only changed rows.
    """
    history = KeyedTable(warehouse, f"{table}_history", REPORT_HISTORY)
    current = VersionedTable(warehouse, table, CURRENT_CASES)
    projected = reports.select(
        *[name for name in reports.columns if name.lower() in REPORT_HISTORY.columns]
    )
    with cached(
        projected.withColumn("reason", first_matching_label(_case_validation_rules()))
    ) as validated:
        # Materialize the cache first. Otherwise both concurrent jobs would read the batch, on different executors.
        validated.select("reason").write.format("noop").mode("append").save()
        result, rejected_rows = run_concurrently(
            warehouse.spark,
            lambda: history.insert_new(_parse_case_codes(filter_accepted(validated))),
            lambda: quarantine(validated, warehouse, table, REJECTED_REPORTS),
        )
        # Skip the lookup if the history contains only this batch, since there are no other cases to filter out.
        affected_history = (
            history.read(result.parts)
            if history.parts() == result.parts
            else history.lookup(filter_accepted(validated))
        )
    current.upsert(
        last_per_key(
            affected_history, ["case_id"], REPORT_ORDER, F.count("*").alias("reports")
        )
    )
    return LoadReport(current.name, result.rows, result.skipped, rejected_rows)


def batch_by_arrival_time(reports: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of reports into batches covering equal ``received_at`` intervals."""
    start, end = reports.agg(F.min("received_at"), F.max("received_at")).first()
    for batch_no in range(1, num_batches if start else 0):
        cutoff = F.lit(
            (start + (end - start) * batch_no / num_batches).isoformat()
        ).cast("timestamp_ntz")
        yield reports.filter(F.col("received_at") < cutoff)
        reports = reports.filter(F.col("received_at") >= cutoff)
    yield reports


def publish_strain_counts(
    warehouse: Warehouse, reports: DataFrame, table: str = "strain_weeks"
) -> int:
    """Rebuild the weekly strain counts from the full line list, since a correction can move a case to any week."""
    return warehouse.publish(strain_counts_by_week(reports), table, STRAIN_COUNTS)


def store_population(
    warehouse: Warehouse,
    populations: DataFrame | Iterable[tuple[int, int]],
    table: str = "population",
) -> LoadReport:
    """Insert national populations from a DataFrame or ``(year, population)`` pairs. Fails on null or duplicate years."""
    if not isinstance(populations, DataFrame):
        populations = create_local_df(
            warehouse.spark, populations, "cal_year int, population bigint"
        )
    target = KeyedTable(warehouse, table, schemas.POPULATION)
    result = target.insert_checked(populations)
    return LoadReport(target.name, result.rows, result.skipped, rejected_rows=0)


def ingest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input case layers and return the parsed line list."""
    warehouse = Warehouse.scratch(spark)
    return warehouse.read(
        load_cases(warehouse, read_table(spark, data_dir, "case_layers")).table
    )


def cluster_layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the confirmed and active cluster layers in the input."""
    return scan_cluster_layers(
        Warehouse.scratch(spark), read_table(spark, data_dir, "case_layers")
    )


def case_reports_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the reports in batches and return the current state of each case."""
    warehouse = Warehouse.scratch(spark)
    for batch in batch_by_arrival_time(
        read_table(spark, data_dir, "case_reports"), num_batches
    ):
        merge_case_reports(warehouse, batch)
    detail_columns = [
        "cluster_id",
        "onset_date",
        "serotype",
        "residential",
        "postal",
        "district_id",
    ]
    return warehouse.read("current_cases").select(
        "case_id", "report_id", *detail_columns, "reports"
    )


def weekly_strain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly strain counts and case totals from the line list and return the published table."""
    warehouse = Warehouse.scratch(spark)
    publish_strain_counts(warehouse, read_table(spark, data_dir, "case_reports"))
    return warehouse.read("strain_weeks")


def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate district populations into national totals and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    report = store_population(
        warehouse,
        aggregate_yearly_population(read_table(spark, data_dir, "district_population")),
    )
    return warehouse.read(report.table)
