"""Streaming jobs for case reports and weekly strain counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fevercast import schemas
from fevercast.features.cases import REPORT_ORDER, filter_identified_reports
from fevercast.features.weeks import DISTRICT_KEYS
from fevercast.functions.dates import week_start
from fevercast.schemas import TableSpec
from fevercast.sinks.keyed import KeyedTable
from fevercast.sinks.versioned import VersionedTable
from fevercast.sinks.warehouse import Warehouse
from fevercast.streaming.runner import merge_by_sum, start
from fevercast.streaming.state import track_dominant_strains, track_first_row_changes

LATE_AFTER_DAYS = 14

DAILY_CASES = TableSpec(
    "Cases per district and onset date, each counted by its first report",
    {
        "district_id": schemas.DISTRICT_ID,
        "onset_date": schemas.CASES.columns["onset_date"],
        "ncases": ("bigint", "Cases"),
        "late_cases": (
            "bigint",
            f"Those first reported more than {LATE_AFTER_DAYS} days after the onset",
        ),
    },
    key=("district_id", "onset_date"),
)
RELEASE_STATUS_COUNTS = TableSpec(
    "Case reports per onset week, by the state of mosquito releases at the patient's address",
    {
        "week_start": schemas.WEEK_START,
        "site_status": (
            "string",
            "unlisted, never_released, before_release or released",
        ),
        "reports": ("bigint", "Reports, repeated ones included"),
    },
    key=("week_start", "site_status"),
)
CURRENT_STRAINS = TableSpec(
    "Each district's dominant strains in its latest week",
    {
        "district_id": schemas.DISTRICT_ID,
        "last_week": schemas.WEEK_START,
        "strains": ("array<int>", "Codes of the dominant strains, ascending"),
        "days_since_switch": (
            "int",
            "Seven for each earlier reported week of their run",
        ),
    },
    key=DISTRICT_KEYS,
)


def maintain_daily_cases(
    warehouse: Warehouse,
    reports: DataFrame,
    table: str = "daily_cases",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily case counts, deduplicating each case to its first report.

    If an earlier report arrives out of order, the case is reassigned to that report's onset date. The state store holds
    each case's first report, and a batch updates only the affected cases and dates.
    """
    target = VersionedTable(warehouse, table, DAILY_CASES, shown="ncases > 0")

    def merge_batch(changes: DataFrame, label: str) -> None:
        aggregations = [
            F.sum("sign").alias("ncases"),
            F.sum(F.col("sign") * F.col("late")).alias("late_cases"),
        ]
        daily_deltas = (
            changes.dropna(subset="onset_date")
            .groupBy(*DAILY_CASES.key)
            .agg(*aggregations)
        )
        target.merge(
            daily_deltas, merge_by_sum(DAILY_CASES.key, "ncases", "late_cases"), label
        )

    received_at, report_id = map(F.col, REPORT_ORDER)
    received_micros = F.timestamp_diff(
        "MICROSECOND",
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
        received_at.cast("timestamp_ntz"),
    )
    is_late = F.datediff(F.to_date(received_at), "onset_date") > LATE_AFTER_DAYS
    flagged = filter_identified_reports(reports).withColumn("late", is_late.cast("int"))
    changes = track_first_row_changes(
        flagged, "case_id", [received_micros, report_id], *DAILY_CASES.key, "late"
    )
    return start(warehouse, target, changes, merge_batch, interval, stateful=True)


def count_reports_by_release_status(reports: DataFrame, sites: DataFrame) -> DataFrame:
    """Count reports by onset week and release status at their address, excluding those with no onset date."""
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("release_date").isNull(), "never_released")
        .when(F.col("onset_date") < F.col("release_date"), "before_release")
        .otherwise("released")
    )
    # Pre-aggregate to one row per address and day to limit join skew from addresses with many reports.
    daily_counts = (
        reports.dropna(subset="onset_date").groupBy("postal", "onset_date").count()
    )
    with_sites = daily_counts.join(
        sites.select("postal", "release_date", F.lit(True).alias("listed")),
        "postal",
        "left",
    )
    grouped = with_sites.groupBy(
        week_start("onset_date").alias("week_start"), status.alias("site_status")
    )
    return grouped.agg(F.sum("count").alias("reports"))


def maintain_release_status_counts(
    warehouse: Warehouse,
    reports: DataFrame,
    sites: DataFrame,
    table: str = "release_status_counts",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`count_reports_by_release_status` results for a stream of reports and a static sites table."""
    target = KeyedTable(warehouse, table, RELEASE_STATUS_COUNTS)

    def merge_batch(batch: DataFrame, label: str) -> None:
        target.merge(
            count_reports_by_release_status(batch, sites),
            merge_by_sum(RELEASE_STATUS_COUNTS.key, "reports"),
            label,
        )

    return start(
        warehouse, target, reports.select("postal", "onset_date"), merge_batch, interval
    )


def maintain_dominant_strains(
    warehouse: Warehouse,
    strain_weeks: DataFrame,
    table: str = "current_strains",
    interval: str | None = None,
) -> StreamingQuery:
    """Track each district's dominant strains and days since the last switch. A batch upserts only its own districts."""
    target = VersionedTable(warehouse, table, CURRENT_STRAINS)
    updates = track_dominant_strains(strain_weeks, DISTRICT_KEYS)
    return start(warehouse, target, updates, target.upsert, interval, stateful=True)
