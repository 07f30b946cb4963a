"""Tests for workbook and map layer loads against brute-force implementations, and for merging case reports."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from fevercast.operators.keys import KeyViolationError
from fevercast.plans import case_loads, sites
from tests.deliveries import (
    SITE_HEADER,
    make_binary_files_df,
    make_layer,
    parse_layer_records,
    parse_site_sheet,
    read_stored_files,
    table,
    make_workbook,
    write_files,
)
from tests.support import assert_rows_equal, connect_duckdb

DAY = date(2020, 1, 6)


def read_sheets(data_dir, file_names=None):
    files = read_stored_files(data_dir, "release_workbooks")
    sheets = {
        path: parse_site_sheet(files[path])
        for path in files
        if not file_names or path.rpartition("/")[2] in file_names
    }
    return {path: rows for path, rows in sheets.items() if rows is not None}


def group_dwellings_by_site(data_dir, complete):
    """Group non-null dwelling counts by workbook and site, in order of appearance."""
    groups = {}
    for path, rows in read_sheets(
        data_dir, ["hdb.xlsx", "landed.xlsx", "rct.xlsx"]
    ).items():
        groups[path] = {}
        for _, *site, dwellings in rows:
            if None not in (site if complete else site[:1]):
                groups[path].setdefault(tuple(site), []).extend(
                    [] if dwellings is None else [dwellings]
                )
    return groups


def get_expected_sites(data_dir, complete):
    sites_by_postal = {}
    for groups in group_dwellings_by_site(data_dir, complete).values():
        for (postal, premise, sector, release_date), dwellings in groups.items():
            if not complete or (len(sector) <= 10 and len(premise) <= 50):
                total_dwellings = sum(dwellings) if dwellings or complete else None
                sites_by_postal.setdefault(
                    postal, (postal, sector, premise, release_date, total_dwellings)
                )
    return list(sites_by_postal.values())


def get_expected_cases(data_dir):
    def parse_int(text):
        return int(text) if text and text.isdigit() else None

    def parse_date(text):
        try:
            return datetime.strptime(text or "", "%Y%m%d").date()
        except ValueError:
            return None

    cases_by_id = {}
    for path, content in read_stored_files(data_dir, "case_layers").items():
        for _, record in (
            parse_layer_records(content) if path.endswith("/DF_Cases.dbf") else ()
        ):
            case_id = record.get("CASE_ID")
            residence = record.get("RESIDENTIA")
            tokens = record["SEROTYPE"].split(",") if record.get("SEROTYPE") else []
            if (
                case_id
                and max(len(case_id), len(residence or "")) <= 20
                and all(re.fullmatch(r" *\d{1,9} *", t) for t in tokens)
            ):
                cluster_id = parse_int(record.get("CLUSTER_ID")) or None
                onset = parse_date(record.get("NEA_ONSET_"))
                postal = parse_int(record.get("POSTAL"))
                cases_by_id.setdefault(
                    case_id,
                    (
                        case_id,
                        cluster_id,
                        onset,
                        list(map(int, tokens)),
                        residence,
                        postal,
                    ),
                )
    return list(cases_by_id.values())


def test_sheet_scan_matches_reference(spark, data_dir):
    expected = [
        (path, *row) for path, rows in read_sheets(data_dir).items() for row in rows
    ]
    assert_rows_equal(sites.workbook_sheet_scan(spark, data_dir), expected)


def test_released_sites_match_reference(spark, data_dir):
    assert_rows_equal(
        sites.ingest_release_sites(spark, data_dir),
        get_expected_sites(data_dir, complete=True),
    )


def test_all_sites_match_reference(spark, data_dir):
    assert_rows_equal(
        sites.ingest_sites_with_unreleased(spark, data_dir),
        get_expected_sites(data_dir, complete=False),
    )


def test_strict_load_matches_reference(spark, data_dir):
    batches = group_dwellings_by_site(data_dir, complete=True)
    postal_counts = Counter(site[0] for batch in batches.values() for site in batch)
    postal_counts.update(
        postal
        for (postal,) in connect_duckdb(data_dir)
        .sql("SELECT postal FROM site_release")
        .fetchall()
    )
    conflicts = {
        path: sum(postal_counts[site[0]] > 1 for site in batch)
        for path, batch in batches.items()
    }
    expected = [
        (path, len(batches[path]), n, 0 if n else len(batches[path]))
        for path, n in conflicts.items()
    ]
    assert_rows_equal(sites.release_strict_load(spark, data_dir), expected)


def test_case_layers_match_reference(spark, data_dir):
    assert_rows_equal(
        case_loads.ingest_cases(spark, data_dir), get_expected_cases(data_dir)
    )


def test_cluster_layers_match_reference(spark, data_dir):
    labels = {
        "Confirmed_Cluster.dbf": "confirmed",
        "Cluster_Locallities_Active.dbf": "active",
    }
    expected = [
        (
            path,
            record_no,
            label,
            record["CLUSTER_ID"],
            record["LOCALITY"],
            record.get("SIZE_") and int(record["SIZE_"]),
        )
        for path, content in read_stored_files(data_dir, "case_layers").items()
        if (label := labels.get(path.rpartition("/")[2]))
        for record_no, record in parse_layer_records(content)
    ]
    assert_rows_equal(case_loads.cluster_layer_scan(spark, data_dir), expected)


def test_directory_loads_match_reference_and_are_idempotent(
    warehouse, small_dir, tmp_path
):
    write_files(
        tmp_path,
        read_stored_files(small_dir, "release_workbooks")
        | read_stored_files(small_dir, "case_layers"),
    )
    expected_by_loader = {
        sites.load_release_sites: get_expected_sites(small_dir, True),
        case_loads.load_cases: get_expected_cases(small_dir),
    }
    for loader, expected in expected_by_loader.items():
        first_run = loader(warehouse, tmp_path)
        rerun = loader(warehouse, tmp_path)
        assert (first_run.loaded_rows, rerun.loaded_rows) == (len(expected), 0)
        assert_rows_equal(warehouse.read(first_run.table), expected)
        assert (
            warehouse.read(f"{first_run.table}_rejected").count()
            == first_run.rejected_rows
            == rerun.rejected_rows
        )


def test_scans_accept_sheet_and_layer_names_and_report_unreadable_files(
    warehouse, tmp_path
):
    # The lock file and the truncated layer are synthetic test data.
    workbooks = {
        "new.xlsx": make_workbook({"Sites": [SITE_HEADER, [7]]}),
        "~$new.xlsx": b"locked",
    }
    layers = {"a/Old.dbf": make_layer({"SIZE_": 3}, [("12",)]), "b/Old.dbf": b"\x03"}
    sites_df = sites.scan_workbooks(
        warehouse, write_files(tmp_path / "books", workbooks), sheet="Sites"
    )
    clusters_df = case_loads.scan_cluster_layers(
        warehouse, write_files(tmp_path / "layers", layers), {"old": "Old.dbf"}
    )
    assert_rows_equal(sites_df.select("row_no", "postal"), [(2, 7)])
    assert_rows_equal(clusters_df.select("layer", "cluster_size"), [("old", 12)])
    assert (
        warehouse.read("workbooks_rejected").first().file_path.endswith("/~$new.xlsx")
    )
    assert (
        warehouse.read("cluster_layers_rejected")
        .first()
        .file_path.endswith("/b/Old.dbf")
    )


def make_site_workbooks_df(spark, rows_by_path):
    # A value of None produces a synthetic corrupt file.
    contents = [
        b"PK" if rows is None else make_workbook({"Sheet1": [SITE_HEADER, *rows]})
        for rows in rows_by_path.values()
    ]
    return make_binary_files_df(spark, dict(zip(rows_by_path, contents)))


def test_dwellings_are_summed_within_a_workbook_only(spark, warehouse):
    hdb_rows = [[1, "H", "A", DAY, 3], [1, "H", "A", DAY, 4], [2, "H", "A", DAY]]
    hdb_rows += [[3, "H", "A", None, 5], [4, "H", "A" * 11, DAY]]
    workbooks_df = make_site_workbooks_df(
        spark,
        {
            "a/hdb.xlsx": hdb_rows,
            "a/rct.xlsx": [[1, "H", "A", DAY, 50]],
            "b/hdb.xlsx": None,
        },
    )
    sites.load_release_sites(warehouse, workbooks_df)
    assert_rows_equal(
        warehouse.read("site_release"), [(1, "A", "H", DAY, 7), (2, "A", "H", DAY, 0)]
    )
    assert_rows_equal(
        warehouse.read("site_release_conflicts"), [(1, 2, "a/hdb.xlsx", 2)]
    )
    assert_rows_equal(
        warehouse.read("site_release_rejected").select("row_no", "postal"),
        [(5, 3), (6, 4), (None, None)],
    )


def test_strict_load_is_atomic_per_workbook(spark, warehouse):
    def make_workbooks(**postals_by_folder):
        return make_site_workbooks_df(
            spark,
            {
                f"{folder}/hdb.xlsx": [[p, "H", "A", DAY, 1] for p in postals]
                for folder, postals in postals_by_folder.items()
            },
        )

    sites.load_sites_strictly(warehouse, make_workbooks(old=[1]))
    summary_df = sites.load_sites_strictly(
        warehouse, make_workbooks(a=[1, 2], b=[3, 4], c=[4], d=[5, 5], e=[])
    )
    counts = {row.file_path[0]: row[1:] for row in summary_df.collect()}
    assert counts == {
        "a": (2, 1, 0),
        "b": (2, 1, 0),
        "c": (1, 1, 0),
        "d": (1, 0, 1),
        "e": (0, 0, 0),
    }
    assert_rows_equal(
        warehouse.read("site_release").select("postal", "total_dwelling"),
        [(1, 1), (5, 2)],
    )
    conflicts_df = warehouse.read("site_release_rejected").filter(
        "reason = 'postal code is taken'"
    )
    assert_rows_equal(conflicts_df.select("postal"), [(1,), (4,), (4,)])


def test_lookup_returns_site_without_reports(spark):
    sites_df = table(
        spark, "site_release", [(1, "A", "H", DAY, 3), (2, "A", "H", DAY, 4)]
    )
    reports_df = table(spark, "case_reports", [make_report_row(7, "C", "1", day=1)])
    assert_rows_equal(
        sites.look_up_site(sites_df, reports_df, 2),
        [(2, "A", "H", DAY, 4, None, None, None)],
    )
    assert_rows_equal(
        sites.look_up_site(sites_df, reports_df, 1),
        [(1, "A", "H", DAY, 3, 7, "C", DAY)],
    )


def test_invalid_case_records_are_quarantined_with_reason(spark, warehouse):
    records = [("A", "2,", "0"), ("A", "1, 3", "0"), ("", "", "1"), ("B" * 21, "", "1")]
    content = make_layer({"CASE_ID": 24, "SEROTYPE": 8, "CLUSTER_ID": 3}, records)
    case_loads.load_cases(
        warehouse,
        make_binary_files_df(
            spark, {"a/DF_Cases.dbf": content, "b/DF_Cases.dbf": content[:-9]}
        ),
    )
    assert_rows_equal(warehouse.read("cases"), [("A", None, None, [1, 3], None, None)])
    assert dict(
        warehouse.read("cases_rejected").select("record_no", "reason").collect()
    ) == {
        1: "malformed serotype",
        3: "no case_id",
        4: "case_id over 20 characters",
        None: "unreadable layer: records are cut off",
    }


def make_report_row(report_id, case_id, serotype, day, onset=DAY):
    return (
        report_id,
        case_id,
        "0",
        onset,
        serotype,
        None,
        1,
        None,
        1,
        datetime(2021, 1, day),
    )


def test_report_merge_is_order_independent_and_idempotent(spark, warehouse):
    newer = [
        make_report_row(3, "A", "2", day=9, onset=date(2019, 12, 1)),
        make_report_row(4, "A", "pending", day=10),
    ]
    older = [make_report_row(1, "A", "1", day=1), make_report_row(2, "B", None, day=1)]
    for table_name, batches in {
        "forwards": [older, newer],
        "backwards": [newer, older, newer + older],
    }.items():
        for batch in batches:
            case_loads.merge_case_reports(
                warehouse, table(spark, "case_reports", batch), table_name
            )
        merged_df = warehouse.read(table_name).select(
            "case_id", "report_id", "serotype", "reports"
        )
        assert_rows_equal(merged_df, [("A", 3, [2], 2), ("B", 2, [], 1)])
        assert_rows_equal(
            warehouse.read(f"{table_name}_rejected"),
            [(4, "A", "pending", "malformed serotype")],
        )


def test_store_population_is_idempotent_and_validates_keys(warehouse):
    assert [
        case_loads.store_population(warehouse, [(2020, 50), (2021, 51)]).loaded_rows
        for _ in range(2)
    ] == [2, 0]
    for invalid_rows in ([(2022, 1), (2022, 2)], [(None, 1)]):
        with pytest.raises(KeyViolationError):
            case_loads.store_population(warehouse, invalid_rows)
    assert_rows_equal(
        warehouse.read("population"), [(2020, 50, None), (2021, 51, None)]
    )
