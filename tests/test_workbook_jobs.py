"""Tests comparing the workbook jobs with a brute-force reference implementation on the same files."""

from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termtide.operators.drops import FaultyDropError
from termtide.schema import HISTORY_KEY
from termtide.sources.tables import table_path
from termtide.workbooks import queries
from tests import brute_force
from tests.compare import assert_rows_equal, rows_of
from tests.scenario import Scenario, read_current_histories, snapshot_files, write_files


@pytest.fixture(scope="module")
def files(input_dir) -> dict[str, bytes]:
    return {
        row["path"]: row["content"]
        for row in pq.read_table(table_path(input_dir, "workbooks")).to_pylist()
    }


@pytest.fixture(scope="module")
def accounts(files) -> list[brute_force.Account]:
    return brute_force.accounts(files)


def read_reported_faults(spark, out: str) -> set[tuple]:
    return set(
        rows_of(spark.read.parquet(f"{out}/reports/workbook_faults"), "path", "fault")
    )


@pytest.mark.parametrize("as_folders", [False, True])
def test_discovers_feed_files_in_table_and_folders(
    spark, input_dir, files, accounts, tmp_path, as_folders
):
    expected = [
        (
            path,
            account.name,
            drop,
            feed,
            market,
            len(files[path]),
            (drop, other_feed, market) in account.feeds,
        )
        for account in accounts
        for (drop, feed, market), path in account.feeds.items()
        for other_feed in {"primary", "secondary"} - {feed}
    ]
    assert_rows_equal(
        queries.scan_feed_files(
            spark, write_files(tmp_path, files) if as_folders else input_dir
        ),
        expected,
    )


def test_scan_first_sheet(spark, input_dir, accounts, out):
    workbooks = {
        path: sheets
        for account in accounts
        for path, sheets in account.books.items()
        if path in account.feeds.values() or path == f"{account.name}/history.xlsx"
    }
    expected = [
        (path, row_no, sheets[0].name, sheets[0].header, cells)
        for path, sheets in workbooks.items()
        if sheets
        for row_no, cells in sheets[0].rows.items() or [(None, None)]
    ]
    assert_rows_equal(queries.scan_first_sheet(spark, input_dir, out), expected)
    assert {
        (path, "unreadable") for path, sheets in workbooks.items() if not sheets
    } <= read_reported_faults(spark, out)


def test_scan_all_sheets(spark, input_dir, accounts, out):
    expected = []
    for account in accounts:
        for sheet_index, sheet in enumerate(account.catalog.values()):
            sheet_key, headers = (f"{account.name}/catalog.xlsx", sheet_index), dict(
                enumerate(sheet.header)
            )
            expected += [
                (*sheet_key, row_no, position, sheet.name, headers.get(position), value)
                for row_no, cells in sheet.rows.items()
                for position, value in enumerate(cells)
                if value
            ] or [(*sheet_key, None, None, sheet.name, None, None)]
    assert_rows_equal(queries.scan_all_sheets(spark, input_dir, out), expected)


def test_scan_named_sheet(spark, input_dir, accounts):
    expected = []
    for path, sheets in [
        (path, account.books[path])
        for account in accounts
        for path in account.feeds.values()
    ]:
        expected += [
            (path, row_no, "ok", sheet_index, sheet.header, cells)
            for sheet_index, sheet in enumerate(sheets or [])
            if sheet.name == "Keywords"
            for row_no, cells in sheet.rows.items() or [(None, None)]
        ] or [
            (
                path,
                None,
                "no_keywords_sheet" if sheets else "unreadable",
                None,
                None,
                None,
            )
        ]
    assert_rows_equal(queries.scan_named_sheet(spark, input_dir), expected)


def test_validation_reports_every_fault_with_its_path(spark, input_dir, accounts):
    actual = rows_of(queries.validate_workbooks(spark, input_dir))
    expected = [
        (*fault, account.name) for account in accounts for fault in account.faults()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert all(message.startswith(f"{path} ") for path, _, _, message in actual)


def test_feed_import(spark, input_dir, accounts, out):
    expected = [
        (account.name, drop, market, *row, brute_force.period(header)[2])
        for account in accounts
        for drop, market, header, _, rows in account.deliveries()
        for row in rows
    ]
    assert_rows_equal(
        queries.import_feed_workbooks(spark, input_dir, out).drop("feed", "row_no"),
        expected,
    )


def test_catalog_import(spark, input_dir, accounts, out):
    expected = [
        (a.name, market, row_no, *dims)
        for a in accounts
        for market, row_no, dims in a.entries()
    ]
    for _ in range(2):
        assert_rows_equal(
            queries.import_catalog_workbooks(spark, input_dir, out), expected
        )


def test_history_import(spark, input_dir, accounts, out):
    expected = [
        (a.name, row_no, *key, *rest)
        for a in accounts
        for key, (row_no, *rest) in a.history().items()
    ]
    for _ in range(2):
        assert_rows_equal(
            queries.import_history_workbooks(spark, input_dir, out), expected
        )


def test_merged_workbooks_match_returned_rows(spark, input_dir, accounts, out):
    expected = [row for account in accounts for row in account.merged_lines()]
    assert_rows_equal(queries.merge_feed_workbooks(spark, input_dir, out), expected)

    workbooks = {
        path: brute_force.read_sheets(content)
        for path, content in snapshot_files(f"{out}/merged").items()
    }
    assert {
        path: [(sheet.name, sheet.header) for sheet in sheets]
        for path, sheets in workbooks.items()
    } == {
        f"{account.name}/{drop}/{market}.xlsx": [(market, ["Keywords", header[13]])]
        for account in accounts
        for drop, market, header, _, _ in account.deliveries()
    }
    for account, drop, market, line_no, keyword, volume, _ in expected:
        cells = workbooks[f"{account}/{drop}/{market}.xlsx"][0].rows.get(
            line_no + 1, []
        )
        assert (
            brute_force.get_cell(cells, 0),
            brute_force.volume(brute_force.get_cell(cells, 1)),
        ) == (keyword, volume)


def test_refresh_reads_and_writes_account_folders(
    spark, files, accounts, tmp_path, out
):
    folder = write_files(tmp_path / "accounts", files)
    result = queries.refresh_history_from_workbooks(spark, folder, out)

    assert_rows_equal(
        result, [row for account in accounts for row in account.refreshed()]
    )
    assert read_reported_faults(spark, out) == {
        fault for account in accounts for fault in account.faults()
    }
    assert set(read_current_histories(out)) == {
        f"{a.name}/history.xlsx" for a in accounts if a.complete
    }
    assert len(snapshot_files(f"{out}/histories")) == len(read_current_histories(out))
    assert snapshot_files(folder) == files


def test_history_refresh_is_idempotent(spark, tmp_path, out):
    scenario = (
        Scenario()
        .track("SG", "gold", "plan", None)
        .primary(1, "SG", [("Gold", 5), (None, 6)])
    )
    scenario.history(
        "SG", "gold", "Oct", 2021, 4, date=datetime(2021, 10, 1, 9), note="checked"
    )
    folder = write_files(tmp_path / "accounts", scenario.account_files("acme"))
    first_run_rows = rows_of(queries.refresh_history_from_workbooks(spark, folder, out))
    write_files(Path(folder), read_current_histories(out))
    assert len(first_run_rows) == 4
    assert_rows_equal(
        queries.refresh_history_from_workbooks(spark, folder, out), first_run_rows
    )


def test_strict_refresh_raises_on_faulty_drop_without_writing(spark, tmp_path, out):
    folder = write_files(
        tmp_path / "accounts",
        Scenario().track("SG", "a").primary(1, "HK").account_files("acme"),
    )
    with pytest.raises(FaultyDropError, match="acme/drops/001/primary/HK.xlsx"):
        queries.refresh_history_from_workbooks(spark, folder, out, strict=True)
    assert not Path(out).exists()


def expected_exports(input_dir: str, max_rows_per_file: int) -> list[tuple]:
    history = sorted(
        pq.read_table(table_path(input_dir, "volume_history")).to_pylist(),
        key=lambda row: row["row_no"],
    )
    latest_by_key = {
        tuple((row[name] is not None, row[name]) for name in HISTORY_KEY): row
        for row in history
    }
    partitions = defaultdict(list)
    for _, row in sorted(latest_by_key.items()):
        partitions[row["country"], row["year"], row["month"]].append(row)
    manifest = []
    for partition_key, rows in partitions.items():
        for file_no, start in enumerate(range(0, len(rows), max_rows_per_file), 1):
            volumes = [
                row["search_volume"] for row in rows[start : start + max_rows_per_file]
            ]
            non_null = [volume for volume in volumes if volume is not None]
            stats = (
                len(volumes),
                len(volumes) - len(non_null),
                sum(non_null) if non_null else None,
            )
            manifest.append(
                (*partition_key, file_no, *stats, rows[start]["keywords"] or None)
            )
    return manifest
