"""Tests for the monthly workbook refresh, where each run builds on the history version from the previous run."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termtide.schema import DIMS, HISTORY_HEADERS
from termtide.sinks.outputs import Outputs
from termtide.sources.tables import table_path
from termtide.streaming.queries import stream_workbook_drops
from termtide.workbooks import monthly, queries
from termtide.workbooks.folders import AccountFiles
from tests import brute_force
from tests.compare import assert_rows_equal, rows_of
from tests.scenario import (
    Scenario,
    current_version_dir,
    read_current_histories,
    snapshot_files,
    build_workbook,
    write_files,
)


def make_history_row(keyword: str, month: str, volume: int, *extra_cells) -> list:
    defaults = {
        "bank": "A",
        "segment": "Affluent",
        "keywords_grouping": "Generic",
        "country": "SG",
        "language": "xx",
    }
    return [
        *({**defaults, "keywords": keyword}.get(name, "-") for name in DIMS),
        month,
        2021,
        None,
        volume,
        *extra_cells,
    ]


def write_account_folder(
    folder: Path,
    drop_id: int,
    month: str,
    history: list[list],
    keywords=("gold", "Null"),
) -> str:
    """Write an account folder with a single drop, as if earlier drops had been archived."""
    scenario = (
        Scenario()
        .track("SG", *keywords)
        .primary(drop_id, "SG", [("gold", drop_id)], f"{month} 2021")
    )
    files = {
        **scenario.account_files("acme"),
        "acme/history.xlsx": build_workbook({"Main": history}),
    }
    return write_files(folder / f"{drop_id}", files)


def run_refresh(spark, folder: str, output_dir: str, capacity: int = 3):
    return monthly.refresh_accounts(
        AccountFiles.read(spark, folder), Outputs(spark, output_dir), capacity=capacity
    )


def read_current_sheet(output_dir: str) -> brute_force.Sheet:
    (sheet,) = brute_force.read_sheets(
        read_current_histories(output_dir)["acme/history.xlsx"]
    )
    return sheet


OCTOBER_ROWS = [
    HISTORY_HEADERS,
    *[make_history_row(f"old {i}", "Oct", 1) for i in range(3)],
]


def test_every_job_reads_all_parts_of_split_history(spark, tmp_path, out):
    first_rows = rows_of(
        run_refresh(spark, write_account_folder(tmp_path, 1, "Nov", OCTOBER_ROWS), out)
    )
    folder = write_account_folder(tmp_path, 2, "Dec", OCTOBER_ROWS)
    second_rows = rows_of(run_refresh(spark, folder, out))
    assert (len(first_rows), len(second_rows), len(read_current_histories(out))) == (
        5,
        7,
        3,
    ) and set(first_rows) < set(second_rows)

    parts = read_current_histories(out)
    folder = write_files(
        Path(write_account_folder(tmp_path, 3, "Oct", OCTOBER_ROWS, ["old 2", "new"])),
        parts,
    )
    assert queries.import_history_workbooks(spark, folder).count() == 7
    assert_rows_equal(
        stream_workbook_drops(spark, folder, str(tmp_path / "stream")),
        [("new",)],
        "keywords",
    )
    # Simulate a corrupt part and a gap in the part numbers.
    write_files(
        Path(folder),
        {
            "acme/history (3).xlsx": b"cut",
            "acme/history (5).xlsx": parts["acme/history.xlsx"],
        },
    )
    expected_errors = [
        ("acme/history (3).xlsx", "unreadable"),
        ("acme/history (4).xlsx", "absent"),
    ]
    assert_rows_equal(
        queries.validate_workbooks(spark, folder), expected_errors, "path", "fault"
    )


def test_refresh_merges_source_edits_and_skips_account_with_corrupt_version(
    spark, tmp_path, out
):
    run_refresh(spark, write_account_folder(tmp_path, 1, "Nov", OCTOBER_ROWS), out)
    folder = write_account_folder(
        tmp_path, 2, "Dec", [HISTORY_HEADERS, make_history_row("gold", "Nov", 9)]
    )
    refreshed_df = run_refresh(spark, folder, out)
    assert refreshed_df.count() == 7
    assert_rows_equal(
        refreshed_df.filter("keywords = 'gold'"),
        [("Nov", 9), ("Dec", 2)],
        "month",
        "search_volume",
    )

    version_dir = current_version_dir(out, "acme")
    # Simulate a corrupt part.
    write_files(version_dir, {"history (2).xlsx": b"cut off"})
    assert (
        run_refresh(spark, folder, out).isEmpty()
        and current_version_dir(out, "acme") == version_dir
    )
    expected_error = (
        f"histories/acme/{version_dir.name}/history (2).xlsx",
        "unreadable",
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/reports/workbook_faults"),
        [expected_error],
        "path",
        "fault",
    )


def test_preserves_extra_columns_including_those_added_between_runs(
    spark, tmp_path, out
):
    header = [*HISTORY_HEADERS, "Owner", None, "row_no", "Owner"]
    history = [header, make_history_row("z", "Oct", 4, "007", "x", 1.5, "N/A")]
    extra_columns = ["Owner", "row_no", "Owner"]
    report_df = queries.roll_history_workbooks(
        spark, write_account_folder(tmp_path, 1, "Nov", history), out
    )
    assert rows_of(report_df) == [("acme", "001", 3, 2, 1, 5, extra_columns, 2)]

    sheet = read_current_sheet(out)
    edited_rows = [
        ["Checked", *sheet.header],
        *[["yes", *cells] for cells in sheet.rows.values()],
    ]
    write_files(
        current_version_dir(out, "acme"),
        {"history.xlsx": build_workbook({"Keywords": edited_rows})},
    )
    for expected_added in (2, 0):
        report_df = queries.roll_history_workbooks(
            spark, write_account_folder(tmp_path, 2, "Dec", history), out
        )
        assert rows_of(report_df) == [
            ("acme", "002", 5, expected_added, 2, 7, ["Checked", *extra_columns], 5)
        ]
    sheet = read_current_sheet(out)
    assert (sheet.name, sheet.header) == (
        "Keywords",
        [*HISTORY_HEADERS, "Checked", *extra_columns],
    )
    assert sheet.rows[6][15:] == ["yes", "007", "1.5", "N/A"]


def read_current_values(output_dir: str) -> list[list]:
    return brute_force.sheet_values(
        read_current_histories(output_dir)["acme/history.xlsx"]
    )


def overwrite_current_version(output_dir: str, rows: list[list]) -> None:
    write_files(
        current_version_dir(output_dir, "acme"),
        {"history.xlsx": build_workbook({"Keywords": rows})},
    )


@pytest.mark.parametrize(
    "job", [queries.roll_history_workbooks, queries.refresh_history_from_workbooks]
)
def test_edits_to_current_version_and_source_history_merge_per_cell(
    spark, tmp_path, out, job
):
    source_rows = [
        [*HISTORY_HEADERS, "Note"],
        *[make_history_row(keyword, "Oct", 1, "old") for keyword in "abc"],
    ]
    job(spark, write_account_folder(tmp_path, 1, "Nov", source_rows, ["gold"]), out)
    header, a, b, c, gold = read_current_values(out)
    a[14], b[15], c[14:] = 10, "by the desk", [30, "by the desk"]
    overwrite_current_version(
        out,
        [
            [*header, "Owner"],
            *[[*row, f"owner of {row[8]}"] for row in (a, b, c, gold)],
        ],
    )

    seen_date = date(2021, 12, 24)
    source_rows = [
        [*HISTORY_HEADERS, "Seen", "Note"],
        make_history_row("a", "Oct", 1, seen_date, None),
        make_history_row("b", "Oct", 2, "42", "old"),
        make_history_row("c", "Oct", 3, 42, "by the client"),
        make_history_row("gold", "Nov", 9, True),
        make_history_row("z", "Oct", 5),
    ]
    folder = write_account_folder(tmp_path, 1, "Nov", source_rows, ["gold"])
    write_files(
        Path(folder),
        {"acme/history.xlsx": build_workbook({"Main": source_rows}, date1904=True)},
    )
    job(spark, folder, out)
    assert [[row[8], *row[14:]] for row in read_current_values(out)] == [
        ["Keywords", "Search Volume", "Note", "Owner", "Seen"],
        ["a", 10, None, "owner of a", seen_date],
        ["b", 2, "by the desk", "owner of b", "42"],
        ["c", 3, "by the client", "owner of c", 42],
        ["gold", 9, None, "owner of gold", True],
        ["z", 5, None, None, None],
    ]
    conflicts = [
        ("c", "search_volume", "1", "3", "30"),
        ("c", "Note", "old", "by the client", "by the desk"),
    ]
    conflicts.append(("gold", "search_volume", None, "9", "1"))
    report_df = spark.read.parquet(f"{out}/reports/account_edit_conflicts")
    assert_rows_equal(
        report_df, conflicts, "keywords", "column", "base", "edited", "stored"
    )


def test_already_processed_drop_is_not_reapplied(spark, tmp_path, out):
    scenario = (
        Scenario()
        .track("SG", "gold", "plan")
        .primary(1, "SG", [("gold", 1), ("plan", 1)])
    )
    folder = write_files(tmp_path / "in", scenario.account_files("acme"))
    queries.roll_history_workbooks(spark, folder, out)
    overwrite_current_version(out, read_current_values(out)[:-1])
    files_before = snapshot_files(f"{out}/histories")
    assert rows_of(
        queries.roll_history_workbooks(spark, folder, out), "drop_name", "added"
    ) == [("001", 0)]
    assert snapshot_files(f"{out}/histories") == files_before

    write_files(
        tmp_path / "in",
        scenario.primary(2, "SG", [("gold", 2)], "Dec 2021").account_files("acme"),
    )
    report_df = queries.roll_history_workbooks(spark, folder, out)
    assert_rows_equal(
        report_df, [("001", 1, 0), ("002", 3, 2)], "drop_name", "row_count", "added"
    )
    assert current_version_dir(out, "acme").name.startswith("000002")


def test_roll_history_workbooks_matches_brute_force(spark, input_dir):
    files = {
        row["path"]: row["content"]
        for row in pq.read_table(table_path(input_dir, "workbooks")).to_pylist()
    }
    expected = []
    for account in filter(
        lambda account: account.complete, brute_force.accounts(files)
    ):
        sheet, history_rows, additions = (
            account.history_sheet,
            account.history().values(),
            list(account.additions()),
        )
        extra_columns = {
            index: header
            for index, header in enumerate(sheet.header)
            if header and header not in HISTORY_HEADERS
        }
        extra_cell_count = sum(
            brute_force.get_cell(sheet.rows[row_no], index) is not None
            for row_no, *_ in history_rows
            for index in extra_columns
        )
        invalid_drops = {path.split("/")[2] for path, _ in account.faults()}
        for drop in {drop for drop, _, _ in account.feeds} - invalid_drops:
            volumes = [row[2] for row in history_rows] + [
                row[-3] for row in additions if row[-2] <= drop
            ]
            non_null = [volume for volume in volumes if volume is not None]
            addition_drops = [row[-2] for row in additions]
            metrics = (
                len(volumes),
                addition_drops.count(drop),
                len(volumes) - len(non_null),
                sum(non_null) if non_null else None,
            )
            expected.append(
                (
                    account.name,
                    drop,
                    *metrics,
                    list(extra_columns.values()),
                    extra_cell_count,
                )
            )
    assert_rows_equal(queries.roll_history_workbooks(spark, input_dir), expected)
