"""Tests for manual changes to a history: arbitrary extra columns and edits to exported workbooks."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termtide.plans import queries
from termtide.schema import SHEET_COLUMNS
from tests.brute_force import sheet_values
from tests.compare import rows_of
from tests.scenario import Scenario, build_workbook, write_files

KEYWORD, VOLUME, NOTE = map(SHEET_COLUMNS.index, ("keywords", "search_volume", "note"))
CELLS = ("keywords", "month", "search_volume", "note")
SAMPLE_DATE = date(2021, 12, 24)


def read_export(output_dir: str, month: str) -> tuple[str, list[list]]:
    (file,) = Path(output_dir, "exports").glob(f"*-{month}-*.xlsx")
    return file.name, sheet_values(file.read_bytes())


def write_edited_workbook(folder: Path, name: str, rows: list[list]) -> str:
    return write_files(
        folder, {name: build_workbook({"Keywords": rows}, date1904=True)}
    )


def test_added_column_can_change_case_and_type_between_imports(spark, tmp_path, out):
    for run_no, column in enumerate([None, ("owner", [7]), ("Owner", ["desk"])]):
        folder = (
            Scenario()
            .history("SG", "gold", "Oct", 2021, 1)
            .write(tmp_path / str(run_no))
        )
        (file,) = Path(folder, "volume_history.parquet").iterdir()
        if column:
            pq.write_table(
                pq.read_table(file).append_column(column[0], pa.array(column[1])), file
            )
        (row,) = rows_of(queries.import_history(spark, folder, out))
        assert list(row[17:]) == (column[1] if column else [])


def five_keyword_scenario(note_for_e: str = "old") -> Scenario:
    scenario = (
        Scenario()
        .track("SG", *"abcde")
        .primary(1, "SG", [("a", 7), ("b", 7), ("c", 7)])
    )
    for keyword in "abcde":
        scenario.history(
            "SG", keyword, "Nov", 2021, 1, note=note_for_e if keyword == "e" else "old"
        )
    return scenario.history("SG", "a", "Oct", 2021, 1)
