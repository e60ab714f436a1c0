"""Tests for fractional search volumes."""

import pytest
from termtide.layout import FRACTIONAL, Layout
from termtide.plans import queries
from termtide.workbooks import queries as workbooks
from tests.brute_force import sheet_values
from tests.scenario import Scenario, read_current_histories, write_files
from tests.test_hand_edits import KEYWORD, VOLUME

FRACTIONAL_LAYOUT = Layout(volume_type=FRACTIONAL)
CELLS = {
    "half": "12.5",
    "huge": "1e30",
    "kept": "0.5",
    "endless": "1e400",
    "text": "1,200",
    "whole": "1.2e+2",
}
EXPECTED_VOLUMES = {
    "half": 12.5,
    "huge": 1e30,
    "kept": None,
    "endless": None,
    "text": None,
    "whole": 120.0,
}


def fractional_drop() -> Scenario:
    scenario = (
        Scenario()
        .track("SG", *CELLS)
        .primary(1, "SG", CELLS.items())
        .primary(2, "SG", [("text", "2.5")])
    )
    return scenario.history("SG", "kept", "Nov", 2021, None).history(
        "SG", "kept", "Oct", 2021, 3
    )


def test_workbook_refresh_preserves_fractional_volumes(spark, tmp_path, out):
    files = (
        fractional_drop().history("SG", "old", "Nov", 2021, 0.75).account_files("acme")
    )
    workbooks.refresh_history_from_workbooks(
        spark, write_files(tmp_path / "in", files), out, FRACTIONAL_LAYOUT
    )
    rows = sheet_values(read_current_histories(out)["acme/history.xlsx"])[1:]
    assert {row[KEYWORD]: row[VOLUME] for row in rows if "Nov" in row} == {
        **EXPECTED_VOLUMES,
        "old": 0.75,
    }


def test_rejects_unsupported_volume_type():
    with pytest.raises(ValueError, match="string"):
        Layout(volume_type="string")
