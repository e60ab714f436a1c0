"""Tests for each refresh step, using a single delivery small enough to verify by hand."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from termtide.cli import JOBS
from tests.compare import assert_rows_equal, sort_rows, rows_of
from tests.scenario import Scenario

OCT = date(2021, 10, 1)
NOV = date(2021, 11, 1)
HEADER = "Search Volume (NOV 2021)"
MERGED_ROWS = [
    ("primary", "Gold", 20),
    ("secondary", "gold", None),
    ("primary", None, None),
]
UPDATE_ROWS = [
    ("gold", "primary", 20),
    ("gold", "secondary", None),
    ("plan", None, None),
]

# Maps each job name to the columns to compare and the expected rows.
EXPECTED = {
    "parse_header_period": ("month year date", [("NOV", 2021, NOV)]),
    "project_primary_feed": (
        "keywords volume_cell",
        [("Gold", "2e1"), ("gold", "30"), (None, "<10")],
    ),
    "project_secondary_feed": (
        "keywords volume_cell",
        [("gold", None), ("lonely", "1")],
    ),
    "tag_market": (
        "market row_no",
        [("SG", 2), ("SG", 3), ("SG", 4), ("SG", 2), ("MY", 2)],
    ),
    "align_feed_schema": ("keywords volume_header", [("gold", HEADER)]),
    "promote_volume_column": (
        "volume_cell search_volume",
        [("2e1", 20), ("30", 30), ("<10", None), (None, None)],
    ),
    "union_feeds": (
        "feed keywords search_volume",
        [*MERGED_ROWS, ("primary", "gold", 30)],
    ),
    "unpivot_monthly_volumes": (
        "keywords position month date search_volume",
        [
            *[
                ("gold", 12, "Oct", OCT, 1),
                ("gold", 12, "Oct", OCT, None),
                (None, 12, "Oct", OCT, 3),
            ],
            *[
                ("gold", 13, "NOV", NOV, 20),
                ("gold", 13, "NOV", NOV, 30),
                (None, 13, "NOV", NOV, None),
            ],
        ],
    ),
    "dedup_feed_keep_last": ("feed keywords search_volume", MERGED_ROWS),
    "union_markets": ("feed keywords search_volume", MERGED_ROWS),
    "lower_keywords": (
        "as_written keywords",
        [("Gold", "gold"), ("gold", "gold"), ("gold", "gold"), (None, None)],
    ),
    "default_missing_columns": (
        "keywords local_bank_name",
        [("GOLD", "-"), ("plan", "-")],
    ),
    "conform_catalog": ("keywords local_bank_name", [("gold", "-"), ("plan", "-")]),
    "cast_year": (
        "keywords month year",
        [("gold", "NOV", 2021), ("plan", "NOV", 2021)],
    ),
    "enrich_catalog": ("keywords feed search_volume", UPDATE_ROWS[1:]),
    "build_monthly_update": ("keywords feed search_volume", UPDATE_ROWS),
    "project_canonical": (
        "keywords date search_volume",
        [(keyword, NOV, volume) for keyword, _, volume in UPDATE_ROWS],
    ),
    "month_start_date": ("month period", [("NOV", NOV), ("NOV", NOV), ("Okt", None)]),
    "truncate_date": (
        "search_volume date",
        [(7, None), (8, date(2021, 11, 2)), (9, None)],
    ),
    "union_history": (
        "search_volume drop_id",
        [(7, None), (8, None), (9, None), (20, 1), (None, 1), (None, 1)],
    ),
    "dedup_history_keep_last": (
        "search_volume drop_id",
        [(8, None), (9, None), (None, 1)],
    ),
    "write_history": (
        "period row_count loaded_rows total_volume",
        [(NOV, 2, 1, 8), (None, 1, 0, 9)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    scenario = Scenario().track("SG", "GOLD", "plan")
    scenario.two_months(
        1,
        "SG",
        [("Gold", 1, "2e1"), ("gold", "1.5", 30), ("N/A", 3, "<10")],
        ["Oct 2021", "NOV 2021"],
    )
    scenario.secondary(1, "SG", [("gold", "n/a")]).secondary(1, "MY", [("lonely", 1)])
    scenario.history("SG", "plan", "NOV", 2021, 7).history(
        "SG", "plan", "NOV", 2021, 8, date=datetime(2021, 11, 2, 23)
    )
    return scenario.history("SG", "plan", "Okt", 2021, 9).write(
        tmp_path_factory.mktemp("delivery")
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_job(name: str) -> list[tuple]:
        return rows_of(JOBS[name](spark, folder), *EXPECTED[name][0].split())

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_step_returns_expected_rows(results, name):
    assert results[name].result() == sort_rows(EXPECTED[name][1])


def test_missing_value_markers_become_null(spark, folder):
    assert_rows_equal(
        JOBS["normalize_nulls"](spark, folder).selectExpr("cells[0]"),
        [("Gold",), ("gold",), (None,)],
    )


def test_calibration_fits_quadratic_power_law(spark, tmp_path):
    scenario = (
        Scenario()
        .track("SG")
        .primary(1, "SG", [("a", 3), ("b", 15), ("c", -1), ("alone", 5)])
    )
    scenario.secondary(1, "SG", [("A", 1), ("b", 3), ("c", 9)])
    expected = [("SG", 2, 0.0, 2.0, 0.0, math.log(2) * math.sqrt(2.5))]
    assert_rows_equal(
        JOBS["calibrate_secondary_feed"](spark, scenario.write(tmp_path)), expected
    )
