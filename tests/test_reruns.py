"""Tests for jobs that reuse an output directory after their input changed or another job wrote to it."""

import pytest

from termtide.layout import LEGACY_LAYOUT
from termtide.plans import queries
from termtide.schema import REQUIRED_HEADERS
from termtide.streaming import queries as streams
from termtide.workbooks import queries as workbooks
from tests.compare import assert_rows_equal, rows_of
from tests.scenario import Scenario, snapshot_files, write_files
from tests.test_restarts import SimulatedCrash, inject_move_failure, read_stored_history

VOLUME_COLUMNS = ("keywords", "month", "search_volume")


def test_late_secondary_file_overwrites_only_its_partition(spark, tmp_path, out):
    scenario = (
        Scenario()
        .track("SG")
        .track("HK")
        .primary(1, "SG", [("gold", 1)])
        .primary(1, "HK", [("fx", 3)])
    )
    queries.merge_feeds(spark, scenario.write(tmp_path / "early"), out)
    hk_snapshot = snapshot_files(f"{out}/merged_feeds/drop_id=1/market=HK")
    merged_df = queries.merge_feeds(
        spark, scenario.secondary(1, "SG", [("gold", 2)]).write(tmp_path / "late"), out
    )
    assert_rows_equal(
        merged_df,
        [("secondary", "gold", 2), ("primary", "fx", 3)],
        "feed",
        "keywords",
        "search_volume",
    )
    assert (
        hk_snapshot
        and snapshot_files(f"{out}/merged_feeds/drop_id=1/market=HK") == hk_snapshot
    )
    assert queries.merge_feeds(
        spark, scenario.primary(1, "Atlantis").write(tmp_path / "faulty"), out
    ).isEmpty()


def test_reimported_workbooks_overwrite_only_their_account(spark, tmp_path, out):
    before = (
        Scenario()
        .track("SG", "gold", "plan")
        .track("HK", "fx")
        .history("SG", "gold", "Oct", 2021, 5)
    )
    after = (
        Scenario()
        .track("SG", "new", "gold", "plan")
        .history("SG", "gold", "Oct", 2021, 5)
    )
    before.history("SG", "typo", "Sep", 2021, 1)
    after.history("SG", "gold", "Oct", 2021, 7)
    other_account_files = (
        Scenario()
        .track("SG", "other")
        .history("SG", "other", "Oct", 2021, 2)
        .account_files("beta")
    )
    for name, files in (
        ("before", before.account_files("acme") | other_account_files),
        ("after", after.account_files("acme")),
    ):
        catalog_df = workbooks.import_catalog_workbooks(
            spark, write_files(tmp_path / name, files), out
        )
        history_df = workbooks.import_history_workbooks(
            spark, str(tmp_path / name), out
        )
    assert_rows_equal(
        catalog_df,
        [(2, "new"), (3, "gold"), (4, "plan"), (2, "other")],
        "row_no",
        "keywords",
    )
    assert_rows_equal(
        history_df,
        [("gold", 7, 2), ("other", 2, 1)],
        "keywords",
        "search_volume",
        "copies",
    )


@pytest.mark.parametrize("job", [queries.import_history, queries.refresh_history])
def test_rerun_applies_sheet_edits_and_preserves_loaded_rows(spark, tmp_path, out, job):
    before = (
        Scenario()
        .track("SG", "gold", "plan")
        .primary(1, "SG", [("gold", 2), ("plan", 3)])
    )
    before.history("SG", "gold", "Jan", 2021, 1).history("SG", "gold", "Oct", 2021, 5)
    before.history("SG", "typo", "May", 2021, 1)
    queries.refresh_history(spark, before.write(tmp_path / "before"), out)
    january_snapshot = snapshot_files(f"{out}/history/period_year=2021/period_month=1")
    after = Scenario().track("SG", "gold", "plan")
    sheet_rows = [
        ("gold", "Jan", 1),
        ("gold", "Oct", 5),
        ("gold", "Oct", 7),
        ("gold", "Sep", 4),
        ("plan", "Nov", 9),
    ]
    for keyword, month, volume in sheet_rows:
        after.history("SG", keyword, month, 2021, volume)
    assert_rows_equal(
        job(spark, after.write(tmp_path / "after"), out),
        [sheet_rows[0], *sheet_rows[2:], ("gold", "Nov", 2)],
        *VOLUME_COLUMNS,
    )
    assert (
        january_snapshot
        and snapshot_files(f"{out}/history/period_year=2021/period_month=1")
        == january_snapshot
    )


def test_reimporting_identical_sheet_from_new_path_rewrites_nothing(
    spark, tmp_path, out
):
    scenario = (
        Scenario()
        .track("SG", "gold")
        .primary(1, "SG", [("gold", 2)])
        .history("SG", "plan", "Nov", 2021, 1)
    )
    queries.refresh_history(spark, scenario.write(tmp_path / "first"), out)
    history_snapshot = snapshot_files(f"{out}/history", "*.parquet")
    queries.import_history(spark, scenario.write(tmp_path / "copy"), out)
    assert (
        history_snapshot
        and snapshot_files(f"{out}/history", "*.parquet") == history_snapshot
    )


def guarded_scenario() -> Scenario:
    entry = ["A", "S", "G", "gold", "SG", "xx", "Wealth"]
    scenario = Scenario().sheet(
        "SG", [*REQUIRED_HEADERS, "English Full Segment Name"], [entry]
    )
    scenario.sheet(
        "HK", [*REQUIRED_HEADERS, "Local Full Segment Name"], [entry]
    ).primary(1, "HK", [("gold", 9)])
    header = [
        "Keywords",
        *["Other"] * 11,
        "Search Volume (Oct 2021)",
        "Search Volume (Nov 2021)",
    ]
    scenario.file(1, "primary", "SG.xlsx", header, [["gold", *[None] * 11, "1", "2"]])
    return scenario.primary(2, "SG", [("gold", 3)])


@pytest.mark.parametrize(
    "job",
    [
        queries.append_history,
        queries.load_pending_drops,
        queries.undo_drop,
        streams.ingest_new_drops,
    ],
)
def test_load_jobs_apply_legacy_guards_to_history_key(spark, tmp_path, out, job):
    job(spark, guarded_scenario().write(tmp_path / "in"), out, layout=LEGACY_LAYOUT)
    assert rows_of(
        spark.read.parquet(f"{out}/history"), "english_full_segment_name"
    ) == [("-",)]


def test_workbook_stream_applies_legacy_guards_to_history_key(spark, tmp_path, out):
    input_path = write_files(tmp_path / "in", guarded_scenario().account_files("acme"))
    assert rows_of(
        streams.stream_workbook_drops(spark, input_path, out, LEGACY_LAYOUT),
        "english_full_segment_name",
    ) == [("-",)]


def bad_drop_scenario() -> Scenario:
    scenario = (
        Scenario()
        .track("SG", "gold", "plan")
        .track("HK", "fx")
        .history("SG", "plan", "Nov", 2021, 1)
    )
    scenario.primary(1, "HK", [("fx", 5)], "Oct 2021").primary(
        2, "SG", [("gold", 99)]
    ).primary(2, "HK", [("fx", 99)])
    return scenario.primary(3, "SG", [("gold", 3)]).primary(4, "SG", [("gold", 4)])


EXPECTED_WITHOUT_BAD_DROP = [("plan", "Nov", 1), ("fx", "Oct", 5), ("gold", "Nov", 3)]


def test_rolled_back_drop_is_not_reloaded(spark, tmp_path, out):
    input_path = bad_drop_scenario().write(tmp_path / "in")
    queries.refresh_history(spark, input_path, out)
    october_snapshot = snapshot_files(f"{out}/history/period_year=2021/period_month=10")
    expected = [
        ("plan", "Nov", 1, None, "kept", 1),
        ("fx", "Oct", 5, 1, "kept", 5),
        ("gold", "Nov", 3, 3, "replaced", 99),
        ("fx", "Nov", None, None, "removed", 99),
    ]
    assert_rows_equal(
        queries.undo_drop(spark, input_path, out),
        expected,
        *VOLUME_COLUMNS,
        "drop_id",
        "action",
        "previous_volume",
    )
    assert (
        october_snapshot
        and snapshot_files(f"{out}/history/period_year=2021/period_month=10")
        == october_snapshot
    )
    history_snapshot = snapshot_files(f"{out}/history", "*.parquet")
    for job in (queries.undo_drop, queries.load_pending_drops, queries.append_history):
        job(spark, input_path, out)
    assert_rows_equal(
        queries.refresh_history(spark, input_path, out),
        EXPECTED_WITHOUT_BAD_DROP,
        *VOLUME_COLUMNS,
    )
    assert snapshot_files(f"{out}/history", "*.parquet") == history_snapshot
    assert_rows_equal(
        queries.undo_drop(spark, input_path, out, drop_id=3).filter("action != 'kept'"),
        [(4,)],
        "search_volume",
    )


@pytest.mark.parametrize("moves", [0, 2])
def test_interrupted_rollback_preserves_other_rows_and_completes_on_retry(
    spark, tmp_path, out, monkeypatch, moves
):
    input_path = bad_drop_scenario().write(tmp_path / "in")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_move_failure(patch, moves + 1)
        queries.undo_drop(spark, input_path, out)
    assert set(EXPECTED_WITHOUT_BAD_DROP[:2]) <= set(
        rows_of(read_stored_history(spark, input_path, out), *VOLUME_COLUMNS)
    )
    queries.undo_drop(spark, input_path, out)
    assert_rows_equal(
        read_stored_history(spark, input_path, out),
        EXPECTED_WITHOUT_BAD_DROP,
        *VOLUME_COLUMNS,
    )
