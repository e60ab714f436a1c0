"""Tests for the streaming jobs, restarting each stream between deliveries."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from termtide.sinks.outputs import Outputs
from termtide.streaming import queries
from termtide.streaming.drops import get_pending_drops
from termtide.streaming.rows import build_counts_session
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.scenario import Scenario, snapshot_files, write_files

FEED_TABLES = ("primary_feed", "secondary_feed")
STATIC_TABLES = ("catalog_sheets", "catalog_rows", "volume_history")


def append_input_rows(scenario: Scenario, folder: Path, tables, **filters) -> str:
    """Append to the given input tables the rows whose feed file matches the filters."""
    file_ids = {
        file["file_id"]
        for file in scenario.rows["feed_files"]
        if filters.items() <= file.items()
    }
    subset = Scenario()
    subset.rows = {
        name: [row for row in scenario.rows[name] if row["file_id"] in file_ids]
        for name in tables
    }
    return subset.write(folder, tables)


def force_last_batch_replay(out: str, stream: str) -> None:
    """Delete the last checkpoint commit to simulate a failure between the sink write and the commit."""
    commits_dir = Path(out, "progress", stream, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_each_drop_is_loaded_exactly_once(spark, tmp_path, out):
    scenario = Scenario().track("SG", "gold").history("SG", "gold", "Oct", 2021, 1)
    scenario.primary(1, "SG", [("gold", 2)]).secondary(1, "SG", [("Gold", 3)])
    scenario.primary(2, "SG", [("gold", 4)], "Dec 2021").primary(2, "Atlantis")
    scenario.primary(3, "SG", [("gold", 5)]).primary(4, "SG", [("gold", 6)], "Jan 2020")
    folder = Path(scenario.write(tmp_path / "in", [*STATIC_TABLES, *FEED_TABLES]))
    columns = ("month", "search_volume", "drop_id")

    history = queries.ingest_new_drops(
        spark, append_input_rows(scenario, folder, ["feed_files"], drop_id=1), out
    )
    assert_rows_equal(history, [("Oct", 1, None), ("Nov", 3, 1)], *columns)
    force_last_batch_replay(out, "drops")
    for drop in (4, 3, 2):
        append_input_rows(scenario, folder, ["feed_files"], drop_id=drop)
    old_timestamp = datetime(2001, 1, 1).timestamp()
    os.utime(
        folder / "feed_files.parquet/part-1.parquet", (old_timestamp, old_timestamp)
    )
    input_snapshot = snapshot_files(folder)

    history = queries.ingest_new_drops(spark, str(folder), out)
    assert_rows_equal(
        history, [("Oct", 1, None), ("Nov", 3, 1), ("Jan", 6, 4)], *columns
    )
    expected_ledger = [
        (1, "loaded", 1, 1, 0, 2),
        (2, "rejected", 0, 0, 0, 2),
        (3, "loaded", 1, 0, 1, 2),
        (4, "loaded", 1, 1, 0, 3),
    ]
    assert_rows_equal(spark.read.parquet(f"{out}/ledger"), expected_ledger)
    assert_rows_equal(
        spark.read.parquet(f"{out}/reports/drop_faults"),
        [(2, "Atlantis")],
        "drop_id",
        "market",
    )
    assert snapshot_files(folder) == input_snapshot


def test_each_workbook_drop_is_loaded_once_and_only_when_complete(spark, tmp_path, out):
    scenario = (
        Scenario()
        .track("A+B 1%", "gold")
        .track("_SG", "gold")
        .history("A+B 1%", "gold", "Oct", 2021, 1)
    )
    scenario.primary(1, "A+B 1%", [("gold", 2)], "Oct 2021").primary(
        1, "_SG", [("gold", 3)]
    )
    scenario.primary(2, "A+B 1%", [("gold", 4)]).file(
        2, "secondary", "Empty.xlsx", None, [], None
    )
    scenario.primary(3, "A+B 1%", [("gold", 5)]).secondary(
        3, "A+B 1%", [("gold", 6)]
    ).primary(3, "_SG", [("gold", 7)])
    scenario.file(3, "primary", "~$_SG.xlsx", ["lock"]).file(
        3, "primary", "old/_SG.xlsx", ["stale"]
    )
    files = {
        path.replace("/003/", "/.003/"): content
        for path, content in scenario.account_files("Ac mé").items()
    }
    folder = write_files(tmp_path / "all accounts", files)
    columns = ("account", "drop_name", "market", "search_volume")

    assert_rows_equal(
        queries.stream_workbook_drops(spark, folder, out),
        [("Ac mé", "001", "_SG", 3)],
        *columns,
    )
    force_last_batch_replay(out, "account_drops")
    Path(folder, "Ac mé/drops/.003").rename(Path(folder, "Ac mé/drops/003"))
    input_snapshot = snapshot_files(folder)

    additions = queries.stream_workbook_drops(spark, folder, out)
    assert_rows_equal(
        additions, [("Ac mé", "001", "_SG", 3), ("Ac mé", "003", "A+B 1%", 6)], *columns
    )
    faults = spark.read.parquet(f"{out}/reports/workbook_faults")
    assert_rows_equal(
        faults,
        [("Ac mé/drops/002/secondary/Empty.xlsx", "unreadable")],
        "path",
        "fault",
    )
    assert snapshot_files(folder) == input_snapshot


def test_late_rows_do_not_overwrite_newer_rows(spark, tmp_path, out):
    scenario = (
        Scenario().track("SG").primary(1, "SG", [("Gold", 1), ("plan", 2), (None, 3)])
    )
    scenario.secondary(1, "SG", [("gold", None)]).primary(
        2, "SG", [("plan", 4), ("fx", 5)], "Jan 2020"
    )
    folder = Path(scenario.write(tmp_path / "in", ["feed_files", *STATIC_TABLES]))
    columns = ("keywords", "drop_id", "feed", "search_volume")

    latest = queries.stream_latest_volumes(
        spark, append_input_rows(scenario, folder, FEED_TABLES, feed="secondary"), out
    )
    assert_rows_equal(latest, [("gold", 1, "secondary", None)], *columns)
    for drop in (1, 2):
        force_last_batch_replay(out, "latest_volumes")
        append_input_rows(scenario, folder, FEED_TABLES, feed="primary", drop_id=drop)
        latest = queries.stream_latest_volumes(spark, str(folder), out)
    assert_rows_equal(
        latest,
        [
            ("gold", 1, "secondary", None),
            ("plan", 1, "primary", 2),
            ("fx", 2, "primary", 5),
        ],
        *columns,
    )


def test_each_row_is_counted_exactly_once(spark, tmp_path, out):
    scenario = Scenario().primary(
        1, "Unknown", [("a", 5), (None, "1,5"), ("b", "n/a"), ("a", "1e1")]
    )
    folder = Path(scenario.write(tmp_path / "in", ["feed_files"]))
    rows = scenario.rows["primary_feed"]
    for scenario.rows["primary_feed"] in (rows[:2], rows[2:]):
        counts = queries.stream_delivery_monitor(
            spark, scenario.write(folder, FEED_TABLES), out
        )
        force_last_batch_replay(out, "delivery_counts")
    assert_rows_equal(
        counts,
        [
            (
                scenario.rows["feed_files"][0]["delivered_at"].date(),
                "primary",
                "Unknown",
                4,
                1,
                1,
                1,
                15,
            )
        ],
    )


def test_each_alert_is_stored_once_and_thresholds_are_exact(spark, tmp_path, out):
    scenario = Scenario().track("SG", "gold", "gold", "young")
    for month, volume in zip(
        ["May", "Jun", "Jul", "Aug", "Sep", "Oct"], [10, 10, 10, 10, 10, 12]
    ):
        scenario.history("SG", "gold", month, 2021, volume).history(
            "SG", "young", month, 2021, None if volume > 10 else 1
        )
    scenario.history("SG", "gold", "Oct", 2020, 9000).history(
        "SG", "gold", "Nov", 2021, 9000
    )
    scenario.primary(1, "SG", [("Gold", 31), ("gold", 30), ("young", 500)]).secondary(
        1, "SG", [("gold", 4), ("gold", 3)]
    )
    folder = Path(scenario.write(tmp_path / "in", ["feed_files", *STATIC_TABLES]))
    for feed in ("secondary", "primary"):
        alerts = queries.stream_volume_alerts(
            spark, append_input_rows(scenario, folder, FEED_TABLES, feed=feed), out
        )
        force_last_batch_replay(out, "volume_alerts")
    gold_key = ("SG", "gold", date(2021, 11, 1))
    high_alert = (1, "SG", "primary", 2, *gold_key, 31, 62 / 6, "high")
    low_alert = (1, "SG", "secondary", 3, *gold_key, 3, 62 / 6, "low")
    assert_rows_equal(alerts, [high_alert, low_alert])


def test_discovers_drops_with_underscore_prefixes_or_empty_files(spark, tmp_path, out):
    files = (
        Scenario()
        .track("SG", "gold")
        .primary(1, "SG", [("gold", 1)])
        .account_files("_acme")
    )
    files |= (
        Scenario()
        .track("_SG", "gold")
        .primary(1, "_SG", [("gold", 2)])
        .account_files("beta")
    )
    files |= (
        Scenario()
        .track("SG", "gold")
        .file(1, "primary", "SG.xlsx", None, [], None)
        .account_files("gamma")
    )
    additions = queries.stream_workbook_drops(
        spark, write_files(tmp_path / "accounts", files), out
    )
    assert_rows_equal(
        additions,
        [("_acme", "SG", 1), ("beta", "_SG", 2)],
        "account",
        "market",
        "search_volume",
    )
    faults = spark.read.parquet(f"{out}/reports/workbook_faults")
    assert_rows_equal(
        faults, [("gamma/drops/001/primary/SG.xlsx", "unreadable")], "path", "fault"
    )


@pytest.mark.parametrize(
    ("stream", "columns", "expected"),
    [
        (
            queries.stream_latest_volumes,
            ("drop_id", "feed", "search_volume"),
            [(2, "secondary", 70)],
        ),
        (
            queries.stream_delivery_monitor,
            ("row_count", "total_volume"),
            [(2, 50 + 60), (1, 70)],
        ),
        (
            queries.stream_volume_alerts,
            ("drop_id", "search_volume"),
            [(1, 50), (2, 60), (2, 70)],
        ),
    ],
)
def test_rows_arriving_before_file_metadata_are_processed_once(
    spark, tmp_path, out, stream, columns, expected
):
    scenario = Scenario().track("SG", "gold").primary(1, "SG", [("gold", 50)])
    scenario.primary(2, "SG", [("gold", 60)]).secondary(2, "SG", [("gold", 70)])
    for month in ("May", "Jun", "Jul", "Aug", "Sep", "Oct"):
        scenario.history("SG", "gold", month, 2021, 10)
    folder = Path(scenario.write(tmp_path / "in", [*STATIC_TABLES, *FEED_TABLES]))
    for drop, feed in [
        (1, "primary"),
        (2, "secondary"),
        (2, "primary"),
        (3, "primary"),
    ]:
        result = stream(
            spark,
            append_input_rows(
                scenario, folder, ["feed_files"], drop_id=drop, feed=feed
            ),
            out,
        )
    assert_rows_equal(result, expected, *columns)


def test_small_latest_volumes_batch_writes_only_updated_keys(spark, tmp_path, out):
    scenario = (
        Scenario().track("SG").primary(1, "SG", [(f"word {i}", 1) for i in range(20)])
    )
    scenario.primary(2, "SG", [("word 0", 2)])
    folder = Path(scenario.write(tmp_path / "in", ["feed_files", *STATIC_TABLES]))
    queries.stream_latest_volumes(
        spark, append_input_rows(scenario, folder, FEED_TABLES, drop_id=1), out
    )
    initial_snapshot = snapshot_files(f"{out}/latest_volumes", "*.parquet")
    latest = queries.stream_latest_volumes(
        spark, append_input_rows(scenario, folder, FEED_TABLES, drop_id=2), out
    )
    assert_rows_equal(latest, [(2,)] + [(1,)] * 19, "search_volume")
    assert (
        initial_snapshot.items()
        < snapshot_files(f"{out}/latest_volumes", "*.parquet").items()
    )
    assert spark.read.parquet(f"{out}/latest_volumes").count() == 21


def test_monitor_reduces_shuffle_partitions_only_in_its_own_session(spark):
    counts_session = build_counts_session(spark)
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (counts_session, spark)
    ] == ["4", "8"]
    assert counts_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )


def test_drops_stay_pending_until_incomplete_account_is_fixed(spark, tmp_path, out):
    scenario = (
        Scenario()
        .track("SG", "gold", "plan")
        .history("SG", "plan", "Nov", 2021, 9)
        .primary(1, "SG", [("gold", 1)])
    )
    # Use dummy bytes to simulate a partially written workbook.
    files = (
        scenario.account_files("acme")
        | scenario.account_files("beta")
        | {"acme/history.xlsx": b"half saved"}
    )
    folder = write_files(tmp_path / "in", files)
    assert_rows_equal(
        queries.stream_workbook_drops(spark, folder, out),
        [("beta", "gold")],
        "account",
        "keywords",
    )
    assert_rows_equal(
        get_pending_drops(Outputs(spark, out)), [("acme/drops/001", "acme")]
    )

    files |= (
        scenario.primary(2, "SG", [("gold", 2)])
        .primary(3, "SG", [("gold", 3)], "Dec 2021")
        .account_files("acme")
    )
    expected = [
        row for account in brute_force.accounts(files) for row in account.additions()
    ]
    snapshots = []
    for _ in range(2):
        assert_rows_equal(
            queries.stream_workbook_drops(
                spark, write_files(tmp_path / "in", files), out
            ),
            expected,
        )
        snapshots.append(snapshot_files(f"{out}/account_additions", "*.parquet"))
    assert (
        snapshots[0] == snapshots[1]
        and get_pending_drops(Outputs(spark, out)).isEmpty()
    )
