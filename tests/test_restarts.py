"""Crash recovery tests that inject a failure during a write and then rerun the job."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64

from termtide.folder import Folder
from termtide.plain_sql import load_statement
from termtide.plans import queries
from termtide.plans.inputs import Inputs
from termtide.schema import HISTORY_KEY
from termtide.sinks.outputs import Outputs
from termtide.sinks.table import ParquetTable
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.scenario import snapshot_files, write_files


class SimulatedCrash(Exception):
    pass


def read_stored_history(spark, input_dir: str, output_dir: str):
    return (
        Outputs(spark, output_dir)
        .history(Inputs.read(spark, input_dir).history)
        .values()
    )


def inject_move_failure(patch, fail_on_call: int) -> None:
    original_move = Folder.move
    call_counter = count(1)

    def move_or_crash(folder, source, target):
        if next(call_counter) == fail_on_call:
            raise SimulatedCrash
        original_move(folder, source, target)

    patch.setattr(Folder, "move", move_or_crash)


@pytest.mark.parametrize("stored_part", ["half", "all"])
def test_load_recovers_from_crash_before_ledger_write(
    spark, messy_dir, out, monkeypatch, stored_part
):
    initial_count = queries.import_history(spark, messy_dir, out).count()
    original_append = ParquetTable.append

    def append_and_crash(table, df, **_options):
        if not table.path.endswith("/history"):
            return original_append(table, df)
        original_append(
            table,
            df.filter(xxhash64(*HISTORY_KEY) < 0) if stored_part == "half" else df,
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ParquetTable, "append", append_and_crash)
        queries.load_pending_drops(spark, messy_dir, out)
    assert read_stored_history(spark, messy_dir, out).count() > initial_count

    ledger_df = queries.load_pending_drops(spark, messy_dir, out)
    assert_matches_sql(
        ledger_df, load_statement("termtide.plans", "load_pending_drops"), messy_dir
    )
    assert_matches_sql(
        read_stored_history(spark, messy_dir, out),
        load_statement("termtide.plans", "refresh_history"),
        messy_dir,
    )
    output_snapshot = snapshot_files(out)
    queries.load_pending_drops(spark, messy_dir, out)
    assert snapshot_files(out) == output_snapshot


def test_import_recovers_from_partial_commit(spark, messy_dir, tmp_path, out):
    queries.import_history(spark, messy_dir, str(tmp_path / "whole"))
    files = list(snapshot_files(tmp_path / "whole/history", "*.parquet").items())
    write_files(Path(out, "history"), dict(files[::2]))
    write_files(
        Path(out, "history/_temporary/0/task_202401010000_0001_m_000000"),
        dict(files[1::2]),
    )
    imported_df = queries.import_history(spark, messy_dir, out)
    assert_matches_sql(
        imported_df, load_statement("termtide.plans", "import_history"), messy_dir
    )


@pytest.mark.parametrize("move", range(1, 8))
def test_interrupted_upsert_loses_no_rows(spark, out, monkeypatch, move):
    def create_df(*rows):
        return spark.createDataFrame(rows, "id int, part string, value string")

    old_rows = [(1, "a/b", "old"), (2, "a/b", "old"), (3, "c", "old"), (4, None, "old")]
    new_rows = [(1, "a/b", "new"), (4, None, "new"), (5, "d", "new")]
    table = ParquetTable.for_rows(create_df(), out, ["id", "part"], ["part"])
    table.append(create_df(*old_rows))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_move_failure(patch, move)
        table.upsert(create_df(*new_rows))
    assert rows_of(table.read().filter("id < 5"), "id") == [(1,), (2,), (3,), (4,)]
    table.upsert(create_df(*new_rows))
    assert_rows_equal(table.read(), new_rows + old_rows[1:3])


@pytest.mark.parametrize("job", [queries.merge_feeds, queries.import_history])
def test_rerun_does_not_duplicate_rows(spark, messy_dir, out, job):
    first_run_rows = rows_of(job(spark, messy_dir, out))
    assert_rows_equal(job(spark, messy_dir, out), first_run_rows)
