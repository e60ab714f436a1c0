"""Ingest complete drops as they arrive.

The stream only detects new drops; each micro-batch then runs as a regular batch load. Loads only insert missing
keys, so replaying a micro-batch after a restart is idempotent, and the history is the only state.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from termtide.executors import run_concurrently
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators.history import find_new_rows
from termtide.plans.catch_up import catch_up
from termtide.plans.inputs import Inputs
from termtide.schema import HISTORY_COLUMNS
from termtide.sinks.outputs import Outputs
from termtide.sinks.table import ParquetTable
from termtide.sources.files import FileTree, list_folders, list_files_under
from termtide.sources.tables import SCHEMAS
from termtide.streaming.runner import run_available_now, build_stream_reader
from termtide.workbooks.accounts import load_and_validate_accounts
from termtide.workbooks.folders import (
    DROPS_FOLDER,
    FEED,
    AccountFiles,
    parse_file_paths,
)

MANIFEST_SCHEMA = "path string, account string"
ANNOUNCED = "drop_manifests"
JUDGED = "judged_drops"
FINISHED_DROP_PATTERN = rf"\A[^/]+/{DROPS_FOLDER}/[^.]"


def ingest_drops(
    feed_files_stream: DataFrame, inputs: Inputs, outputs: Outputs
) -> DataFrame:
    """Load each drop in a ``feed_files`` stream once and return the stored history.

    Producers write a drop's feed rows first and then register all its files in a single ``feed_files`` file,
    so a drop of any size arrives atomically. ``inputs`` supplies the other tables; the catalog is read once per run.
    """
    inputs, history = inputs.for_writing(outputs)
    run_concurrently(outputs.spark, inputs.settle_catalog, history.start)

    def load_batch(files: DataFrame, _batch_id: int) -> None:
        catch_up(inputs.replacing(feed_files=files), outputs, history)

    run_available_now(
        feed_files_stream.writeStream.foreachBatch(load_batch), outputs, "drops"
    )
    return history.values("drop_id")


def ingest_account_drops(
    spark: SparkSession, folder: str, outputs: Outputs, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Load each new drop in the account folders once and return all rows added so far.

    Producers write a drop to a dot-prefixed staging folder and then rename it, so it arrives atomically.
    While an account's catalog or history is unreadable, its drops stay pending and are retried in order on every run.
    """
    tree = FileTree(spark, folder)
    empty_history = spark.createDataFrame(
        [], f"account string, {SCHEMAS['volume_history']}"
    )
    additions = outputs.history(
        empty_history,
        "account_additions",
        drop_id_type="string",
        volume_type=layout.volume_type,
    )
    layout = replace(layout, volume_type=additions.prepare().volume_type)
    processed_drops = _open_drop_table(outputs, JUDGED)

    def load_batch(manifest_batch: DataFrame, _batch_id: int) -> None:
        drops = manifest_batch.distinct()
        account_root_files = list_files_under(
            drops.select(col("account").alias("path")).distinct(), tree, levels=1
        )
        files = AccountFiles(
            list_files_under(drops, tree).union(account_root_files), tree
        )
        accounts = load_and_validate_accounts(files, outputs, layout, to_load=True)
        inputs = accounts.inputs
        existing_keys = inputs.history.select(*additions.key).union(
            additions.read(inputs.periods).select(*additions.key)
        )
        additions.append(find_new_rows(existing_keys, inputs.offers), inputs.periods)
        processed_drops.insert_missing(
            drops.join(accounts.complete, "account", "left_semi")
        )

    manifests = build_stream_reader(spark, MANIFEST_SCHEMA).parquet(
        _write_drop_manifests(tree, outputs)
    )
    run_available_now(
        manifests.writeStream.foreachBatch(load_batch), outputs, "account_drops"
    )
    return additions.read().select(
        "account", *HISTORY_COLUMNS, col("drop_id").alias("drop_name"), "market"
    )


def get_pending_drops(outputs: Outputs) -> DataFrame:
    """Return the ``path`` and ``account`` of workbook drops that were discovered but not yet loaded or rejected."""
    discovered_drops, processed_drops = (
        _open_drop_table(outputs, name).read() for name in (ANNOUNCED, JUDGED)
    )
    return discovered_drops.join(processed_drops, "path", "left_anti").distinct()


def _write_drop_manifests(tree: FileTree, outputs: Outputs) -> str:
    """Append a manifest row for each pending drop and each new drop with a feed workbook; return the table path.

    Listing runs on the executors and only descends into new drops. The stream has to track just one small file per run.
    """
    manifests = _open_drop_table(outputs, ANNOUNCED)
    folders = list_folders(outputs.spark, tree, depth=3).filter(
        col("path").rlike(FINISHED_DROP_PATTERN)
    )
    files = parse_file_paths(
        list_files_under(folders.join(manifests.read(), "path", "left_anti"), tree)
    ).filter(col("role") == FEED)
    new_drops = files.select(substring_index("path", "/", 3).alias("path"), "account")
    # Write each account's drops to a single file so an interrupted run can't split them.
    manifests.append(
        new_drops.union(get_pending_drops(outputs)).repartition("account").distinct()
    )
    return manifests.path


def _open_drop_table(outputs: Outputs, name: str) -> ParquetTable:
    return ParquetTable(
        outputs.spark, outputs.path(name), StructType.fromDDL(MANIFEST_SCHEMA), ["path"]
    )
