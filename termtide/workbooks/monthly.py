"""The monthly workbook-to-workbook job. Each run builds on the edition (history version) written by the previous run."""

from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from termtide import scratch
from termtide.executors import run_concurrently
from termtide.folder import Folder
from termtide.functions.cells import null_if_missing
from termtide.functions.typed_cells import text_of_cell
from termtide.layout import FRACTIONAL, STANDARD_LAYOUT, Layout
from termtide.operators import drops
from termtide.operators.history import merge_offers, deduplicate_history
from termtide.schema import SHEET_COLUMNS
from termtide.sinks.outputs import Outputs
from termtide.sinks.table import ParquetTable
from termtide.sinks.workbooks import SHEET_CAPACITY
from termtide.sources.sheets import is_summary
from termtide.workbooks.accounts import (
    Accounts,
    load_and_validate_accounts,
    describe_faults,
    find_folder_faults,
)
from termtide.workbooks.folders import HISTORY, AccountFiles
from termtide.workbooks.histories import (
    ROW_COLUMNS,
    Editions,
    Histories,
    path_as_taken_in,
)
from termtide.workbooks.offer_ledger import OfferLedger, collect_distinct_offers

FOLDER = "histories"
# An empty marker folder next to the editions, created by the first run with fractional volumes.
FRACTIONAL_MARKER = "_fractional_histories"
ROLLED_DROPS_SCHEMA = "account string, drop_id string, edition bigint"
DECODED_COLUMNS = (
    "account",
    "path",
    "row_no",
    "header",
    "date1904",
    "checksum",
    "cells",
    "kinds",
)


class InitialState(NamedTuple):
    """The accounts eligible for loading and their history rows.

    Each account has its latest edition's ``number``, its ``source`` and ``columns``, and a ``has_news`` flag, set if
    its source history has not yet been ingested into an edition. ``own_files`` holds those source histories, decoded.
    """

    accounts: DataFrame
    rows: DataFrame
    own_files: DataFrame


class CurrentEditions(NamedTuple):
    """Each account's current edition: its metadata (``number``, ``source`` and ``columns``) and its rows."""

    accounts: DataFrame
    rows: DataFrame


def refresh_accounts(
    source: AccountFiles,
    outputs: Outputs,
    layout: Layout = STANDARD_LAYOUT,
    strict: bool = False,
    capacity: int = SHEET_CAPACITY,
) -> DataFrame:
    """Load all valid drops for each complete account and return the rows of its current edition."""
    layout = resolve_layout(outputs, layout)
    accounts = load_and_validate_accounts(source, outputs, layout, strict, to_load=True)
    editions = Editions(outputs.spark, outputs.path(FOLDER), capacity)
    return load_drops(accounts, editions, outputs, layout, strict).rows.select(
        "account", *SHEET_COLUMNS
    )


def resolve_layout(outputs: Outputs, layout: Layout) -> Layout:
    """Return the layout, with fractional volumes if an earlier run used them. Reading them as integers would null them."""
    is_fractional = Folder(outputs.spark, outputs.folder).exists(FRACTIONAL_MARKER)
    return replace(layout, volume_type=FRACTIONAL) if is_fractional else layout


def load_drops(
    accounts: Accounts,
    editions: Editions,
    outputs: Outputs,
    layout: Layout,
    strict: bool = False,
) -> CurrentEditions:
    """Merge valid drops into the accounts' histories, skipping undone drops.

    An account gets a new edition only if it has new rows, duplicate keys to remove, or a new source history.
    """
    ledger = OfferLedger(outputs)
    is_first_run = not editions.exist()
    initial_state = _load_initial_state(accounts, editions, outputs, strict)
    offers = ledger.without_undone(accounts.inputs.offers)
    merged = merge_offers(
        initial_state.rows,
        offers,
        offered=collect_distinct_offers(),
        copies=count("row_no"),
    )
    merged, _ = run_concurrently(
        outputs.spark,
        partial(scratch.as_table, merged, "merged"),
        lambda: _open_snapshot_table(outputs, initial_state.own_files).insert_missing(
            initial_state.own_files
        ),
    )
    state = (
        initial_state.accounts
        if is_first_run
        else _flag_changed_accounts(merged, initial_state.accounts)
    )
    state = state.withColumn("number", col("number") + col("has_news").cast("int"))
    record_offers = partial(
        ledger.record,
        merged if is_first_run else merged.join(state, "account", "left_semi"),
    )
    rows = editions.publish(
        state.filter("has_news"), merged, layout, record_offers
    ).rows
    if not is_first_run:
        rows = rows.union(
            merged.join(state.filter("NOT has_news"), "account", "left_semi").select(
                *ROW_COLUMNS
            )
        )
    return CurrentEditions(state.drop("has_news"), rows)


def roll_forward_accounts(
    source: AccountFiles,
    outputs: Outputs,
    layout: Layout = STANDARD_LAYOUT,
    capacity: int = SHEET_CAPACITY,
) -> DataFrame:
    """Write one edition per complete account and new valid drop, in name order, and summarize each as read back.

    Drops are batched across accounts (every account's first drop, then every second), so the number of passes does not
    grow with the number of accounts. A drop processed by an earlier call is not reloaded: it is reported against the
    history at the start of this call, with no rows added. An account with an edited history but no new drop gets one
    edition for the edits.
    """
    layout = resolve_layout(outputs, layout)
    ledger = OfferLedger(outputs)
    accounts = load_and_validate_accounts(source, outputs, layout, to_load=True)
    editions = Editions(outputs.spark, outputs.path(FOLDER), capacity)
    initial_state = _load_initial_state(accounts, editions, outputs)
    _open_snapshot_table(outputs, initial_state.own_files).insert_missing(
        initial_state.own_files
    )
    schema = StructType.fromDDL(ROLLED_DROPS_SCHEMA)
    processed_drops = ParquetTable(
        outputs.spark, outputs.path("rolled_drops"), schema, schema.names
    )
    runs = scratch.checkpoint(
        _schedule_runs(accounts, initial_state.accounts, processed_drops.read())
    )
    offers = accounts.inputs.offers.join(
        runs.select("account", "drop_id", "turn"), ["account", "drop_id"]
    )
    offers = scratch.as_table(
        ledger.without_undone(offers).filter("turn > 0"),
        "offers",
        partition_by=("turn",),
    )

    batch_ids = sorted(
        batch_id for (batch_id,) in runs.select("turn").distinct().collect()
    )
    rows, reports = initial_state.rows, []
    for batch_id in batch_ids or [0]:
        batch_runs = runs.filter(col("turn") == batch_id)
        if not batch_id:
            reports.append(
                _summarize_runs(
                    batch_runs, deduplicate_history(rows), offers.limit(0), layout
                )
            )
            continue
        existing_rows = rows.join(batch_runs, "account", "left_semi")
        batch_offers = offers.filter(col("turn") == batch_id)
        merged = scratch.as_table(
            merge_offers(
                existing_rows, batch_offers, offered=collect_distinct_offers()
            ),
            "merged",
        )
        published = editions.publish(
            batch_runs, merged, layout, partial(ledger.record, merged)
        )
        processed_drops.append(
            batch_runs.select(
                "account", "drop_id", col("number").cast("long").alias("edition")
            ).dropna()
        )
        rows = published.rows
        reports.append(
            _summarize_runs(
                batch_runs.drop("columns").join(published.accounts, "account"),
                rows,
                merged,
                layout,
            )
        )
    return reduce(DataFrame.union, reports)


def _flag_changed_accounts(merged: DataFrame, state: DataFrame) -> DataFrame:
    """Also set ``has_news`` for accounts whose merged rows differ from their current edition."""
    changed = merged.filter("drop_id IS NOT NULL OR copies > 1").select(
        "account", lit(True).alias("changed")
    )
    state = state.join(changed.distinct(), "account", "left")
    return scratch.checkpoint(
        state.withColumn("has_news", col("has_news") | isnotnull("changed")).drop(
            "changed"
        )
    )


def _schedule_runs(
    accounts: Accounts, state: DataFrame, processed_drops: DataFrame
) -> DataFrame:
    """Assign each account's valid drops a batch (``turn``, 0 if already processed) and an edition ``number``.

    A drop counts as processed only while its edition exists. An edits-only edition gets a row with a null ``drop_id``.
    """
    valid_drops = (
        accounts.inputs.inspected.filter("sound")
        .select("account", "drop_id")
        .distinct()
    )
    drop_editions = processed_drops.groupBy("account", "drop_id").agg(
        F.min("edition").alias("edition")
    )
    edited_accounts = state.filter("has_news").select("account")
    runs = valid_drops.join(drop_editions, ["account", "drop_id"], "left").unionByName(
        edited_accounts, allowMissingColumns=True
    )
    is_new = isnotnull("drop_id") & ~(col("edition") <= col("number")).eqNullSafe(True)
    account_window = Window.partitionBy("account")
    is_edits_only = (
        isnull("drop_id")
        & (col("number") > 0)
        & (count_if(is_new).over(account_window) == 0)
    )
    batch_id = (
        when(is_new, count_if(is_new).over(account_window.orderBy("drop_id")))
        .when(is_edits_only, 1)
        .otherwise(0)
    )
    runs = (
        runs.join(state, "account")
        .withColumn("turn", batch_id)
        .filter("drop_id IS NOT NULL OR turn > 0")
    )
    return runs.withColumn("number", col("number") + col("turn"))


def _load_initial_state(
    accounts: Accounts, editions: Editions, outputs: Outputs, strict: bool = False
) -> InitialState:
    """Load each account's current edition and merge in any cells edited in its source history since then.

    If both files changed the same cell, the source history takes precedence and the conflict is reported. An account
    with a corrupt edition is reported and left unchanged.
    """
    source_histories = accounts.histories
    if source_histories.layout.volume_type == FRACTIONAL:
        Folder(outputs.spark, outputs.folder).make(FRACTIONAL_MARKER)
    source_files = source_histories.summaries.select(*DECODED_COLUMNS).union(
        source_histories.cells.select(*DECODED_COLUMNS)
    )
    if not editions.exist():
        state = source_histories.accounts.withColumns(
            {"number": lit(0), "has_news": lit(True)}
        )
        return InitialState(
            state, source_histories.rows, _with_snapshot_paths(source_files, state)
        )

    current = editions.current().join(accounts.complete, "account", "left_semi")
    edition_files = editions.decode(current)
    summaries = edition_files.filter(is_summary()).withColumn("role", lit(HISTORY))
    faults = find_folder_faults(
        current.withColumnRenamed("path", "folder"), summaries
    ).select("account", inline("faults"))
    faults = scratch.checkpoint(
        describe_faults(faults.withColumn("path", concat(lit(f"{FOLDER}/"), "path")))
    )
    if strict:
        drops.raise_on_faults(faults)
    outputs.report("workbook_faults", faults)

    state = source_histories.accounts.drop("columns").join(
        faults, "account", "left_anti"
    )
    state = state.join(
        current.select("account", "number", col("source").alias("taken_in")),
        "account",
        "left",
    )
    state = scratch.checkpoint(
        state.fillna({"number": 0}).withColumn(
            "has_news", expr("NOT source <=> taken_in")
        )
    )
    edited_accounts = state.filter("has_news")
    new_snapshots = _with_snapshot_paths(source_files, edited_accounts)
    if edited_accounts.isEmpty():
        histories = Histories.of(edition_files, source_histories.layout)
        rows = histories.rows
        new_snapshots = new_snapshots.limit(0)
    else:
        base_keys = edited_accounts.select("account", col("taken_in").alias("source"))
        base_snapshots = (
            _open_snapshot_table(outputs, new_snapshots)
            .read()
            .join(base_keys, ["account", "source"], "left_semi")
        )
        versions = (
            edition_files,
            source_files.join(edited_accounts, "account", "left_semi"),
            base_snapshots,
        )
        histories = Histories.of(
            reduce(DataFrame.union, [df.select(*DECODED_COLUMNS) for df in versions]),
            source_histories.layout,
        )
        rows, conflicts = histories.merged()
        outputs.report("account_edit_conflicts", conflicts)
    return InitialState(
        state.drop("taken_in").join(histories.accounts.drop("source"), "account"),
        rows,
        new_snapshots,
    )


def _with_snapshot_paths(source_files: DataFrame, accounts: DataFrame) -> DataFrame:
    return source_files.join(
        accounts.select("account", "source"), "account"
    ).withColumn("path", path_as_taken_in())


def _open_snapshot_table(outputs: Outputs, template_df: DataFrame) -> ParquetTable:
    """Open the table of ingested source history snapshots, the baseline for detecting later edits."""
    return outputs.table("own_histories", template_df, ["path", "row_no"])


def _summarize_runs(
    runs: DataFrame, rows: DataFrame, merged: DataFrame, layout: Layout
) -> DataFrame:
    populated_cells = F.filter(
        "extra_cells",
        lambda cell: null_if_missing(text_of_cell(cell), layout).isNotNull(),
    )
    metrics = rows.groupBy("account").agg(
        count("*").alias("row_count"),
        count_if(isnull("search_volume")).alias("null_volumes"),
        F.sum("search_volume").alias("total_volume"),
        F.sum(size(populated_cells)).alias("extra_cells"),
    )
    added_counts = merged.groupBy("account").agg(count("drop_id").alias("added"))
    summary = runs.filter(isnotnull("drop_id")).select("account", "drop_id", "columns")
    summary = summary.join(metrics, "account", "left").join(
        added_counts, "account", "left"
    )
    return summary.fillna(
        0, ["row_count", "added", "null_volumes", "extra_cells"]
    ).select(
        "account",
        col("drop_id").alias("drop_name"),
        *("row_count", "added", "null_volumes", "total_volume"),
        col("columns.header").alias("extra_headers"),
        "extra_cells",
    )
