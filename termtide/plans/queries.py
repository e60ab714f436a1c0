"""Entry points that run the refresh and history repair jobs on an input folder.

Jobs write to ``output_dir``, which defaults to a new folder in the shared scratch space.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termtide import scratch
from termtide.layout import FRACTIONAL, LEGACY_GUARDS, STANDARD_LAYOUT, Layout
from termtide.plans import refresh
from termtide.plans.catch_up import catch_up
from termtide.plans.inputs import Inputs
from termtide.plans.offer_archive import OfferArchive
from termtide.plans.staging import stage_markets
from termtide.plans.undo import first_superseded_drop, undo_load
from termtide.sinks.history_table import HistoryTable
from termtide.sinks.outputs import Outputs


def refresh_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    strict: bool = False,
) -> DataFrame:
    """Run the full monthly job: add all valid drops to the stored history without changing previously loaded rows."""
    return refresh.refresh(
        Inputs.read(spark, input_dir, layout), Outputs(spark, output_dir), strict
    )


def merge_feeds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Phase 1: merge and store each delivery's two feeds. The secondary feed takes precedence for shared keywords."""
    return refresh.store_merged_feeds(
        Inputs.read(spark, input_dir, layout), Outputs(spark, output_dir)
    )


def build_monthly_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Phase 2: return each delivery's volume for every tracked keyword, in the history schema."""
    inputs = Inputs.read(spark, input_dir, layout)
    refresh.report_drop_faults(inputs, Outputs(spark, output_dir))
    return refresh.monthly_update(inputs)


def append_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Phase 3: append new keys to the stored history and return them with the source of each volume."""
    return refresh.append(
        *_prepare_write(input_dir, Outputs(spark, output_dir), layout)
    )


def load_pending_drops(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load drops missing from the ledger and return the updated ledger. Safe to rerun after an interrupted write."""
    outputs = Outputs(spark, output_dir)
    inputs, history = _prepare_write(input_dir, outputs, layout)
    return catch_up(inputs, outputs, history.start())


def write_by_market(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Stage each market's latest merged feed, overwriting only the partitions of delivered markets."""
    return stage_markets(
        Inputs.read(spark, input_dir, layout), Outputs(spark, output_dir)
    )


def import_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Import a manual history into a month-partitioned table: deduplicate keys, normalize dates, keep extra columns."""
    _, history = _prepare_write(input_dir, Outputs(spark, output_dir), layout)
    return history.start().values("row_no")


def archive_drops(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Archive each drop's accepted and rejected offers, so an undo needs neither its files nor the current catalog.

    All valid drops are loaded first. Returns counts per archived delivery and action. No input is moved or deleted.
    """
    outputs = Outputs(spark, output_dir)
    inputs, history = _prepare_write(input_dir, outputs, layout)
    inputs = inputs.without(history.steps.undone())
    inputs.offers = scratch.as_table(inputs.offers, "offers")
    archive = OfferArchive(outputs, refresh.store_history(inputs, history))
    archive.add(inputs)
    return archive.tally()


def undo_drop(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    drop_id: int | None = None,
) -> DataFrame:
    """Permanently roll back a drop loaded in error, including every volume that it supplied or corrected.

    All valid drops are loaded first. ``drop_id`` defaults to the first drop whose month was redelivered.
    """
    outputs = Outputs(spark, output_dir)
    inputs, history = _prepare_write(input_dir, outputs, layout)
    refresh.store_history(inputs, history)
    return undo_load(
        inputs,
        outputs,
        history,
        first_superseded_drop(inputs) if drop_id is None else drop_id,
    )


def _prepare_write(
    input_dir: str, outputs: Outputs, layout: Layout
) -> tuple[Inputs, HistoryTable]:
    return Inputs.read(outputs.spark, input_dir, layout).for_writing(outputs)
