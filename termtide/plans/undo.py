"""Permanently roll back an incorrectly loaded drop from the history table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit, when

from termtide import scratch
from termtide.folder import Folder
from termtide.functions.periods import make_period
from termtide.operators import versions
from termtide.operators.dealing import MonthCounts, count_rows_by_month
from termtide.operators.joins import null_safe_join
from termtide.operators.update import expand_entries_by_delivery
from termtide.plans.inputs import Inputs
from termtide.plans.journal import JOURNAL, claims, step_sizes, store_journal
from termtide.plans.offer_archive import OfferArchive
from termtide.schema import DIMS, HISTORY_KEY
from termtide.sinks.history_table import HistoryTable
from termtide.sinks.outputs import Outputs
from termtide.sinks.step_log import UNDO_ACTION


def first_superseded_drop(inputs: Inputs) -> int | None:
    """Return the first valid drop with a market and month redelivered later, or else the first valid drop."""
    by_market_month = inputs.deliveries.groupBy("market", "period")
    superseded_df = by_market_month.agg(
        F.min("drop_id").alias("drop_id"), count("*").alias("drops")
    ).filter("drops > 1")
    valid_df = inputs.files.join(inputs.faults, "drop_id", "left_anti")
    min_drop_ids = (
        df.agg(F.min("drop_id")).first()[0] for df in (superseded_df, valid_df)
    )
    return next((drop_id for drop_id in min_drop_ids if drop_id is not None), None)


def undo_load(
    inputs: Inputs, outputs: Outputs, history: HistoryTable, drop_id: int | None
) -> DataFrame:
    """Roll back a drop by replaying an initialized history's loads, backfills and restatements without it.

    Returns every row present before or after, with its volume's source ``drop_id``, its ``previous_volume`` and the
    ``action``: kept, replaced, removed, or added (when a backfill now applies under another spelling of the month).
    Manually set volumes are preserved. Rejected offers are recovered from the input and the ``OfferArchive``; any
    missing from both are lost. The undo is logged first, so the drop cannot be reloaded after an interrupted run.
    """
    if drop_id is not None:
        history.steps.once(UNDO_ACTION, [drop_id])
    archive = OfferArchive(outputs, history)
    affected_keys = scratch.as_table(
        _find_affected_keys(inputs, history, archive, drop_id), "reached"
    )
    undone_ids = history.steps.undone()
    steps = history.steps.read()
    periods = count_rows_by_month(affected_keys)
    remaining = inputs.without(undone_ids)
    claims_df = claims(remaining, steps).filter(
        make_period().isin(*filter(None, periods))
    )
    month_counts = periods + MonthCounts(
        {
            period: n
            for period, n in step_sizes(remaining, steps).items()
            if period in periods
        }
    )
    stored_df, offered_df = (
        null_safe_join(
            df.withColumn("period", make_period()),
            affected_keys,
            [*DIMS, "period"],
            "left_semi",
        ).drop("period")
        for df in (history.read(periods), claims_df)
    )
    archived_df = versions.build_claims(
        archive.offers_to(stored_df, periods).filter(~col("drop_id").isin(*undone_ids))
    )
    changes = scratch.as_table(
        versions.replay_claims(
            stored_df, offered_df.union(archived_df), undone_ids, month_counts
        ),
        "undone",
    )
    load_id = history.upsert(changes)
    if Folder(outputs.spark, outputs.path(JOURNAL)).exists():
        store_journal(history, outputs)

    unchanged_df = history.read().filter(~col("load_id").eqNullSafe(load_id))
    unchanged_df = unchanged_df.withColumns(
        dict.fromkeys(("held", "versions"), versions.stored_versions())
    )
    previous = versions.last_version("held")
    current = versions.last_version("versions")
    is_same = previous.dropFields("step", "action") == current.dropFields(
        "step", "action"
    )
    action = (
        when(current.isNull(), "removed")
        .when(previous.isNull(), "added")
        .when(is_same, "kept")
        .otherwise("replaced")
    )
    result_columns = {
        "drop_id": current["drop_id"],
        "action": action,
        "previous_volume": previous["search_volume"],
    }
    return history.shown(
        unchanged_df.unionByName(changes.drop("deleted")).withColumns(result_columns),
        *result_columns
    )


def _find_affected_keys(
    inputs: Inputs, history: HistoryTable, archive: OfferArchive, drop_id: int | None
) -> DataFrame:
    """Return keys with a version or an offer from the drop, since even a repeated volume blocks an older one."""
    offered_df = expand_entries_by_delivery(inputs.entries, inputs.accepted).filter(
        col("drop_id") == lit(drop_id)
    )
    target_id = lit(drop_id).cast("long")
    loaded_df = history.read().filter(
        (col("drop_id") == target_id)
        | array_contains("later_versions.drop_id", target_id)
    )
    archived_df = archive.offers().filter(
        (col("drop_id") == target_id) & (col("action") != versions.BACKFILL)
    )
    keys = reduce(
        DataFrame.union,
        [df.select(*HISTORY_KEY) for df in (offered_df, loaded_df, archived_df)],
    )
    return keys.distinct().withColumn("period", make_period())
