"""Permanently roll back an incorrectly loaded drop from the accounts' history workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from termtide import scratch
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators.joins import null_safe_join
from termtide.plans.inputs import Inputs
from termtide.sinks.outputs import Outputs
from termtide.workbooks import monthly
from termtide.workbooks.accounts import load_and_validate_accounts
from termtide.workbooks.folders import AccountFiles
from termtide.workbooks.histories import Editions
from termtide.workbooks.offer_ledger import ACCOUNT_DROP, ACCOUNT_KEY, OfferLedger


def undo_account_drops(
    source: AccountFiles,
    outputs: Outputs,
    layout: Layout = STANDARD_LAYOUT,
    account: str | None = None,
    drop_name: str | None = None,
) -> DataFrame:
    """Load all valid drops, then publish an edition without the named drop for ``account``, or all accounts that have it.

    Returns the rows whose volume came from the ``undone_drop``, with their ``previous_volume`` and an ``action``:
    ``replaced`` by the offer from the next drop (``drop_name``), ``removed`` if no other drop offered the key, or ``kept``
    if the volume was edited manually. Retained rows keep their manually added cells. The undo is recorded before it is
    applied, so the drop is never reloaded. After an interruption, or once a corrupt edition is repaired, the next call
    completes the undo.
    """
    layout = monthly.resolve_layout(outputs, layout)
    ledger = OfferLedger(outputs)
    accounts = load_and_validate_accounts(source, outputs, layout, to_load=True)
    editions = Editions(outputs.spark, outputs.path(monthly.FOLDER))
    drops_to_undo = _resolve_drops_to_undo(accounts.inputs, ledger, account, drop_name)
    current = monthly.load_drops(accounts, editions, outputs, layout)
    ledger.begin_undo(drops_to_undo)
    pending_undos = scratch.checkpoint(
        ledger.unsettled().join(current.accounts, "account", "left_semi")
    )

    rows = current.rows.join(pending_undos, "account", "left_semi")
    rows = null_safe_join(
        rows, ledger.successions(layout.volume_type), ACCOUNT_KEY, "left"
    )
    rows = scratch.as_table(_promote_successors(rows), "undone")
    changed_accounts = (
        rows.filter("action = 'removed' OR NOT search_volume <=> previous_volume")
        .select("account")
        .distinct()
    )
    next_editions = current.accounts.join(
        changed_accounts, "account", "left_semi"
    ).withColumn("number", col("number") + 1)
    editions.publish(
        scratch.checkpoint(next_editions),
        rows.filter("NOT action <=> 'removed'"),
        layout,
    )
    ledger.settle(pending_undos, ended=rows.filter("action != 'replaced'"))
    result_columns = (
        "undone_drop",
        "action",
        "previous_volume",
        "search_volume",
        "drop_name",
    )
    return rows.filter(isnotnull("action")).select(*ACCOUNT_KEY, *result_columns)


def first_superseded_drops(inputs: Inputs) -> DataFrame:
    """Return each account's first valid drop with a market and month that was later redelivered, or else its first drop."""
    by_market_period = inputs.deliveries.groupBy("account", "market", "period")
    first_drops = by_market_period.agg(
        F.min("drop_id").alias("drop_id"), (count("*") == 1).alias("alone")
    )
    return first_drops.groupBy("account").agg(
        F.min(struct("alone", "drop_id"))["drop_id"].alias("drop_id")
    )


def _resolve_drops_to_undo(
    inputs: Inputs, ledger: OfferLedger, account: str | None, drop_name: str | None
) -> DataFrame:
    """Return the drops to undo. Raise if ``drop_name`` is in neither the folders nor the ledger, as it may be a typo."""
    account_filter = lit(True) if account is None else col("account") == account
    if drop_name is None:
        return first_superseded_drops(inputs).filter(account_filter)
    known_drops = inputs.deliveries.select(*ACCOUNT_DROP).union(ledger.drops())
    matching_drops = scratch.checkpoint(
        known_drops.filter(account_filter & (col("drop_id") == drop_name))
    )
    if matching_drops.isEmpty():
        raise LookupError(
            f"No sound drop {drop_name} is known for {'any account' if account is None else account}."
        )
    return matching_drops


def _promote_successors(rows: DataFrame) -> DataFrame:
    """Replace each ``supplier`` volume with the ``successor`` volume. Rows without a supplier are unchanged, with no action."""
    volume = col("search_volume")
    has_successor = isnotnull("successor")
    # An interrupted undo may have already written the successor's volume.
    matches_offer = volume.eqNullSafe(col("supplier.volume"))
    matches_offer |= has_successor & volume.eqNullSafe(col("successor.volume"))
    should_revert = isnotnull("supplier") & matches_offer
    action = (
        when(should_revert & has_successor, "replaced")
        .when(should_revert, "removed")
        .when(isnotnull("supplier"), "kept")
    )
    result_columns = {
        "undone_drop": col("supplier.drop_id"),
        "action": action,
        "previous_volume": volume,
        "search_volume": when(should_revert, col("successor.volume")).otherwise(volume),
        "drop_name": when(should_revert, col("successor.drop_id")),
    }
    return rows.withColumns(result_columns).drop("supplier", "successor")
