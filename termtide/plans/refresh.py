"""The monthly refresh: validate the drops, merge the feeds, join to the catalog and append to the history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, lit

from termtide.executors import run_concurrently
from termtide.layout import FRACTIONAL, WHOLE
from termtide.operators import catalog, drops, feeds, update
from termtide.operators.dealing import count_rows_by_month
from termtide.operators.history import merge_offers
from termtide.operators.joins import broadcast_if_local
from termtide.operators.keywords import lower_keywords
from termtide.operators.versions import LOAD
from termtide.plans.inputs import Inputs
from termtide.schema import DELIVERY_KEY, FEED_ROW_KEY, HISTORY_COLUMNS
from termtide.sinks.history_table import HistoryTable, partition_values
from termtide.sinks.outputs import Outputs

MALFORMED_REPORTS = {
    WHOLE: "malformed_volumes",
    FRACTIONAL: "malformed_fractional_volumes",
}


def report_drop_faults(inputs: Inputs, outputs: Outputs) -> None:
    """Report every invalid file and any catalog sheets excluded by the layout's guards."""
    outputs.report("drop_faults", inputs.faults)
    if inputs.layout.guards:
        outputs.report(
            "catalog_faults",
            catalog.find_sheet_faults(
                inputs.table("catalog_sheets"), inputs.layout.guards
            ),
        )


def require_valid_inputs(inputs: Inputs) -> None:
    """Raise ``FaultyDropError`` if any file is invalid or any volume is malformed."""
    drops.raise_on_faults(inputs.faults)
    message_template = "row %s of the %s file for %s in drop %s has the volume '%s'"
    message = format_string(
        message_template, "row_no", "feed", "market", "drop_id", "cell"
    )
    drops.raise_on_faults(
        feeds.malformed_volumes(inputs.feed_rows).select(message.alias("message"))
    )


def quarantine_malformed_volumes(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Report cells that don't parse as the layout's volume type, and return the cumulative report for that type."""
    report_name = MALFORMED_REPORTS[inputs.layout.volume_type]
    return outputs.report(report_name, feeds.malformed_volumes(inputs.feed_rows)).read()


def store_merged_feeds(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Write each delivery's merged feed to its own partition, overwriting those that have changed."""
    report_drop_faults(inputs, outputs)
    delivery_keys_df = broadcast_if_local(inputs.inspected).select(*DELIVERY_KEY)
    return outputs.store(
        "merged_feeds",
        feeds.merge_feeds(inputs.feed_rows),
        FEED_ROW_KEY,
        DELIVERY_KEY,
        scope=delivery_keys_df,
    )


def monthly_update(inputs: Inputs) -> DataFrame:
    """Join each catalog entry to every matching merged feed row, keeping case variants as separate rows.

    Loads get the same winning rows more cheaply from ``Inputs.offers``, which deduplicates case variants before joining.
    """
    merged_df = lower_keywords(feeds.merge_feeds(inputs.feed_rows))
    return update.build_offers(
        inputs.entries, inputs.accepted, merged_df, inputs.hot_keywords
    ).drop("market_rank")


def append(inputs: Inputs, history: HistoryTable) -> DataFrame:
    """Insert the offered keys missing from the stored history, and return them with the source of each volume."""
    inputs = inputs.without(history.steps.undone())
    offers_df, offer_counts, _ = run_concurrently(
        history.spark, lambda: inputs.offers, lambda: inputs.offer_sizes, history.start
    )
    inserted_df = history.load(offers_df, inputs.periods, inputs.drop_ids, offer_counts)
    return inserted_df.select(*HISTORY_COLUMNS, *DELIVERY_KEY, "feed", "feed_row_no")


def store_history(inputs: Inputs, history: HistoryTable) -> HistoryTable:
    """Update the stored history with all valid drops that have not been undone.

    The first run imports the manually maintained history in the same pass. Unless it has since been edited, later
    runs only read and append to the delivered months, so their cost doesn't grow with the length of the history.
    """
    inputs = inputs.without(history.steps.undone())
    if history.is_new():
        step = lit(history.steps.once(LOAD, inputs.drop_ids))
        offers_df, offer_counts, history_counts = run_concurrently(
            history.spark,
            lambda: inputs.offers,
            lambda: inputs.offer_sizes,
            lambda: count_rows_by_month(inputs.history),
        )
        offers_df = offers_df.withColumn("step", step)
        return history.start(
            merge_offers(
                inputs.history,
                offers_df,
                offer_counts + history_counts,
                sorted_by=partition_values(),
            )
        )
    append(inputs, history)
    return history


def refresh(inputs: Inputs, outputs: Outputs, strict: bool = False) -> DataFrame:
    """Validate the drops, report their faults, load the valid ones and return the stored history."""
    inputs, history = inputs.for_writing(outputs)
    inputs = inputs.without(history.steps.undone())
    run_concurrently(
        outputs.spark, inputs.settle_feed_rows, lambda: inputs.hot_keywords
    )
    if strict:
        require_valid_inputs(inputs)
    report_drop_faults(inputs, outputs)
    run_concurrently(
        outputs.spark,
        lambda: quarantine_malformed_volumes(inputs, outputs),
        lambda: store_history(inputs, history),
    )
    return history.values()
