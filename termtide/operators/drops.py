"""Validate delivered files for loading, using only their names and headers.

A drop is one batch of files: a workbook per market from the primary vendor, and for some markets one
of the same name from the secondary vendor. One invalid file rejects the whole drop; a drop that passes
validation is flagged as ``sound``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    concat_ws,
    dense_rank,
    desc,
    explode,
    format_string,
    get,
    isnull,
    left,
    length,
    map_from_arrays,
    size,
    try_element_at,
    when,
    zeroifnull,
)

from termtide.functions.cells import collect_matching_labels, string_array_literal
from termtide.functions.periods import header_period
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators.catalog import has_required_headers
from termtide.schema import (
    FEEDS,
    KEYWORDS_HEADER,
    KEYWORDS_SHEET,
    PRIMARY,
    WORKBOOK_SUFFIX,
    with_account_key,
)

FAULT_MESSAGES = {
    "absent": "does not exist",
    "unreadable": "is not a readable xlsx workbook",
    "bad_history_header": "lacks a header that a history needs",
    "unknown_export": "comes from no export that is on record",
    "no_keywords_sheet": f"has no sheet named {KEYWORDS_SHEET}",
    "too_narrow": "ends before its volume column",
    "bad_first_header": f"does not head its keyword column {KEYWORDS_HEADER}",
    "bad_period": "names no month and year in its volume header",
    "no_catalog_sheet": "is for a market without a catalog sheet",
    "bad_catalog_sheet": "is for a market whose catalog sheet lacks a required header",
}


class FaultyDropError(ValueError):
    """Raised when a strict load encounters an invalid file or cell. Nothing is written."""


def is_feed_workbook() -> Column:
    """Check whether ``feed`` and ``file_name`` identify a feed workbook, not a hidden, lock or unrelated file."""
    name = col("file_name")
    return (
        col("feed").isin(*FEEDS)
        & name.endswith(WORKBOOK_SUFFIX)
        & ~name.rlike(r"\A(\.|~\$)")
    )


def tag_market(files: DataFrame) -> DataFrame:
    """Filter to feed workbooks and add ``market``, the file name without its extension."""
    market = left("file_name", length("file_name") - len(WORKBOOK_SUFFIX))
    return files.filter(is_feed_workbook()).withColumn("market", market)


def pair_feed_files(files: DataFrame) -> DataFrame:
    """Return feed workbooks with their market, flagged as ``paired`` if the drop has that market in both feeds."""
    market_window = Window.partitionBy(*with_account_key(files, "drop_id", "market"))
    # Repartition by drop so that this window and the downstream per-drop windows share one shuffle.
    by_drop = tag_market(files).repartition(*with_account_key(files, "drop_id"))
    return by_drop.withColumn(
        "paired", F.min("feed").over(market_window) != F.max("feed").over(market_window)
    )


def inspect_files(
    files: DataFrame, sheets: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Validate feed workbooks, adding their pairing, period, ``faults`` and a ``sound`` flag for valid drops.

    A secondary file inherits the period of its paired primary file. ``market_rank`` is 1 for the market name
    that sorts last in a drop, which takes precedence when two markets supply the same key.
    """
    is_primary = col("feed") == PRIMARY
    drop_window = Window.partitionBy(*with_account_key(files, "drop_id"))
    market_window = Window.partitionBy(*with_account_key(files, "drop_id", "market"))
    primary_header = when(is_primary, get("header", layout.primary_volume))
    min_columns = (
        when(is_primary, max(layout.primary_keyword, layout.primary_volume) + 1)
        .when(col("paired"), max(layout.secondary_keyword, layout.secondary_volume) + 1)
        .otherwise(0)
    )
    checks = {
        "no_keywords_sheet": ~array_contains("sheet_names", KEYWORDS_SHEET).eqNullSafe(
            True
        ),
        "too_narrow": zeroifnull(array_size("header")) < min_columns,
        "bad_first_header": is_primary
        & ~get("header", layout.primary_keyword).eqNullSafe(KEYWORDS_HEADER),
        "bad_period": is_primary & isnull("period"),
        "no_catalog_sheet": is_primary & isnull("usable"),
        "bad_catalog_sheet": is_primary & ~col("usable"),
    }
    market_key = with_account_key(files, "market")
    return (
        pair_feed_files(files)
        .withColumn(
            "volume_header",
            when(is_primary, primary_header).otherwise(
                F.max(primary_header).over(market_window)
            ),
        )
        .withColumns(header_period(col("volume_header"), layout))
        .join(
            sheets.select(*market_key, has_required_headers().alias("usable")),
            market_key,
            "left",
        )
        .withColumn("faults", collect_matching_labels(checks))
        .withColumn("sound", F.max(size("faults")).over(drop_window) == 0)
        .withColumn(
            "market_rank", dense_rank().over(drop_window.orderBy(desc("market")))
        )
    )


def fault_message(subject: Column) -> Column:
    """Build an error message from ``subject`` and the description of the ``fault`` code."""
    descriptions = map_from_arrays(
        string_array_literal(FAULT_MESSAGES),
        string_array_literal(FAULT_MESSAGES.values()),
    )
    return concat_ws(" ", subject, try_element_at(descriptions, "fault"))


def list_faults(inspected: DataFrame) -> DataFrame:
    """Return one row per file and validation error."""
    subject = format_string("%s file %s of drop %s", "feed", "file_name", "drop_id")
    return inspected.withColumn("fault", explode("faults")).select(
        *with_account_key(inspected, "file_id", "fault", "drop_id", "feed", "market"),
        fault_message(subject).alias("message"),
    )


def raise_on_faults(faults: DataFrame, max_examples: int = 20) -> None:
    """Raise ``FaultyDropError`` if there are validation errors, reporting their count and the first few messages."""
    messages = [
        row.message
        for row in faults.select("message").orderBy("message").take(max_examples)
    ]
    if messages:
        raise FaultyDropError(
            f"{faults.count()} fault(s), among them: {'; '.join(messages)}"
        )


def filter_accepted_files(inspected: DataFrame) -> DataFrame:
    """Return the files to load: primary files and paired secondary files from valid drops."""
    return inspected.filter(
        col("sound") & (col("paired") | (col("feed") == PRIMARY))
    ).select(
        *with_account_key(
            inspected, "file_id", "drop_id", "market", "market_rank", "feed", "paired"
        ),
        *("header", "volume_header", "month", "year", "period"),
    )


def deliveries(accepted: DataFrame) -> DataFrame:
    """Return one row per valid drop and delivered market, with its reporting period."""
    return accepted.filter(col("feed") == PRIMARY).drop("file_id", "feed", "header")
