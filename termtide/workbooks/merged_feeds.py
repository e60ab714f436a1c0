"""Export merged feeds as workbooks in an output folder. Delivered files are never modified."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, concat_ws, lit, row_number

from termtide import scratch
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators import feeds
from termtide.schema import DELIVERY_KEY, KEYWORDS_HEADER, SECONDARY
from termtide.sinks.outputs import Outputs
from termtide.sinks.workbooks import write_workbooks
from termtide.sources.files import FileTree
from termtide.workbooks.accounts import load_and_validate_accounts
from termtide.workbooks.folders import AccountFiles


def merge_account_feeds(
    source: AccountFiles, outputs: Outputs, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Write each delivery's merged feed to ``merged/ACCOUNT/DROP/MARKET.xlsx`` and return the rows written."""
    inputs = load_and_validate_accounts(source, outputs, layout).inputs
    delivery_key = ["account", *DELIVERY_KEY]
    # A delivery has at most two sheets, which bounds the size of each window partition.
    delivery_window = Window.partitionBy(*delivery_key).orderBy(
        col("feed") == SECONDARY, "row_no"
    )
    line_no = row_number().over(delivery_window).cast("long").alias("line_no")
    columns = ["keywords", "search_volume"]
    merged = scratch.checkpoint(
        feeds.merge_feeds(inputs.feed_rows).select(
            *delivery_key, line_no, *columns, "volume_header"
        )
    )
    workbooks = inputs.deliveries.select(
        *delivery_key,
        concat_ws("/", *delivery_key).alias("name"),
        col("market").alias("sheet"),
        array(lit(KEYWORDS_HEADER), "volume_header").alias("header"),
    )
    write_workbooks(
        workbooks,
        merged,
        FileTree(merged.sparkSession, outputs.path("merged")),
        delivery_key,
        columns,
        ["line_no"],
    )
    return merged.withColumnRenamed("drop_id", "drop_name")
