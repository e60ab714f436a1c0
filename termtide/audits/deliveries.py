"""Delivery audits: the completeness and catalog coverage of each file drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from termtide.functions.periods import header_period
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators.catalog import has_required_headers
from termtide.operators.drops import deliveries, tag_market
from termtide.operators.joins import null_safe_join
from termtide.operators.update import expand_entries_by_delivery
from termtide.schema import DELIVERY_KEY, FEEDS, PRIMARY, SECONDARY


def summarize_feed_pairs(
    files_df: DataFrame, primary_df: DataFrame, secondary_df: DataFrame
) -> DataFrame:
    """Report which feeds were delivered and their row counts, per drop and market."""
    feed_rows_df = primary_df.withColumn("feed", lit(PRIMARY)).unionByName(
        secondary_df.withColumn("feed", lit(SECONDARY))
    )
    row_counts_df = tag_market(files_df).join(
        feed_rows_df.groupBy("file_id", "feed").count(), ["file_id", "feed"], "left"
    )
    file_cols = {"file_id": col("file_id"), "rows": zeroifnull("count")}
    pivot_cols = {
        f"{feed}_{name}": when(col("feed") == feed, expr)
        for name, expr in file_cols.items()
        for feed in FEEDS
    }
    pairs_df = row_counts_df.groupBy(*DELIVERY_KEY).agg(
        *[F.max(expr).alias(name) for name, expr in pivot_cols.items()]
    )
    state = (
        when(isnull("secondary_file_id"), "primary_only")
        .when(isnull("primary_file_id"), "secondary_only")
        .otherwise("paired")
    )
    return pairs_df.select(*DELIVERY_KEY, state.alias("state"), *pivot_cols)


def reconcile_markets(
    files_df: DataFrame,
    sheets_df: DataFrame,
    catalog_rows_df: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Reconcile the markets delivered in each drop against those expected by the catalog."""
    period = header_period(get("header", layout.primary_volume), layout)["period"]
    delivered_df = (
        tag_market(files_df)
        .filter(col("feed") == PRIMARY)
        .select(*DELIVERY_KEY, "file_id", period.alias("period"))
    )
    # A workbook has few enough sheets to collect into a single array.
    catalog_markets = sheets_df.agg(collect_list("market")).scalar()
    expected_df = (
        files_df.select("drop_id").distinct().withColumn("tabs", catalog_markets)
    )
    expected_df = expected_df.select("drop_id", explode("tabs").alias("market"))
    catalog_df = sheets_df.join(
        catalog_rows_df.groupBy("market").count(), "market", "left"
    ).select(
        "market",
        has_required_headers().alias("usable"),
        zeroifnull("count").alias("catalog_row_count"),
    )
    state = (
        when(isnull("file_id"), "not_delivered")
        .when(isnull("usable"), "no_sheet")
        .when(~col("usable"), "unusable_sheet")
        .otherwise("matched")
    )
    joined_df = expected_df.join(delivered_df, list(DELIVERY_KEY), "full").join(
        catalog_df, "market", "left"
    )
    return joined_df.select(
        *DELIVERY_KEY, state.alias("state"), "period", "catalog_row_count"
    )


def compute_catalog_coverage(
    entries_df: DataFrame, accepted_df: DataFrame, deduped_feed_df: DataFrame
) -> DataFrame:
    """Count the catalog entries per delivery that have a volume from each feed, a null volume or no matching row."""
    # Pre-aggregate so that each keyword contributes one row to the join, however many banks track it.
    entry_counts_df = entries_df.groupBy("market", "keywords").count()
    joined_df = null_safe_join(
        expand_entries_by_delivery(entry_counts_df, accepted_df),
        deduped_feed_df,
        [*DELIVERY_KEY, "keywords"],
        "left",
    )
    feed = col("feed")
    has_volume = isnotnull("search_volume")
    count_conditions = {
        "entries": lit(True),
        "from_primary": has_volume & (feed == PRIMARY),
        "from_secondary": has_volume & (feed == SECONDARY),
        "blank": ~has_volume & feed.isNotNull(),
        "unmatched": feed.isNull(),
    }
    all_deliveries_df = deliveries(accepted_df).select(
        *DELIVERY_KEY, col("period").alias("date")
    )
    return (
        joined_df.unionByName(all_deliveries_df, allowMissingColumns=True)
        .groupBy(*DELIVERY_KEY, col("date").alias("period"))
        .agg(
            *[
                zeroifnull(F.sum(when(condition, col("count")))).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumn(
            "coverage",
            try_divide(col("from_primary") + col("from_secondary"), "entries"),
        )
    )
