"""Individual refresh steps, in pipeline order, for tracing the lineage of a row or value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, transform

from termtide.functions.cells import null_if_missing
from termtide.functions.periods import header_period, make_period
from termtide.layout import LEGACY_GUARDS, STANDARD_LAYOUT, Layout
from termtide.operators import catalog, drops, feeds, history, keywords, update
from termtide.operators.dealing import count_rows_by_month
from termtide.operators.extras import restore_column_names
from termtide.plans.inputs import Inputs
from termtide.plans.refresh import monthly_update, store_history
from termtide.schema import (
    DELIVERY_KEY,
    DIMS,
    FEED_ROW_KEY,
    HISTORY_COLUMNS,
    PRIMARY,
    SECONDARY,
)
from termtide.sinks.outputs import Outputs
from termtide.sources.tables import read_table


def parse_header_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each primary file's reporting month from its volume column header."""
    files = drops.tag_market(read_table(spark, input_dir, "feed_files")).filter(
        col("feed") == PRIMARY
    )
    headers = files.select(
        "file_id",
        *DELIVERY_KEY,
        get("header", STANDARD_LAYOUT.primary_volume).alias("volume_header")
    )
    return headers.withColumns(header_period(col("volume_header"))).withColumnRenamed(
        "period", "date"
    )


def normalize_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace missing-value placeholders in the primary feed's cells with null."""
    df = read_table(spark, input_dir, "primary_feed")
    return df.withColumn(
        "cells", transform("cells", lambda cell: null_if_missing(cell))
    )


def project_primary_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the keyword and the current month's cell from each primary feed row."""
    return feeds.project_feed(read_table(spark, input_dir, "primary_feed"), PRIMARY)


def project_secondary_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the keyword and the volume cell from each secondary feed row."""
    return feeds.project_feed(read_table(spark, input_dir, "secondary_feed"), SECONDARY)


def tag_market(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag the rows of every non-hidden file, valid or not, with the market parsed from the file name."""
    return Inputs.read(spark, input_dir).delivered_rows.select(
        "file_id", "file_name", *FEED_ROW_KEY, "keywords"
    )


def align_feed_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align paired secondary rows to the primary feed's column names, which also assigns them its month."""
    df = Inputs.read(spark, input_dir).feed_rows.filter(col("feed") == SECONDARY)
    return df.select(*FEED_ROW_KEY, "keywords", "search_volume", "volume_header")


def promote_volume_column(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each feed row's raw cell from the month column, along with the parsed ``search_volume``."""
    return Inputs.read(spark, input_dir).feed_rows.select(
        *FEED_ROW_KEY, "volume_header", "volume_cell", "search_volume"
    )


def union_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union both feeds of all valid drops into one typed table, before deduplication."""
    df = Inputs.read(spark, input_dir).feed_rows
    return df.select(
        *FEED_ROW_KEY, "keywords", "search_volume", "volume_header", "period"
    )


def unpivot_monthly_volumes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the primary feed's month columns into rows of keyword, month and volume."""
    inputs = Inputs.read(spark, input_dir)
    unpivoted_df = feeds.unpivot_months(
        feeds.extract_keyword_rows(inputs.table("primary_feed")), inputs.accepted
    )
    dated_df = unpivoted_df.withColumnRenamed("period", "date")
    return dated_df.select(
        *DELIVERY_KEY,
        "row_no",
        "position",
        "keywords",
        "month",
        "year",
        "date",
        "search_volume"
    )


def dedup_feed_keep_last(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep the last row per raw keyword, for markets present in both feeds."""
    return feeds.merge_feeds(Inputs.read(spark, input_dir).feed_rows.filter("paired"))


def union_markets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the merged feeds of all markets, paired or not, as one table."""
    return feeds.merge_feeds(Inputs.read(spark, input_dir).feed_rows)


def lower_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw feed keyword with the lowercase form used as its join key."""
    df = Inputs.read(spark, input_dir).feed_rows
    return keywords.lower_keywords(
        df.select(*FEED_ROW_KEY, col("keywords").alias("as_written"), "keywords")
    )


def default_missing_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill optional columns missing from a catalog sheet with ``-``, leaving keywords unchanged."""
    inputs = Inputs.read(spark, input_dir)
    return catalog.read_dimensions(
        inputs.table("catalog_sheets"), inputs.table("catalog_rows")
    )


def conform_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the catalog to the history's eleven dimensions and report sheets missing a required header."""
    inputs = Inputs.read(spark, input_dir)
    Outputs(spark, output_dir).report(
        "catalog_faults", catalog.find_sheet_faults(inputs.table("catalog_sheets"))
    )
    return inputs.entries


def conform_catalog_legacy_guards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the catalog to legacy history keys, for reloading older months, and report rejected sheets."""
    inputs = Inputs.read(spark, input_dir)
    sheets = inputs.table("catalog_sheets")
    Outputs(spark, output_dir).report(
        "catalog_faults", catalog.find_sheet_faults(sheets, LEGACY_GUARDS)
    )
    return catalog.apply_guards(inputs.entries, sheets, LEGACY_GUARDS)


def cast_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each catalog entry per delivery with the header's month and a numeric year, as in the history."""
    inputs = Inputs.read(spark, input_dir)
    expanded_df = update.expand_entries_by_delivery(inputs.entries, inputs.accepted)
    return expanded_df.select(
        *DELIVERY_KEY, "catalog_row_no", "keywords", "month", "year"
    )


def enrich_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each catalog entry per delivery, joined to the feed row that supplies its volume, if any."""
    offers = Inputs.read(spark, input_dir).offers
    return offers.select(
        *DELIVERY_KEY, "catalog_row_no", *DIMS, "feed", "feed_row_no", "search_volume"
    )


def project_canonical(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the history's fifteen columns from the monthly update, in schema order."""
    return monthly_update(Inputs.read(spark, input_dir)).select(*HISTORY_COLUMNS)


def month_start_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the month start date from each history row's month and year, or null if they are invalid."""
    return read_table(spark, input_dir, "volume_history").select(
        "row_no", "month", "year", make_period().alias("period")
    )


def truncate_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Truncate the timestamps in the manually maintained history to dates."""
    return restore_column_names(
        history.truncate_dates(Inputs.read(spark, input_dir).history)
    )


def union_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the history and the monthly update, keeping duplicate keys. ``drop_id`` is null on history rows."""
    inputs = Inputs.read(spark, input_dir)
    offers = monthly_update(inputs).select(*HISTORY_COLUMNS, *DELIVERY_KEY)
    return restore_column_names(
        history.union_history_and_offers(inputs.history, offers)
    )


def dedup_history_keep_last(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the refresh and return the history it would write, with each row's provenance."""
    inputs = Inputs.read(spark, input_dir)
    month_counts = count_rows_by_month(inputs.history) + inputs.offer_sizes
    return restore_column_names(
        history.merge_offers(inputs.history, inputs.offers, month_counts)
    )


def write_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Write the refreshed history partitioned by month, then read it back and return monthly totals."""
    stored_df = store_history(
        *Inputs.read(spark, input_dir, layout).for_writing(Outputs(spark, output_dir))
    ).read()
    return stored_df.groupBy(make_period().alias("period")).agg(
        count("*").alias("row_count"),
        count("drop_id").alias("loaded_rows"),
        F.sum("search_volume").alias("total_volume"),
    )
