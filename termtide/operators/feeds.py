"""Read the two vendor feeds by column position and reconcile them.

Feed order is primary before secondary, then ``row_no``. The last row for a keyword is kept in full, so a
null secondary volume overwrites a non-null primary volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    shiftleft,
    when,
)

from termtide.functions.cells import get_cell, get_rejection_reason, parse_volume
from termtide.functions.periods import header_period
from termtide.layout import STANDARD_LAYOUT, Layout
from termtide.operators.dealing import estimate_num_partitions
from termtide.operators.joins import broadcast_if_local
from termtide.operators.keywords import lower_keywords
from termtide.operators.rows import keep_last
from termtide.schema import DELIVERY_KEY, FEEDS, PRIMARY, SECONDARY, with_account_key

# Number of keyword-month reports equivalent in size to one history row.
REPORTS_PER_ROW = 3


def project_feed(
    df: DataFrame, feed: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Project one feed's sheet rows to ``keywords`` and the unparsed ``volume_cell``."""
    keyword_index, volume_index = {
        PRIMARY: (layout.primary_keyword, layout.primary_volume),
        SECONDARY: (layout.secondary_keyword, layout.secondary_volume),
    }[feed]
    return df.select(
        "file_id",
        lit(feed).alias("feed"),
        "row_no",
        get_cell(keyword_index, layout).alias("keywords"),
        get_cell(volume_index, layout).alias("volume_cell"),
    )


def union_feeds(
    primary: DataFrame, secondary: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Union both feeds under a common schema. ``search_volume`` is null unless it fits the layout's volume type."""
    combined = project_feed(primary, PRIMARY, layout).unionByName(
        project_feed(secondary, SECONDARY, layout)
    )
    return combined.withColumn(
        "search_volume", parse_volume(col("volume_cell"), layout.volume_type)
    )


def feed_rows(
    primary: DataFrame,
    secondary: DataFrame,
    files: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return the given files' rows joined with file metadata, such as drop and market. Also supports streaming feeds."""
    df = union_feeds(primary, secondary, layout)
    file_ids_df = (
        files.select("file_id")
        if files.isLocal()
        else files.agg(F.min("file_id"), F.max("file_id")).dropna()
    )
    if file_ids := [file_id for row in file_ids_df.collect() for file_id in row]:
        # The feed tables retain all earlier drops. A range filter lets Parquet skip them; the join alone would scan them.
        df = df.filter(col("file_id").between(min(file_ids), max(file_ids)))
    return df.join(broadcast_if_local(files), ["file_id", "feed"])


def align_feeds(df: DataFrame) -> DataFrame:
    """Return the row number and volume of each feed's last row per delivery and lowercased keyword."""
    return _last_row_per_feed(lower_keywords(df), "period")


def winners(df: DataFrame) -> DataFrame:
    """Return the last row in feed order per delivery and lowercased keyword."""
    return _resolve_feed_precedence(align_feeds(df))


def merge_feeds(df: DataFrame) -> DataFrame:
    """Keep the last row per case-sensitive keyword for markets in both feeds, and all rows for single-feed markets."""
    unpaired_row_no = when(~col("paired"), col("row_no")).alias("lone_row")
    return _resolve_feed_precedence(
        _last_row_per_feed(df, "volume_header", unpaired_row_no)
    ).select(
        *with_account_key(df, *DELIVERY_KEY),
        "feed",
        "row_no",
        "keywords",
        "search_volume",
        "volume_header",
    )


def malformed_volumes(df: DataFrame) -> DataFrame:
    """Return rows whose non-null volume cell failed to parse, with the rejection reason."""
    cell = col("volume_cell")
    return df.filter(cell.isNotNull() & isnull("search_volume")).select(
        *with_account_key(df, *DELIVERY_KEY, "feed", "row_no", "keywords"),
        cell.alias("cell"),
        get_rejection_reason(cell).alias("reason"),
    )


def extract_keyword_rows(
    primary: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Add the lowercased keyword to primary sheet rows, preserving all other columns."""
    return lower_keywords(
        primary.withColumn("keywords", get_cell(layout.primary_keyword, layout))
    )


def deduplicate_keyword_rows(
    primary: DataFrame, accepted_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Keep the last row from ``extract_keyword_rows`` per accepted file and keyword.

    Rows are partitioned by keyword across all files, with partitions sized for the unpivoted months, so comparing
    a keyword's months needs no further shuffle.
    """
    accepted_rows = primary.join(
        broadcast_if_local(accepted_files), "file_id", "left_semi"
    )
    num_months = layout.primary_volume - layout.first_earlier_volume + 1
    num_partitions = estimate_num_partitions(
        primary.sparkSession, accepted_rows.count() * num_months // REPORTS_PER_ROW
    )
    return keep_last(
        extract_keyword_rows(accepted_rows, layout).repartition(
            num_partitions, "keywords"
        ),
        ["file_id", "keywords"],
        ["row_no"],
    )


def month_columns(
    accepted_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the ``position`` and period of each volume column whose header names a month, per primary file."""
    delivery_cols = with_account_key(accepted_files, *DELIVERY_KEY, "market_rank")
    return (
        accepted_files.filter(col("feed") == PRIMARY)
        .select(
            "file_id", *delivery_cols, posexplode("header").alias("position", "title")
        )
        .filter(
            col("position").between(layout.first_earlier_volume, layout.primary_volume)
        )
        .withColumns(header_period(col("title"), layout))
        .filter(isnotnull("period"))
        .drop("title")
    )


def unpivot_months(
    df: DataFrame, accepted_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Unpivot to one row per keyword row and month column. Each header is parsed once per file, not once per row."""
    return (
        df.select("file_id", "row_no", "keywords", "cells")
        .join(month_columns(broadcast_if_local(accepted_files), layout), "file_id")
        .withColumn("volume_cell", get_cell(col("position"), layout))
        .withColumn(
            "search_volume", parse_volume(col("volume_cell"), layout.volume_type)
        )
        .drop("file_id", "cells", "volume_cell")
    )


def select_best_reports(reports: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the report with the highest ``standing``, then ``position``, per key, ignoring null volumes.

    If all non-key columns are numeric, Spark uses hash aggregation instead of sort aggregation.
    """
    # Skip null volumes here, since filtering before the aggregation would parse every cell twice.
    priority = when(
        isnotnull("search_volume"), shiftleft("standing", 32) + col("position")
    )
    agg_exprs = [
        max_by(name, priority).alias(name)
        for name in reports.drop(*key, "standing", "position").columns
    ]
    return reports.groupBy(*key).agg(*agg_exprs).filter(isnotnull("search_volume"))


def _last_row_per_feed(df: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    """Return the row number and volume of each feed's last row per group.

    Only numeric columns are aggregated, so Spark can use hash aggregation instead of sort aggregation.
    """
    agg_exprs = []
    for feed in FEEDS:
        row_no = when(col("feed") == feed, col("row_no"))
        agg_exprs += [
            F.max(row_no).alias(f"{feed}_row_no"),
            max_by("search_volume", row_no).alias(f"{feed}_volume"),
        ]
    return df.groupBy(
        *with_account_key(df, *DELIVERY_KEY), "keywords", *extra_group_cols
    ).agg(*agg_exprs)


def _resolve_feed_precedence(aligned_feeds: DataFrame) -> DataFrame:
    in_secondary = isnotnull("secondary_row_no")
    resolved_cols = {
        "feed": when(in_secondary, SECONDARY).otherwise(PRIMARY),
        "row_no": coalesce("secondary_row_no", "primary_row_no"),
        "search_volume": when(in_secondary, col("secondary_volume")).otherwise(
            col("primary_volume")
        ),
    }
    return aligned_feeds.withColumns(resolved_cols).drop(
        "primary_row_no", "primary_volume", "secondary_row_no", "secondary_volume"
    )
