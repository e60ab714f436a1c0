"""Build offers (candidate history rows) from deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode_outer,
    inline,
    lit,
    sort_array,
    struct,
)

from termtide.functions.periods import format_month_name, get_period_year
from termtide.operators.drops import deliveries
from termtide.operators.joins import (
    broadcast_if_local,
    build_hot_key_condition,
    salted_join_with_hot_keys,
    salted_join,
)
from termtide.operators.rows import fingerprint
from termtide.schema import (
    DELIVERY_KEY,
    DIMS,
    HISTORY_COLUMNS,
    PRIMARY,
    with_account_key,
)


def expand_entries_by_delivery(
    entries: DataFrame, accepted_files: DataFrame
) -> DataFrame:
    """Return one row per catalog entry and delivery of its market, with the delivery's reporting month.

    The month is joined by market rather than keyword, so entries missing from both feeds also get it.
    """
    delivery_months = deliveries(broadcast_if_local(accepted_files)).select(
        *with_account_key(entries, *DELIVERY_KEY),
        "market_rank",
        "month",
        "year",
        col("period").alias("date")
    )
    return entries.withColumnRenamed("row_no", "catalog_row_no").join(
        delivery_months, with_account_key(entries, "market")
    )


def count_keys_per_drop(entries: DataFrame, accepted_files: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct history keys in each drop's offers.

    Series listed in the same set of markets get the same months, so they are counted before the join with
    deliveries. The catalog is shuffled only once, regardless of the number of drops.
    """
    markets = sort_array(
        collect_set(struct(*with_account_key(entries, "market")))
    ).alias("markets")
    series_counts = (
        entries.groupBy(*fingerprint(DIMS)).agg(markets).groupBy("markets").count()
    )
    delivery_counts = expand_entries_by_delivery(
        series_counts.select("*", inline("markets")), accepted_files
    )
    monthly_counts = delivery_counts.select(
        "drop_id", "month", "year", "markets", "count"
    ).distinct()
    return monthly_counts.groupBy("drop_id").agg(F.sum("count").alias("count"))


def hot_keywords(entries: DataFrame) -> Column | None:
    """Build a condition matching generic keywords that are tracked by enough banks to require a salted join."""
    return build_hot_key_condition(
        entries, with_account_key(entries, "market", "keywords")
    )


def build_offers(
    entries: DataFrame,
    accepted_files: DataFrame,
    volumes: DataFrame,
    is_hot: Column | None,
) -> DataFrame:
    """Build offers from the deliveries, with the history columns and the lineage of each row and volume.

    ``volumes`` must have lowercased keywords. Each entry yields one offer per delivery and matching row, or one with
    a null volume if no row matches. Rows for untracked keywords are dropped. ``is_hot`` comes from ``hot_keywords``.
    """
    # Shuffle the wide entries once, before expanding them by delivery. A keyword has at most a few rows per drop.
    join_key = with_account_key(entries, "market", "keywords")
    match_struct = struct(
        "drop_id", "feed", col("row_no").alias("feed_row_no"), "search_volume"
    )
    matches = volumes.groupBy(*join_key).agg(
        collect_list(match_struct).alias("matches")
    )
    offers = expand_entries_by_delivery(
        salted_join_with_hot_keys(is_hot, entries, matches, join_key, "row_no", "left"),
        accepted_files,
    )
    delivery_matches = F.filter(
        "matches", lambda match: match["drop_id"].eqNullSafe(col("drop_id"))
    )
    offers = offers.withColumn("match", explode_outer(delivery_matches))
    return offers.withColumns(
        {name: col("match")[name] for name in ("feed", "feed_row_no", "search_volume")}
    ).select(
        *with_account_key(entries, *DELIVERY_KEY),
        "market_rank",
        "catalog_row_no",
        "feed",
        "feed_row_no",
        *HISTORY_COLUMNS
    )


def build_backfill_offers(entries: DataFrame, reports: DataFrame) -> DataFrame:
    """Build offers from the primary files' reports of earlier months, one per report and matching catalog entry."""
    reports = reports.withColumnRenamed("row_no", "feed_row_no").drop("position")
    # Group reports so each keyword string is shuffled once. Array size is bounded by the number of months and drops.
    join_key = ["market", "keywords"]
    grouped_reports = reports.groupBy(*join_key).agg(
        collect_list(struct(*reports.drop(*join_key).columns)).alias("reports")
    )
    offers = (
        salted_join(entries, grouped_reports, join_key, "row_no")
        .select("*", inline("reports"))
        .drop("row_no", "reports")
    )
    date_cols = {
        "month": format_month_name("period"),
        "year": get_period_year(),
        "date": col("period"),
    }
    return offers.withColumns({**date_cols, "feed": lit(PRIMARY)})
