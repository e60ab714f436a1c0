"""Feed audits: inconsistencies in vendor data within a delivery and between deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lower,
    max_by,
    min_by,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from termtide.operators.feeds import align_feeds
from termtide.operators.joins import broadcast_if_local, materialize_lookup, salted_join
from termtide.operators.keywords import drop_missing_keywords
from termtide.operators.rows import keep_last
from termtide.schema import DELIVERY_KEY, SECONDARY


def find_superseded_rows(feed_rows_df: DataFrame) -> DataFrame:
    """Return each row superseded by a later row for the same keyword, with the retained row and the reason."""
    row_cols = ["feed", "row_no", "keywords", "search_volume"]
    dedup_keys = [*DELIVERY_KEY, "folded"]
    normalized_df = feed_rows_df.select(
        *DELIVERY_KEY, *row_cols, lower("keywords").alias("folded")
    )
    duplicate_keys_df = keep_last(
        normalized_df,
        dedup_keys,
        [col("feed") == SECONDARY, "row_no"],
        rivals=count("*"),
    ).filter("rivals > 1")
    retained_df = duplicate_keys_df.select(*dedup_keys, *row_cols).toDF(
        *dedup_keys, "winner_feed", "winner_row_no", "winner_text", "winner_volume"
    )
    is_other_feed = col("feed") != col("winner_feed")
    reason = (
        when(is_other_feed, "other_feed")
        .when(col("keywords") != col("winner_text"), "case_variant")
        .otherwise("repeat")
    )
    return (
        salted_join(normalized_df, retained_df, dedup_keys, "row_no")
        .filter(is_other_feed | (col("row_no") != col("winner_row_no")))
        .withColumns(
            {
                "reason": reason,
                "erased": isnotnull("search_volume") & isnull("winner_volume"),
            }
        )
        .drop("folded", "winner_text")
    )


def compare_feeds(feed_rows_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Measure the keyword overlap and volume difference between the two feeds for each delivery that has both."""
    in_primary = isnotnull("primary_row_no")
    in_secondary = isnotnull("secondary_row_no")
    primary_volume = col("primary_volume")
    secondary_volume = col("secondary_volume")
    has_both_volumes = primary_volume.isNotNull() & secondary_volume.isNotNull()
    count_conditions = {
        "primary_only": in_primary & ~in_secondary,
        "secondary_only": in_secondary & ~in_primary,
        "in_both": in_primary & in_secondary,
        "compared": has_both_volumes,
        "agreeing": primary_volume == secondary_volume,
        "erased": in_secondary & primary_volume.isNotNull() & secondary_volume.isNull(),
    }
    primary_decimal = when(has_both_volumes, primary_volume.cast("decimal(20,0)"))
    relative_diff = try_divide(
        F.sum(F.abs(primary_decimal - secondary_volume)).cast("double"),
        F.sum(F.abs(primary_decimal)).cast("double"),
    )
    return (
        align_feeds(drop_missing_keywords(feed_rows_df).filter("paired"))
        .unionByName(
            deliveries_df.filter("paired").select(*DELIVERY_KEY),
            allowMissingColumns=True,
        )
        .groupBy(*DELIVERY_KEY)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            relative_diff.alias("relative_gap")
        )
    )


def find_volume_revisions(reported_months_df: DataFrame) -> DataFrame:
    """Find keyword-months for which the primary vendor reported different volumes over time."""
    partition_cols = ["hash", "market", "keywords", "period"]
    # Each window partition holds one report per drop. Leading with the hash avoids most string comparisons in the sort.
    report_window = Window.partitionBy(*partition_cols).orderBy("drop_id", "position")
    volume = col("search_volume")
    return (
        drop_missing_keywords(reported_months_df)
        .filter(volume.isNotNull())
        .withColumn("hash", xxhash64(*partition_cols[1:]))
        .withColumns(
            {
                "report_no": row_number().over(report_window),
                "before": lag(volume).over(report_window),
            }
        )
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("reports"),
            count_if(volume != col("before")).alias("changes"),
            min_by(volume, "report_no").alias("first_volume"),
            max_by(volume, "report_no").alias("last_volume"),
            F.max("drop_id").alias("last_drop_id"),
            F.min(volume).alias("min_volume"),
            F.max(volume).alias("max_volume"),
        )
        .filter(col("changes") > 0)
        .drop("hash")
    )


def compute_keyword_churn(
    deduped_feed_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return the keywords gained or lost in each delivery compared with the market's previous delivery."""
    market_window = Window.partitionBy("market").orderBy("drop_id")
    adjacent_drops_df = deliveries_df.select(
        *DELIVERY_KEY,
        lag("drop_id").over(market_window).alias("before"),
        lead("drop_id").over(market_window).alias("after")
    )
    keyword_window = Window.partitionBy("market", "keywords").orderBy("drop_id")
    is_gained = isnotnull("before") & ~lag("drop_id").over(keyword_window).eqNullSafe(
        col("before")
    )
    is_lost = isnotnull("after") & ~lead("drop_id").over(keyword_window).eqNullSafe(
        col("after")
    )
    events = array(
        when(
            is_gained,
            expr("struct(drop_id, before AS previous_drop_id, 'gained' AS change)"),
        ),
        when(
            is_lost,
            expr(
                "struct(after AS drop_id, drop_id AS previous_drop_id, 'lost' AS change)"
            ),
        ),
    )
    return (
        drop_missing_keywords(deduped_feed_df)
        .join(
            broadcast_if_local(materialize_lookup(adjacent_drops_df)),
            list(DELIVERY_KEY),
        )
        .withColumn("events", events)
        .select("market", "keywords", "search_volume", inline("events"))
        .filter(isnotnull("change"))
        .select(
            "market",
            "drop_id",
            "keywords",
            "previous_drop_id",
            "change",
            "search_volume",
        )
    )
