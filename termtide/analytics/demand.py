"""Search demand totals and shares.

A keyword's volume is duplicated across every bank and segment that tracks it, so each report first
deduplicates keywords at its own grain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from termtide.functions.periods import get_period_year
from termtide.functions.text import given
from termtide.operators.dealing import estimate_num_partitions
from termtide.operators.history import (
    keyword_volumes,
    get_measurements,
    keyword_volumes_with_lag,
)
from termtide.operators.ranking import add_rank_and_total


def share_of_search(history_df: DataFrame) -> DataFrame:
    """Compute each bank's share of search volume and its rank per country, segment and month."""
    group_cols = ["country", "segment", "period"]
    bank_volumes_df = (
        keyword_volumes(history_df, ["country", "segment", "bank"])
        .groupBy(*group_cols, "bank")
        .agg(count("*").alias("keyword_count"), F.sum("volume").alias("volume"))
    )
    share = try_divide("volume", col("total").cast("double"))
    ranked_df = add_rank_and_total(bank_volumes_df, group_cols, "volume", "bank")
    return ranked_df.select(
        *bank_volumes_df.columns, share.alias("share"), col("rank").alias("bank_rank")
    )


def rollup(history_df: DataFrame) -> DataFrame:
    """Roll up demand by year, country, segment and grouping, from ``level`` 4 (finest) to 0 (grand total)."""
    dedup_level = col("finest")
    level = col("level")
    partition_cols = ["country", "keywords", "year"]
    masked_dims = {
        name: when(dedup_level >= min_level, col(name))
        for min_level, name in ((3, "segment"), (4, "keywords_grouping"))
    }
    # Partition by keyword-year so that rows are exploded per level and re-aggregated without a shuffle in between.
    # A keyword-month can only be duplicated across segments and groupings, so levels 0 and 1 reuse level 2.
    deduped_df = (
        get_measurements(history_df, "country", "segment", "keywords_grouping")
        .withColumn("year", get_period_year())
        .repartition(
            estimate_num_partitions(history_df.sparkSession, history_df.count()),
            *partition_cols,
        )
        .withColumn("finest", explode(lit([2, 3, 4])))
        .withColumns(masked_dims)
        .groupBy(*partition_cols, "period", "finest", *masked_dims)
        .agg(
            count("*").alias("observations"),
            F.sum("search_volume").alias("tracked_volume"),
            F.max("search_volume").alias("volume"),
        )
    )
    return (
        deduped_df.withColumn(
            "level",
            explode(
                sequence(when(dedup_level == 2, 0).otherwise(dedup_level), dedup_level)
            ),
        )
        .withColumns(
            {
                "year": when(level >= 1, get_period_year()),
                "country": when(level >= 2, col("country")),
            }
        )
        .groupBy("level", "year", "country", "segment", "keywords_grouping")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("tracked_volume").alias("tracked_volume"),
            count_distinct("keywords").alias("keyword_count"),
            F.sum("volume").alias("unique_volume"),
        )
    )


def compute_like_for_like_growth(history_df: DataFrame) -> DataFrame:
    """Break down each country's year-over-year change into continuing, added and dropped keywords."""
    current_volume = col("volume")
    previous_volume = col("previous_volume")
    sum_exprs = {
        "continuing_change": current_volume - previous_volume,
        "added_volume": when(previous_volume.isNull(), current_volume),
        "dropped_volume": when(current_volume.isNull(), previous_volume),
        "base": when(current_volume.isNotNull(), previous_volume),
    }
    return (
        keyword_volumes_with_lag(history_df, months=12)
        .groupBy("country", "period")
        .agg(
            F.sum(current_volume).alias("volume"),
            F.sum(previous_volume).alias("volume_before"),
            count(current_volume - previous_volume).alias("continuing_keywords"),
            *[zeroifnull(F.sum(expr)).alias(name) for name, expr in sum_exprs.items()],
        )
        .dropna(subset=["volume", "volume_before"])
        .withColumn(
            "growth", when(col("base") > 0, col("continuing_change") / col("base"))
        )
        .drop("base")
    )


def cross_market_topics(history_df: DataFrame) -> DataFrame:
    """Aggregate yearly demand for topics searched in multiple countries, matching keywords by English translation."""
    topic = coalesce(lower(given("en_translations")), "keywords").alias("topic")
    deduped_df = (
        get_measurements(
            history_df.filter(isnotnull("country")), "country", "en_translations"
        )
        .groupBy(topic, "country", "keywords", "period")
        .agg(F.max("search_volume").alias("volume"))
        .withColumn("year", get_period_year())
    )
    # For each topic and year: one row per country (null keyword) and one row per keyword (null country).
    subtotals_df = deduped_df.groupingSets(
        [["topic", "year", "country"], ["topic", "year", "keywords"]],
        "topic",
        "year",
        "country",
        "keywords",
    ).agg(F.sum("volume").alias("volume"))
    country_volume = when(isnotnull("country"), col("volume"))
    country_sort_key = when(
        isnotnull("country"), struct(bitwise_not("volume"), "country")
    )
    return (
        subtotals_df.groupBy("topic", "year")
        .agg(
            count("country").alias("countries"),
            count("keywords").alias("keyword_count"),
            F.sum(country_volume).alias("volume"),
            min_by("country", country_sort_key).alias("top_country"),
            F.max(country_volume).alias("top_volume"),
        )
        .filter(col("countries") > 1)
    )
