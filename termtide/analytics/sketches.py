"""Approximate aggregations using bounded-size sketches that are built per partition and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from termtide.functions.periods import get_period_year
from termtide.functions.text import words
from termtide.operators.history import filter_valid_periods, get_observations
from termtide.operators.keywords import drop_missing_keywords

# 2**14 registers give a sketch of at most 16 KB with a standard error of 0.8%.
HLL_PRECISION_BITS = 14

DEFAULT_PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# This many counters keep the error in a word's count below 0.03% of the total word count.
MAX_TRACKED_WORDS = 10_000
MIN_FREQUENT_WORD_SHARE = 0.0095


def build_keyword_sketches(history_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct keywords per country and month."""
    # Hash the keywords first, because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64(lower("keywords")), HLL_PRECISION_BITS)
    return (
        filter_valid_periods(drop_missing_keywords(history_df))
        .groupBy("country", "period")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_keywords(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct keywords per country and month, per country and overall. A month may have several sketches."""
    level = (
        when(grouping("country") == 1, "all")
        .when(grouping("period") == 1, "country")
        .otherwise("month")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    estimates_df = sketches_df.rollup("country", "period").agg(
        level.alias("level"), estimate.alias("keyword_estimate")
    )
    return estimates_df.select("level", "country", "period", "keyword_estimate")


def estimate_volume_quantiles(
    history_df: DataFrame, percentiles: tuple[int, ...] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate quantiles of the observed volumes per country and year."""
    quantiles = percentile_approx(
        "search_volume",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        get_observations(history_df, ["country"])
        .filter(isnotnull("search_volume"))
        .groupBy("country", get_period_year().alias("year"))
        .agg(
            count("*").alias("observations"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("volumes"),
        )
        .select("*", explode("volumes").alias("percent", "volume"))
        .select("country", "year", "percent", "observations", "volume")
    )


def find_frequent_words(
    feed_rows_df: DataFrame, min_share: float = MIN_FREQUENT_WORD_SHARE
) -> DataFrame:
    """Find the words whose estimated share of a market's words is at least ``min_share``.

    The default allows for estimation error, so every word with a true share of 1% or more is returned.
    """
    top_words = call_function(
        "approx_top_k", col("word"), lit(int(2 / min_share)), lit(MAX_TRACKED_WORDS)
    )
    return (
        feed_rows_df.select("market", explode(words(lower("keywords"))).alias("word"))
        .groupBy("market")
        .agg(count("*").alias("total_words"), top_words.alias("commonest"))
        .select("*", inline("commonest").alias("word", "count_estimate"))
        .filter(col("count_estimate") >= col("total_words") * min_share)
        .select("market", "word", "total_words", "count_estimate")
    )
