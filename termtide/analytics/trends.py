"""Per-keyword trends. Each window partition holds a single keyword, so its size is bounded by the number of months."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    shiftright,
    size,
    sort_array,
    when,
    year,
)

from termtide import scratch
from termtide.functions.periods import to_month_index
from termtide.operators.history import keyword_volumes, keyword_volumes_with_lag
from termtide.operators.joins import (
    broadcast_if_local,
    null_safe_join,
    lookup_join,
    materialize_lookup,
)
from termtide.operators.ranking import top_n_per_group

COUNTRY_MONTH_KEYS = ["country", "period"]


def _keyword_month_window():
    return Window.partitionBy("keywords", "country").orderBy("month_no")


def keyword_trends(history_df: DataFrame) -> DataFrame:
    """Compute growth rates, moving averages and the year-to-date total per country, keyword and month."""
    volume = col("volume")

    def compute_growth(months: int) -> Column:
        previous_volume = col(f"before_{months}")
        return when(
            previous_volume > 0,
            (volume.cast("decimal(20,0)") - previous_volume).cast("double")
            / previous_volume,
        )

    ytd_window = Window.partitionBy("keywords", "country", year("period")).orderBy(
        "month_no"
    )
    volumes_df = keyword_volumes(history_df).withColumn("month_no", to_month_index())
    return volumes_df.withColumns(
        {
            f"before_{months}": F.max(volume).over(
                _keyword_month_window().rangeBetween(-months, -months)
            )
            for months in (1, 12)
        }
    ).select(
        "country",
        "keywords",
        "period",
        volume,
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        *[
            avg(volume)
            .over(_keyword_month_window().rangeBetween(1 - months, 0))
            .alias(f"mean_{months}")
            for months in (3, 12)
        ],
        F.sum(volume).over(ytd_window).alias("year_to_date"),
    )


def detect_spikes(
    history_df: DataFrame, min_ratio: int = 3, min_months: int = 6
) -> DataFrame:
    """Return the months whose volume is at least ``min_ratio`` times the median of the preceding twelve months."""
    trailing_volumes = sort_array(
        collect_list("volume").over(_keyword_month_window().rangeBetween(-12, -1))
    )
    num_months = size("earlier")
    median_low = get("earlier", shiftright(num_months - 1, 1))
    median_high = get("earlier", shiftright(num_months, 1))
    # Twice the median is an integer, which keeps the comparison exact.
    doubled_median = median_low.cast("decimal(20,0)") + median_high
    baseline = doubled_median.cast("double") / 2
    return (
        keyword_volumes(history_df)
        .withColumn("month_no", to_month_index())
        .withColumn("earlier", trailing_volumes)
        .filter(
            (num_months >= min_months)
            & (doubled_median > 0)
            & (col("volume").cast("decimal(20,0)") * 2 >= doubled_median * min_ratio)
        )
        .withColumns(
            {
                "baseline": baseline,
                "baseline_months": num_months,
                "ratio": col("volume") / baseline,
            }
        )
        .drop("month_no", "earlier")
    )


def top_keywords(history_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most searched keywords per country and month, with their overall rank in the previous month.

    To avoid sorting a whole month, a keyword's previous rank is the count of keywords ordered at or ahead of it.
    """
    volumes_df = scratch.checkpoint(keyword_volumes(history_df))
    top_df = materialize_lookup(
        top_n_per_group(
            volumes_df, COUNTRY_MONTH_KEYS, [desc("volume"), "keywords"], top_n
        )
    )
    previous_df = volumes_df.select(
        "country", add_months("period", 1).alias("period"), "keywords", "volume"
    )
    thresholds_df = null_safe_join(
        previous_df,
        broadcast_if_local(top_df),
        [*COUNTRY_MONTH_KEYS, "keywords"],
        "left_semi",
    )
    candidates_df = previous_df.toDF(*COUNTRY_MONTH_KEYS, "rival", "rival_volume")
    is_at_or_ahead = expr(
        "rival_volume > volume OR rival_volume = volume AND rival <= keywords"
    )
    previous_ranks_df = (
        lookup_join(candidates_df, thresholds_df, COUNTRY_MONTH_KEYS, "rival")
        .filter(is_at_or_ahead)
        .groupBy(*COUNTRY_MONTH_KEYS, "keywords")
        .agg(count("*").alias("previous_place"))
    )
    ranked_df = null_safe_join(
        top_df, previous_ranks_df, [*COUNTRY_MONTH_KEYS, "keywords"], "left"
    )
    return ranked_df.select(
        *COUNTRY_MONTH_KEYS, "place", "keywords", "volume", "previous_place"
    )


def top_movers(history_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the keywords with the largest month-over-month increases and decreases per country and month."""
    change = col("volume") - col("previous_volume")
    changes_df = (
        keyword_volumes_with_lag(history_df, months=1)
        .filter(change != 0)
        .withColumns(
            {"change": change, "direction": when(change > 0, "up").otherwise("down")}
        )
    )
    top_df = top_n_per_group(
        changes_df,
        [*COUNTRY_MONTH_KEYS, "direction"],
        [F.abs("change").desc(), "keywords"],
        top_n,
    )
    return top_df.select(
        *COUNTRY_MONTH_KEYS,
        "direction",
        "place",
        "keywords",
        "volume",
        "previous_volume",
        "change",
    )
