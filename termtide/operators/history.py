"""Merge rules for the history: one row per key, and an offer never overwrites an already loaded row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bitwise_not,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    when,
)

from termtide.functions.periods import make_period
from termtide.operators import dealing, joins, versions
from termtide.operators.dealing import MonthCounts, repartition_by_month
from termtide.operators.keywords import lower_keywords, drop_missing_keywords
from termtide.operators.rows import (
    fingerprint,
    deduplicate_by_month,
    keep_first,
    keep_last,
)
from termtide.schema import DIMS, HISTORY_KEY, with_account_key


def truncate_dates(history: DataFrame) -> DataFrame:
    """Drop the time of day from ``date``."""
    return history.withColumn("date", col("date").cast("date"))


def deduplicate_history(
    history: DataFrame,
    month_counts: MonthCounts | None = None,
    key: Sequence[str] = (),
    sorted_by: dict[str, Column] | None = None,
) -> DataFrame:
    """Truncate dates and deduplicate a manually maintained history, keeping the last sheet row per key.

    If ``month_counts`` is given, the result is partitioned by month; see ``deduplicate_by_month``. The default
    ``key`` is the history key, scoped to each account.
    """
    df = truncate_dates(_deduplicate_hot_keys(history, month_counts))
    return deduplicate_by_month(
        keep_last,
        df,
        month_counts,
        key or with_account_key(history, *HISTORY_KEY),
        ["row_no"],
        sorted_by,
    )


def _deduplicate_hot_keys(
    history: DataFrame, month_counts: MonthCounts | None
) -> DataFrame:
    """Detect hot keys by sampling and keep only their last row to avoid partition skew. Other rows are unchanged."""
    if not month_counts or max(month_counts.values()) <= dealing.ROWS_PER_TASK:
        return history
    key = with_account_key(history, *HISTORY_KEY)
    is_hot = joins.build_hot_key_condition(
        history.sample(min(joins.HOT_ROWS / dealing.ROWS_PER_TASK, 1.0), seed=0), key
    )
    if is_hot is None:
        return history
    return history.filter(~is_hot).union(
        keep_last(history.filter(is_hot), key, ["row_no"])
    )


def union_history_and_offers(history: DataFrame, offers: DataFrame) -> DataFrame:
    """Union history rows and offers. Columns missing from either side, such as notes, are filled with nulls."""
    return truncate_dates(history).unionByName(offers, allowMissingColumns=True)


def merge_offers(
    history: DataFrame,
    offers: DataFrame,
    month_counts: MonthCounts | None = None,
    sorted_by: dict[str, Column] | None = None,
    **totals: Column,
) -> DataFrame:
    """Merge offers into the history in one shuffle, computing any ``totals`` per key over both inputs.

    The last history row per key takes precedence, even with a null volume. New keys take the earliest drop's offer,
    with ties going to the greatest market. ``drop_id`` is null for existing history rows. If ``month_counts`` is
    given for both inputs combined, the result is partitioned by month; see ``deduplicate_by_month``.
    """
    key = with_account_key(offers, *HISTORY_KEY)
    precedence = ["drop_id", "market_rank", bitwise_not("row_no")]
    combined = union_history_and_offers(
        history if totals else _deduplicate_hot_keys(history, month_counts),
        offers.drop("catalog_row_no"),
    )
    if totals:
        merged = keep_first(
            repartition_by_month(combined, month_counts), key, precedence, **totals
        )
        return merged.withColumns(sorted_by or {}).drop("market_rank")
    return deduplicate_by_month(
        keep_first, combined, month_counts, key, precedence, sorted_by
    ).drop("market_rank")


def merge_versioned_offers(
    history: DataFrame, offers: DataFrame, month_counts: MonthCounts
) -> DataFrame:
    """Like ``merge_offers``, for offers with a ``step`` and an ``action``. Retains all versions of each row."""
    combined = union_history_and_offers(
        _deduplicate_hot_keys(history, month_counts),
        versions.filter_claiming_offers(offers),
    )
    return versions.build_initial_history(repartition_by_month(combined, month_counts))


def find_new_rows(
    history: DataFrame,
    offers: DataFrame,
    month_counts: MonthCounts | None = None,
    sorted_by: dict[str, Column] | None = None,
) -> DataFrame:
    """Return the rows that ``merge_offers`` would insert. Only the history's key columns are read."""
    key = with_account_key(offers, *HISTORY_KEY)
    combined = offers.drop("catalog_row_no").unionByName(
        history.select(*key), allowMissingColumns=True
    )
    deduplicated = deduplicate_by_month(
        keep_first, combined, month_counts, key, ["drop_id", "market_rank"], sorted_by
    )
    return deduplicated.filter(isnotnull("drop_id")).drop("market_rank")


def filter_valid_periods(history: DataFrame) -> DataFrame:
    """Keep rows whose month and year form a valid ``period``. The manually entered ``date`` is unreliable and not used."""
    return history.withColumn("period", make_period()).filter(isnotnull("period"))


def get_observations(
    history: DataFrame,
    dimensions: Sequence[str] = DIMS,
    value_cols: Sequence[str] = ("search_volume",),
) -> DataFrame:
    """Return the last row per series and period, even if its volume is null. Month names are case-insensitive.

    Only the given dimensions are returned; the others are shuffled as a fingerprint.
    """
    omitted_dims = [name for name in DIMS if name not in dimensions]
    return (
        filter_valid_periods(history)
        .groupBy(
            *dimensions, "period", *(fingerprint(omitted_dims) if omitted_dims else [])
        )
        .agg(
            F.max("row_no").alias("row_no"),
            *[max_by(name, "row_no").alias(name) for name in value_cols],
        )
        .select(*dimensions, "period", "row_no", *value_cols)
    )


def get_measurements(history: DataFrame, *dimensions: str) -> DataFrame:
    """Return observations with a non-null keyword and volume, with the keyword lowercased."""
    observations = get_observations(
        drop_missing_keywords(history), [*dimensions, "keywords"]
    )
    return lower_keywords(observations.filter(isnotnull("search_volume")))


def keyword_volumes(
    history: DataFrame, group_cols: Sequence[str] = ("country",)
) -> DataFrame:
    """Return each keyword's maximum ``volume`` per period, so it counts once across all banks and segments that track it."""
    return (
        get_measurements(history, *group_cols)
        .groupBy(*group_cols, "keywords", "period")
        .agg(F.max("search_volume").alias("volume"))
    )


def keyword_volumes_with_lag(history: DataFrame, months: int) -> DataFrame:
    """Return ``keyword_volumes`` with a ``previous_volume`` lagged by ``months``. Either volume may be null.

    Each value is exploded into its own period and the later one, which avoids a join or window.
    """
    shift = col("shift")
    volume = col("search_volume")
    return (
        get_measurements(history, "country")
        .withColumn("shift", explode(lit([0, months])))
        .groupBy("country", "keywords", add_months("period", shift).alias("period"))
        .agg(
            F.max(when(shift == 0, volume)).alias("volume"),
            F.max(when(shift != 0, volume)).alias("previous_volume"),
        )
    )
