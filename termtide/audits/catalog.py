"""Catalog audits: key collisions and drift from the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnull,
    lit,
    lower,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from termtide.operators.history import filter_valid_periods
from termtide.operators.joins import null_safe_join
from termtide.schema import DIMS, IDENTITY_COLUMNS


def find_key_collisions(entries_df: DataFrame) -> DataFrame:
    """Find series keys shared by multiple catalog entries, and the entry whose volume takes precedence in a load."""
    per_market_df = entries_df.groupBy(*DIMS, "market").agg(
        count("*").alias("entries"), F.max("row_no").alias("row_no")
    )
    return (
        per_market_df.groupBy(*DIMS)
        .agg(
            F.sum("entries").alias("entries"),
            count("*").alias("markets"),
            F.max("market").alias("winning_market"),
            max_by("row_no", "market").alias("winning_row_no"),
        )
        .filter(col("entries") > 1)
    )


def detect_catalog_drift(entries_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Classify each series in the catalog or history as ``continuing``, ``new``, ``relabeled`` or ``retired``."""
    valid_history_df = filter_valid_periods(history_df).select(
        *DIMS, "period", "row_no", "search_volume"
    )
    series_df = (
        valid_history_df.unionByName(entries_df.select(*DIMS), allowMissingColumns=True)
        .groupBy(xxhash64(*DIMS), *DIMS)
        .agg(
            F.max(isnull("period")).alias("listed"),
            size(collect_set("period")).cast("long").alias("months"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            max_by("search_volume", struct("period", "row_no")).alias("last_volume"),
        )
    )
    tracked_df = (
        entries_df.select(*IDENTITY_COLUMNS)
        .distinct()
        .withColumnRenamed("keywords", "folded")
    )
    joined_df = null_safe_join(
        series_df.withColumn("folded", lower("keywords")),
        tracked_df.withColumn("tracked", lit(True)),
        tracked_df.columns,
        "left",
    )
    state = (
        when(col("months") == 0, "new")
        .when(col("listed"), "continuing")
        .when(col("tracked"), "relabeled")
        .otherwise("retired")
    )
    return joined_df.select(
        *DIMS,
        state.alias("state"),
        "months",
        "first_period",
        "last_period",
        "last_volume"
    )
