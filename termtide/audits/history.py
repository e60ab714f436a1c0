"""Data quality checks for history issues caused by manual edits and missed loads."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    exists,
    explode,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termtide import scratch
from termtide.functions.cells import collect_matching_labels
from termtide.functions.periods import to_month_index, from_month_index, make_period
from termtide.operators.history import filter_valid_periods
from termtide.operators.rows import fingerprint, keep_last
from termtide.schema import DIMS, HISTORY_KEY, REQUIRED_HEADERS, column_name


def find_rejected_updates(
    history: DataFrame, updates: DataFrame, periods: list[date]
) -> DataFrame:
    """Return each drop's updates that differ from the volume retained for their key.

    ``periods`` lists the periods covered by ``updates``.
    """
    in_periods = col("year").isin(
        list({period.year for period in periods})
    ) & make_period().isin(periods)
    existing = history.filter(in_periods).select(
        *HISTORY_KEY, "row_no", "search_volume"
    )
    versions = updates.select(
        *HISTORY_KEY, "drop_id", "market", "search_volume"
    ).unionByName(existing, allowMissingColumns=True)
    # Deduplicate each key to one row per drop and one from the history, so the window partitions below stay small.
    versions = keep_last(versions, [*HISTORY_KEY, "drop_id"], ["market", "row_no"])
    key_window = Window.partitionBy(xxhash64(*HISTORY_KEY), *HISTORY_KEY).orderBy(
        "drop_id"
    )
    incoming = col("offered_volume")
    retained = col("kept_volume")
    change_type = (
        when(retained.isNull(), "would_fill")
        .when(incoming.isNull(), "would_erase")
        .otherwise("would_change")
    )
    return (
        versions.withColumn(
            "kept", first(struct("search_volume", "drop_id")).over(key_window)
        )
        .select("drop_id", *HISTORY_KEY, "market", "search_volume", "kept.*")
        .toDF(
            "drop_id",
            *HISTORY_KEY,
            "market",
            "offered_volume",
            "kept_volume",
            "kept_drop_id",
        )
        .filter(~incoming.eqNullSafe(retained))
        .withColumn("kind", change_type)
    )


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Return each duplicate key with the row that a load retains and the count of conflicting volumes it discards."""
    hashed = history.select(*fingerprint(HISTORY_KEY), "search_volume", "row_no")
    key_cols = hashed.columns[:-2]
    volume_counts = hashed.groupBy(*key_cols, "search_volume").agg(
        count("*").alias("rows"), F.max("row_no").alias("last")
    )
    non_null_count = when(isnotnull("search_volume"), col("rows")).otherwise(0)
    duplicates = (
        volume_counts.groupBy(*key_cols)
        .agg(
            F.sum("rows").alias("copies"),
            F.max("last").alias("kept_row_no"),
            max_by("search_volume", "last").alias("kept_volume"),
            F.min("search_volume").alias("min_volume"),
            F.max("search_volume").alias("max_volume"),
            (F.sum(non_null_count) - max_by(non_null_count, "last")).alias(
                "lost_volumes"
            ),
        )
        .filter(col("copies") > 1)
        .drop(*key_cols)
    )
    # Only numeric columns have been shuffled so far. Materializing them gives Spark the size statistics
    # it needs to choose a strategy for joining the string columns back.
    duplicates = scratch.as_table(duplicates, "repeated-keys")
    keys = history.select(*HISTORY_KEY, col("row_no").alias("kept_row_no"))
    return keys.join(duplicates, "kept_row_no").select(
        *HISTORY_KEY, *duplicates.columns
    )


def find_rule_violations(history: DataFrame) -> DataFrame:
    """Return one row per history row and violated validation rule."""
    period = col("period")
    day = col("date").cast("date")
    required_cols = array(*map(column_name, REQUIRED_HEADERS))
    rules = {
        "no_period": period.isNull(),
        "no_date": day.isNull(),
        "wrong_date": day != period,
        "timed_date": col("date") != day.cast(history.schema["date"].dataType),
        "blank_dimension": exists(required_cols, isnull),
        "keyword_case": col("keywords") != lower("keywords"),
        "negative_volume": col("search_volume") < 0,
        "superseded": isnull("is_last"),
    }
    # Join back on the unique row number to avoid skew from heavily duplicated keys.
    last_rows = history.groupBy(*fingerprint(HISTORY_KEY)).agg(
        F.max("row_no").alias("row_no")
    )
    flagged = history.join(
        last_rows.select("row_no", lit(True).alias("is_last")), "row_no", "left"
    )
    return flagged.withColumn("period", make_period()).select(
        "row_no",
        explode(collect_matching_labels(rules)).alias("problem"),
        "country",
        "keywords",
        "month",
        "year",
    )


def find_period_gaps(history: DataFrame) -> DataFrame:
    """Return the ranges of missing months between the first and last period of each series."""
    # collect_set is bounded by the calendar, and partial aggregation shuffles only one set per series and task.
    month_indexes = sort_array(collect_set(to_month_index())).alias("present")
    series = (
        filter_valid_periods(history).groupBy(xxhash64(*DIMS), *DIMS).agg(month_indexes)
    )
    exploded = series.select(
        *DIMS, "present", posexplode("present").alias("place", "before")
    )
    prev_month = col("before")
    next_month = get("present", col("place") + 1)
    return exploded.filter(next_month - prev_month > 1).select(
        *DIMS,
        from_month_index(prev_month + 1).alias("gap_start"),
        from_month_index(next_month - 1).alias("gap_end"),
        (next_month - prev_month - 1).alias("months"),
    )
