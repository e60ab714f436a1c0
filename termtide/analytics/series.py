"""Monthly time series reports: pivoting, interpolation and seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from termtide.functions.periods import (
    MONTHS,
    split_by_calendar_month,
    to_month_index,
    from_month_index,
    get_period_year,
)
from termtide.operators.dealing import estimate_num_partitions
from termtide.operators.history import (
    filter_valid_periods,
    get_measurements,
    get_observations,
)
from termtide.schema import DIMS


def pivot_by_month(history_df: DataFrame) -> DataFrame:
    """Pivot to one row per series and year with twelve month columns. The same aggregation drops superseded rows."""
    row_numbers = split_by_calendar_month("row_no")
    month_cols = {
        f"volume_{name}": max_by("search_volume", row_numbers[name]) for name in MONTHS
    }
    non_null_count = sum(isnotnull(name).cast("int") for name in month_cols)
    return (
        filter_valid_periods(history_df)
        .groupBy(*DIMS, "year")
        .agg(*[volume.alias(name) for name, volume in month_cols.items()])
        .withColumn("months_filled", non_null_count)
        .withColumn(
            "total", when(col("months_filled") > 0, sum(map(zeroifnull, month_cols)))
        )
    )


def interpolate_volumes(history_df: DataFrame) -> DataFrame:
    """Return every month from a series' first to its last non-null volume, filling gaps by linear interpolation."""
    has_volume = isnotnull("search_volume")
    point = struct(
        to_month_index().alias("month"),
        col("search_volume").cast("double").alias("volume"),
    )
    # Repartition by series so that both aggregations share one shuffle.
    partitioned_df = history_df.repartition(
        estimate_num_partitions(history_df.sparkSession, history_df.count()), *DIMS
    )
    # A series has at most one observation per month, so both arrays are bounded by the number of months.
    series_df = (
        get_observations(partitioned_df)
        .groupBy(xxhash64(*DIMS), *DIMS)
        .agg(
            sort_array(collect_list(when(has_volume, point))).alias("points"),
            collect_list(when(~has_volume, to_month_index())).alias("blanks"),
        )
    )
    start = col("start")
    end = col("end")
    month = col("month")
    monthly_df = (
        series_df.select(
            *DIMS, "points", "blanks", posexplode("points").alias("place", "start")
        )
        .withColumn("end", get("points", col("place") + 1))
        .withColumn(
            "month",
            explode(sequence(start.month, coalesce(end.month - 1, start.month))),
        )
    )
    is_known = month == start.month
    delta = (
        (end.volume - start.volume) * (month - start.month) / (end.month - start.month)
    )
    origin = (
        when(is_known, "known")
        .when(array_contains("blanks", month), "blank")
        .otherwise("absent")
    )
    return monthly_df.select(
        *DIMS,
        from_month_index(month).alias("period"),
        when(is_known, start.volume).otherwise(start.volume + delta).alias("volume"),
        origin.alias("origin"),
    )


def compute_seasonality(history_df: DataFrame) -> DataFrame:
    """Average each calendar month's ratio to the yearly mean per country and grouping, over complete keyword-years."""
    group_cols = ["country", "keywords_grouping"]
    keyword_years_df = (
        get_measurements(history_df, *group_cols)
        .filter(col("search_volume") >= 0)
        .groupBy(*group_cols, "keywords", get_period_year())
        .agg(
            *[
                F.max(volume).cast("double").alias(name)
                for name, volume in split_by_calendar_month("search_volume").items()
            ]
        )
    )
    # Any missing month makes the mean null, which filters out incomplete years.
    complete_years_df = keyword_years_df.withColumn(
        "mean", sum(map(col, MONTHS)) / len(MONTHS)
    ).filter(col("mean") > 0)
    seasonal_indexes = array(*[avg(col(name) / col("mean")) for name in MONTHS])
    return (
        complete_years_df.groupBy(*group_cols)
        .agg(count("*").alias("keyword_years"), seasonal_indexes.alias("indexes"))
        .select(
            *group_cols,
            "keyword_years",
            posexplode("indexes").alias("place", "season_index"),
        )
        .select(
            *group_cols,
            (col("place") + 1).alias("month_no"),
            "keyword_years",
            "season_index",
        )
    )
