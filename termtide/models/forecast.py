"""Forecast next month's volume for every keyword with a single global linear model.

Log volume is decomposed into a ``level`` (the mean of the previous twelve observations) and a deviation (``swing``).
The model regresses the deviation on its recent lags, which capture trend, and on its seasonal lags from earlier years.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from termtide import scratch
from termtide.functions.periods import to_month_index, from_month_index
from termtide.operators.history import keyword_volumes

KEYWORD_KEY = ["country", "keywords"]
MIN_OBSERVATIONS = 24
LEVEL_WINDOW_SIZE = 12
LAG_MONTHS = (1, 2, 3, 11, 12, 13, 14, 23, 24, 25)


def forecast(
    history: DataFrame,
    min_observations: int = MIN_OBSERVATIONS,
    outlier_factor: float = 3.0,
) -> DataFrame:
    """Return a ``backtest`` of each keyword's held-out last month and a ``forecast`` of the next month.

    Past volumes are clipped to within a factor of ``outlier_factor`` of their level, so that a single spike or zero
    isn't repeated a year later. Pass infinity to disable clipping. Predictions are not subject to this limit.
    """
    volumes = keyword_volumes(history).filter("volume >= 0")
    features = scratch.checkpoint(
        _build_features(volumes, min_observations, math.log(outlier_factor))
    )
    weights = _fit_ridge(features.filter("age > 0"))
    deviation = sum(col("swings")[i] * weight for i, weight in enumerate(weights))
    predicted = greatest(expm1(col("level") + deviation), lit(0.0))
    is_holdout = col("age") == 0
    return (
        features.filter("age <= 0")
        .groupBy(*KEYWORD_KEY)
        .agg(
            from_month_index(F.min("month")).alias("last_period"),
            F.max("volume").alias("actual"),
            F.max(when(is_holdout, predicted)).alias("backtest"),
            F.max(when(~is_holdout, predicted)).alias("forecast"),
        )
    )


def _build_features(
    volumes: DataFrame, min_observations: int, max_deviation: float
) -> DataFrame:
    """Build lag features per keyword and month. ``age`` is 0 for the last observed month and -1 for the next.

    All windows are partitioned by keyword and share one shuffle.
    """
    keyword_window = Window.partitionBy(*reversed(KEYWORD_KEY))
    ordered_window = keyword_window.orderBy("month")
    months = (
        volumes.withColumn("month", to_month_index())
        .withColumns(
            {
                "values": count("*").over(keyword_window),
                "last": F.max("month").over(keyword_window),
            }
        )
        .filter(col("values") >= min_observations)
        .withColumn(
            "ahead",
            explode(sequence(lit(0), (col("month") == col("last")).cast("int"))),
        )
        .withColumns(
            {
                "month": col("month") + col("ahead"),
                "volume": when(col("ahead") == 0, col("volume")),
            }
        )
    )
    lookback = collect_list(struct("month", "swing")).over(
        ordered_window.rangeBetween(-max(LAG_MONTHS), -1)
    )
    lag_features = [
        zeroifnull(try_element_at("earlier", col("month") - lag)) for lag in LAG_MONTHS
    ]
    return (
        months.withColumn(
            "level",
            avg(log1p("volume")).over(
                ordered_window.rowsBetween(-LEVEL_WINDOW_SIZE, -1)
            ),
        )
        .withColumn(
            "swing",
            when(
                isnotnull("level"), _clip(log1p("volume") - col("level"), max_deviation)
            ),
        )
        .withColumns(
            {"earlier": map_from_entries(lookback), "age": col("last") - col("month")}
        )
        .filter((size("earlier") > LEVEL_WINDOW_SIZE) | (col("age") <= 0))
        .select(
            *KEYWORD_KEY,
            "month",
            "age",
            "volume",
            "level",
            "swing",
            array(*lag_features).alias("swings")
        )
    )


def _fit_ridge(features: DataFrame) -> list[float]:
    """Fit ridge regression weights, rounded to six decimals so that predictions don't depend on task order."""
    if features.filter("swing != 0").isEmpty():
        return [0.0] * len(LAG_MONTHS)
    training = features.select(
        array_to_vector(col("swings")).alias("features"), col("swing").alias("label")
    )
    regression = LinearRegression(
        solver="normal", regParam=1e-4, fitIntercept=False, standardization=False
    )
    return [round(float(weight), 6) for weight in regression.fit(training).coefficients]


def _clip(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))
