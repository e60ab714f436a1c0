"""Calibrate the secondary vendor's volumes against the primary vendor's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    log1p,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from termtide.operators.feeds import align_feeds
from termtide.operators.keywords import drop_missing_keywords

# Residual variance below this fraction of the total variance is treated as floating-point noise on a perfect fit.
VARIANCE_TOLERANCE = 1e-13


def calibrate(feed_rows: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(1 + primary) on ln(1 + secondary) per market, in a single aggregation."""
    pairs = align_feeds(drop_missing_keywords(feed_rows).filter("paired")).filter(
        "primary_volume >= 0 AND secondary_volume >= 0"
    )
    x = log1p("secondary_volume")
    y = log1p("primary_volume")
    moments = pairs.groupBy("market").agg(
        count("*").alias("pairs"),
        (F.min("secondary_volume") < F.max("secondary_volume")).alias("varied"),
        regr_intercept(y, x).alias("intercept"),
        regr_slope(y, x).alias("slope"),
        var_pop(y).alias("variance"),
        covar_pop(y, x).alias("covariance"),
        sqrt(avg((y - x) ** 2)).alias("raw_rmse"),
    )
    residual_variance = col("variance") - col("slope") * col("covariance")
    rmse = when(
        residual_variance > col("variance") * VARIANCE_TOLERANCE,
        least(sqrt(residual_variance), "raw_rmse"),
    ).otherwise(0.0)
    fit_cols = {"intercept": col("intercept"), "slope": col("slope"), "rmse": rmse}
    return moments.select(
        "market",
        "pairs",
        *[when(col("varied"), value).alias(name) for name, value in fit_cols.items()],
        "raw_rmse"
    )
