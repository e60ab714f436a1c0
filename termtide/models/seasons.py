"""Cluster keywords by the seasonality of their demand."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt

from termtide import scratch
from termtide.functions.periods import MONTHS, split_by_calendar_month
from termtide.operators.history import keyword_volumes


def seasonal_profiles(history: DataFrame) -> DataFrame:
    """Return the ``profile`` (share of demand per calendar month) of each keyword with data for all twelve months."""
    monthly_means = (
        keyword_volumes(history)
        .filter("volume >= 0")
        .groupBy("country", "keywords")
        .agg(
            *[
                avg(volume).alias(name)
                for name, volume in split_by_calendar_month("volume").items()
            ]
        )
    )
    complete = monthly_means.withColumn("total", sum(map(col, MONTHS))).filter(
        "total > 0"
    )
    profile = array(*[col(name) / col("total") for name in MONTHS])
    return complete.select("country", "keywords", profile.alias("profile"))


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, num_inits: int = 3
) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its ``distance`` to the cluster centroid.

    A single initialization can waste clusters on a few outlier profiles, so the lowest-cost of several runs is used.
    """
    profiles = scratch.checkpoint(profiles)
    # k-means needs at least two distinct points.
    if not profiles.agg(F.min("profile") < F.max("profile")).first()[0]:
        return profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(k=num_clusters, maxIter=200, tol=1e-4, predictionCol="cluster")
    models = [kmeans.setSeed(seed).fit(features) for seed in range(num_inits)]
    assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )
    # The model's centroids lag its assignments by one iteration, so recompute them (one row per cluster).
    centroid = array(*[avg(col("profile")[i]) for i in range(len(MONTHS))])
    centroids = broadcast(assigned.groupBy("cluster").agg(centroid.alias("mean")))
    squared_diffs = [
        (col("profile")[i] - col("mean")[i]) ** 2 for i in range(len(MONTHS))
    ]
    return assigned.join(centroids, "cluster").select(
        *profiles.columns, "cluster", sqrt(sum(squared_diffs)).alias("distance")
    )
