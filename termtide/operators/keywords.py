"""Normalize keywords for comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, lower


def lower_keywords(df: DataFrame) -> DataFrame:
    """Lowercase ``keywords`` using Unicode rules. Whitespace is significant and is not trimmed."""
    return df.withColumn("keywords", lower("keywords"))


def drop_missing_keywords(df: DataFrame) -> DataFrame:
    """Drop rows with a null keyword."""
    return df.filter(isnotnull("keywords"))


def vocabulary(entries: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Return each market's distinct lowercased keywords with a ``tracked`` flag, ``feed_rows`` count and ``max_volume``."""
    catalog_keywords = entries.select("market", "keywords", lit(True).alias("tracked"))
    feed_keywords = lower_keywords(feed_rows).select(
        "market", "keywords", lit(False).alias("tracked"), "search_volume"
    )
    return (
        drop_missing_keywords(
            catalog_keywords.unionByName(feed_keywords, allowMissingColumns=True)
        )
        .groupBy("market", "keywords")
        .agg(
            F.max("tracked").alias("tracked"),
            count_if(~col("tracked")).alias("feed_rows"),
            F.max("search_volume").alias("max_volume"),
        )
    )
