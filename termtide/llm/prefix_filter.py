"""Exact prefix filtering for similarity joins on weighted sets (Xiao, Wang, Lin and Yu, 2008).

Under a global element ordering, two sets have no overlap before their first common element. If fractions a and b of
their weights remain from that element on, their plain or probability Jaccard similarity is at most 1 / (1/a + 1/b - 1).
Ordering by ascending frequency puts unique elements first, so texts that share only a template are pruned immediately.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from termtide import scratch
from termtide.operators.joins import salted_join

EPSILON = 1e-9


def compute_slack(total_weight, shareable_weight, threshold: float):
    """Return the fraction of the mismatch budget a set uses when only ``shareable_weight`` can overlap.

    Two sets can only match if their slack values sum to at most 1.
    """
    return (total_weight / shareable_weight - 1) / (1 / (threshold - EPSILON) - 1)


def prune_unmatchable_sets(
    sets_df: DataFrame, postings_df: DataFrame, threshold: float
) -> DataFrame:
    """Keep the sets that could match another in their group, adding the ``slack`` used by their unique elements.

    Both inputs have ``group`` and ``set`` columns. Unlike ``split_groups_by_prefix``, this needs only a single
    aggregation over the postings.
    """
    weight_fraction = F.max(col("weight") / col("total")).alias("share")
    element_stats_df = postings_df.groupBy("group", "element").agg(
        count("*").alias("holders"), F.max("set").alias("set"), weight_fraction
    )
    unique_fractions_df = (
        element_stats_df.filter("holders = 1")
        .groupBy("group", "set")
        .agg(F.sum("share").alias("own"))
    )
    shareable_fraction = greatest(1 - zeroifnull("own"), lit(EPSILON))
    slack_df = sets_df.join(unique_fractions_df, ["group", "set"], "left").withColumn(
        "slack", compute_slack(1, shareable_fraction, threshold)
    )
    return slack_df.filter("slack <= 1").drop("own")


def split_groups_by_prefix(postings_df: DataFrame, threshold: float) -> DataFrame:
    """Split groups by prefix element so that any matching pair with different labels still shares a subgroup.

    ``postings_df`` has one row per ``group``, ``node`` and ``element``, with the element's ``weight`` and the node's
    ``label`` and ``total`` weight. Returns the new ``group``, the node's ``slack`` in it, and the node's columns.
    """
    keyed_df = postings_df.withColumnRenamed("group", "scope").withColumn(
        "group", xxhash64("scope", "element")
    )
    frequencies_df = (
        keyed_df.groupBy("group")
        .agg(when(F.min("label") < F.max("label"), count("*")).alias("holders"))
        .dropna()
    )
    frequency_desc_window = Window.partitionBy("scope", "node").orderBy(
        desc("holders"), "group"
    )
    shared_df = salted_join(keyed_df.drop("element"), frequencies_df, ["group"], "node")
    shared_df = shared_df.withColumn(
        "slack",
        compute_slack(
            col("total"), F.sum("weight").over(frequency_desc_window), threshold
        ),
    )
    prefixes_df = scratch.as_table(
        shared_df.filter("slack <= 1").drop("scope", "weight", "total", "holders"),
        "prefixes",
    )
    min_slack_df = (
        prefixes_df.groupBy("group")
        .agg(F.min("slack").alias("least"))
        .filter("least <= 0.5")
    )
    return (
        salted_join(prefixes_df, min_slack_df, ["group"], "node")
        .filter("slack + least <= 1")
        .drop("least")
    )
