"""Keyword and bank lineage across translations, grouping changes and renames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

from termtide import scratch
from termtide.functions.text import given
from termtide.operators.components import connected_components
from termtide.operators.history import filter_valid_periods
from termtide.operators.joins import salted_join
from termtide.operators.keywords import lower_keywords, drop_missing_keywords
from termtide.operators.rows import keep_last
from termtide.schema import IDENTITY_COLUMNS


def build_grouping_versions(history_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one numbered version per run of months in which a keyword kept its grouping."""
    normalized_df = lower_keywords(filter_valid_periods(history_df)).select(
        *IDENTITY_COLUMNS, "period", "row_no", "keywords_grouping"
    )
    monthly_df = keep_last(
        normalized_df, [*IDENTITY_COLUMNS, "period"], ["row_no"]
    ).withColumn("hash", xxhash64(*IDENTITY_COLUMNS))
    keyword_window = Window.partitionBy("hash", *IDENTITY_COLUMNS).orderBy("period")
    unbounded_window = keyword_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts_df = monthly_df.withColumns(
        {
            "place": row_number().over(keyword_window),
            "end": count("*").over(unbounded_window) + 1,
            "before": lag("keywords_grouping").over(keyword_window),
        }
    ).filter("place = 1 OR keywords_grouping IS DISTINCT FROM before")
    return version_starts_df.select(
        *IDENTITY_COLUMNS,
        row_number().over(keyword_window).alias("version"),
        "keywords_grouping",
        col("period").alias("valid_from"),
        lead("period").over(keyword_window).alias("valid_to"),
        (coalesce(lead("place").over(keyword_window), "end") - col("place")).alias(
            "months"
        ),
    )


def keyword_families(entries_df: DataFrame) -> DataFrame:
    """Assign each tracked keyword to a family: its connected component in the keyword-translation graph."""
    translation = lower(given("en_translations")).alias("translation")
    edges_df = scratch.checkpoint(
        drop_missing_keywords(entries_df)
        .select("market", "keywords", translation)
        .distinct()
    )
    components_df = connected_components(
        edges_df.select("keywords", "translation")
    ).withColumnRenamed("node", "keywords")
    members_df = scratch.checkpoint(
        edges_df.select("keywords", "market")
        .distinct()
        .join(components_df, "keywords", "left")
        .withColumn("root", coalesce("root", "keywords"))
    )
    families_df = members_df.groupBy("root").agg(
        F.min("keywords").alias("family"),
        count_distinct("keywords").alias("family_keywords"),
        count_distinct("market").alias("family_markets"),
    )
    return salted_join(
        members_df.drop("market").distinct(), families_df, ["root"], "keywords"
    ).drop("root")


def bank_renames(history_df: DataFrame) -> DataFrame:
    """Map each bank name to the latest name linked to it, directly or transitively, by a shared local name."""
    name_periods_df = scratch.checkpoint(
        filter_valid_periods(history_df)
        .filter(isnotnull("bank"))
        .groupBy("bank", "country", given("local_bank_name").alias("local_name"))
        .agg(
            F.min("period").alias("first_period"), F.max("period").alias("last_period")
        )
    )
    # Use a bipartite graph of bank names and local names to avoid a pairwise self-join of bank names.
    bank_node = concat(lit("bank "), "bank")
    local_node = to_json(array("country", "local_name"))
    edges_df = name_periods_df.dropna(subset=["country", "local_name"]).select(
        bank_node.alias("bank"), local_node.alias("local")
    )
    components_df = connected_components(edges_df)
    banks_df = scratch.checkpoint(
        name_periods_df.groupBy("bank")
        .agg(
            F.min("first_period").alias("first_period"),
            F.max("last_period").alias("last_period"),
        )
        .withColumn("node", bank_node)
        .join(components_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    current_names_df = banks_df.groupBy("root").agg(
        min_by("bank", struct(-unix_date("last_period"), "bank")).alias("current_name"),
        count("*").alias("group_size"),
    )
    resolved_df = salted_join(banks_df, current_names_df, ["root"], "bank")
    return resolved_df.select(
        "bank", "current_name", "group_size", "first_period", "last_period"
    )
