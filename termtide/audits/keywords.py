"""Audits for keywords that don't match between the feeds and the catalog, including spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lower, max_by, struct, when

from termtide import scratch
from termtide.functions.text import compatibility_form, squeeze_spaces
from termtide.operators.keywords import drop_missing_keywords
from termtide.operators.similarity import one_edit_pairs, trigram_pairs

KEYWORD_KEYS = ["market", "keywords"]


def find_untracked_keywords(
    deduped_feed_rows: DataFrame, catalog_entries: DataFrame
) -> DataFrame:
    """Return feed keywords that are missing from their market's catalog, with search volume statistics."""
    untracked = drop_missing_keywords(deduped_feed_rows).join(
        catalog_entries.select(*KEYWORD_KEYS).distinct(), KEYWORD_KEYS, "left_anti"
    )
    return untracked.groupBy(*KEYWORD_KEYS).agg(
        count("*").alias("drops"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.max("search_volume").alias("max_volume"),
        max_by("search_volume", struct("period", "drop_id")).alias("latest_volume"),
    )


def find_normalization_mismatches(vocabulary: DataFrame) -> DataFrame:
    """Match unreported tracked keywords to feed keywords that differ only in whitespace or Unicode form."""
    normalized = vocabulary.withColumn(
        "loose_form", squeeze_spaces(lower(compatibility_form("keywords")))
    )
    normalized = scratch.checkpoint(normalized).filter(col("loose_form") != "")
    unreported = normalized.filter("feed_rows = 0").select(
        "market", "loose_form", col("keywords").alias("catalog_keyword")
    )
    reported = normalized.filter("feed_rows > 0").withColumnRenamed(
        "keywords", "feed_keyword"
    )
    return reported.join(unreported, ["market", "loose_form"]).select(
        "market",
        "catalog_keyword",
        "feed_keyword",
        "loose_form",
        "feed_rows",
        "max_volume",
    )


def find_misspellings(vocabulary: DataFrame) -> DataFrame:
    """Match unreported tracked keywords to untracked feed keywords at edit distance 1."""
    unmatched = scratch.checkpoint(vocabulary.filter("feed_rows = 0 OR NOT tracked"))
    untracked = unmatched.filter("NOT tracked")
    pairs = one_edit_pairs(unmatched.filter("tracked"), untracked).toDF(
        "market", "catalog_keyword", "feed_keyword"
    )
    length_diff = length("feed_keyword") - length("catalog_keyword")
    edit_type = (
        when(length_diff > 0, "insert")
        .when(length_diff < 0, "delete")
        .otherwise("replace")
    )
    return pairs.join(
        untracked.withColumnRenamed("keywords", "feed_keyword"),
        ["market", "feed_keyword"],
    ).select(*pairs.columns, edit_type.alias("edit"), "max_volume")


def find_similar_keywords(vocabulary: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Match untracked feed keywords to tracked keywords by trigram similarity."""
    keywords = scratch.checkpoint(vocabulary.select(*KEYWORD_KEYS, "tracked"))
    pairs = trigram_pairs(
        keywords.filter("NOT tracked"), keywords.filter("tracked"), threshold
    )
    return pairs.toDF("market", "feed_keyword", "catalog_keyword", "similarity")
