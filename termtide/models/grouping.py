"""Suggest a keyword's grouping from its words with a naive Bayes classifier.

The model is a table of counts, so a keyword's own labels can be subtracted before it is scored. This gives
leave-one-out predictions for all keywords from a single fit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_union,
    col,
    collect_list,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from termtide import scratch
from termtide.functions.text import text_id, words
from termtide.operators.joins import broadcast_if_local, materialize_lookup, salted_join
from termtide.operators.keywords import lower_keywords, drop_missing_keywords

# Total pseudo-count added to each word, distributed across labels according to the class priors.
SMOOTHING = 10.0
# Sentinel token added to every keyword, so its counts give the class priors. Real words are never empty.
ANY_KEYWORD = ""


def suggest_groupings(entries: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Return each market's keywords with their manual ``label``, if any, a ``suggested`` one and its ``confidence``."""
    keywords = scratch.checkpoint(
        most_common_labels(entries, feed_rows).withColumn("id", text_id("keywords"))
    )
    suggestions = keywords.join(_predict_labels(keywords), "id", "left")
    return suggestions.select("market", "keywords", "label", "suggested", "confidence")


def most_common_labels(entries: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Return each market's distinct keywords with the most frequent grouping among their entries."""
    catalog_labels = entries.select(
        "market", "keywords", col("keywords_grouping").alias("label")
    )
    combined = catalog_labels.unionByName(
        lower_keywords(feed_rows).select("market", "keywords"), allowMissingColumns=True
    )
    votes = (
        drop_missing_keywords(combined)
        .groupBy("market", "keywords", "label")
        .agg(count("label").alias("votes"))
    )
    return votes.groupBy("market", "keywords").agg(
        min_by("label", struct(-col("votes"), "label")).alias("label")
    )


def _predict_labels(keywords: DataFrame) -> DataFrame:
    # The collected list is bounded: a keyword has at most one label per market.
    documents = scratch.checkpoint(
        keywords.groupBy("id", "keywords").agg(
            collect_list("label").alias("own_labels")
        )
    )
    tokens = documents.withColumn(
        "word", explode(array_union(words("keywords"), lit([ANY_KEYWORD])))
    )
    word_counts = (
        tokens.select("word", explode("own_labels").alias("label"))
        .groupBy("word", "label")
        .count()
    )
    own_label_count = size("own_labels") - size(
        array_remove("own_labels", col("label"))
    )
    label_counts = materialize_lookup(
        keywords.filter(isnotnull("label"))
        .groupBy("label")
        .agg(count("*").alias("total"))
    )
    (num_labeled,) = label_counts.agg(zeroifnull(F.sum("total"))).first()

    leave_one_out = (
        salted_join(
            tokens,
            word_counts.join(broadcast_if_local(label_counts), "label"),
            ["word"],
            "id",
        )
        .withColumns(
            {
                "count": col("count") - own_label_count,
                "total": col("total") - own_label_count,
            }
        )
        .filter(col("count") > 0)
        .withColumn("prior", col("total") / (num_labeled - size("own_labels")))
    )
    # Terms that are constant across labels, such as the smoothing constant, cancel out and are omitted.
    log_score = when(col("word") == ANY_KEYWORD, log("prior")).otherwise(
        log1p(col("count") / (SMOOTHING * col("prior")))
    )
    # Decimal sums are order-independent, so near ties are resolved deterministically.
    scores = leave_one_out.groupBy("id", "label").agg(
        F.sum(log_score.cast("decimal(12,9)")).cast("double").alias("score")
    )
    ranked = scores.groupBy("id").agg(
        sort_array(collect_list(struct((-col("score")).alias("cost"), "label"))).alias(
            "ranked"
        )
    )
    best = col("ranked")[0]
    normalizer = aggregate(
        "ranked", lit(0.0), lambda acc, candidate: acc + exp(best.cost - candidate.cost)
    )
    return ranked.select(
        "id", best.label.alias("suggested"), (1 / normalizer).alias("confidence")
    )
