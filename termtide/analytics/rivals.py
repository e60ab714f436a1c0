"""Competitor analysis: keyword gaps between banks and brand co-occurrence in searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bitwise_not,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    year,
)

from termtide import scratch
from termtide.operators.history import keyword_volumes, get_measurements
from termtide.operators.joins import (
    null_safe_join,
    lookup_join,
    materialize_lookup,
    salted_join,
)
from termtide.operators.ranking import (
    add_row_numbers,
    add_rank_and_total,
    top_n_per_group,
)

SEGMENT_KEYS = ["country", "segment"]
BANK_KEYS = [*SEGMENT_KEYS, "bank"]
# Suffixes stripped from a bank's name to derive its brand.
LEGAL_SUFFIX_PATTERN = r"(\A| )(bank|trust|savings|capital)\z"


def find_keyword_gaps(
    entries_df: DataFrame, history_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Find each segment's most widely tracked keywords that a bank does not track anywhere in that country.

    Keywords are ranked once per country and segment. A bank's gaps are the first ``top_n`` ranks it does not track.
    These lie within ``top_n`` ranks of the top or of a tracked rank, which avoids cross-joining banks and keywords.
    """
    tracked_df = scratch.checkpoint(
        entries_df.select(*BANK_KEYS, "keywords")
        .dropna(subset=["bank", "keywords"])
        .distinct()
    )
    latest_volume = F.max(struct("period", "search_volume"))["search_volume"].alias(
        "latest_volume"
    )
    volumes_df = (
        get_measurements(history_df, "country")
        .groupBy("country", "keywords")
        .agg(latest_volume)
    )
    rival_counts_df = tracked_df.groupBy(*SEGMENT_KEYS, "keywords").agg(
        count("*").alias("rivals")
    )
    sort_key = struct(
        -col("rivals"),
        isnull("latest_volume"),
        bitwise_not("latest_volume"),
        "keywords",
    )
    keywords_df = null_safe_join(
        rival_counts_df, volumes_df, ["country", "keywords"], "left"
    ).withColumn("order", sort_key)
    ranked_df = scratch.checkpoint(
        add_row_numbers(keywords_df, SEGMENT_KEYS, ["order"], "rank").drop("order")
    )

    bank_keywords_df = tracked_df.select("country", "bank", "keywords").distinct()
    banks_df = null_safe_join(
        tracked_df.select(*BANK_KEYS).distinct(),
        bank_keywords_df.groupBy("country", "bank").count(),
        ["country", "bank"],
    )
    bank_keywords_df = lookup_join(
        bank_keywords_df, banks_df, ["country", "bank"], "keywords"
    )
    tracked_ranks_df = salted_join(
        bank_keywords_df, ranked_df, [*SEGMENT_KEYS, "keywords"], "bank"
    )
    tracked_ranks_df = tracked_ranks_df.filter(
        col("rank") <= col("count") + top_n
    ).select(*BANK_KEYS, "rank")
    untracked_ranks_df = (
        tracked_ranks_df.union(banks_df.select(*BANK_KEYS, lit(0)))
        .withColumn("step", explode(sequence(lit(0), lit(top_n))))
        .groupBy(*BANK_KEYS, (col("rank") + col("step")).alias("rank"))
        .agg(F.min("step").alias("step"))
        .filter(col("step") > 0)
    )
    gaps_df = salted_join(
        top_n_per_group(untracked_ranks_df, BANK_KEYS, ["rank"], top_n),
        ranked_df,
        [*SEGMENT_KEYS, "rank"],
        "bank",
    )
    return gaps_df.select(*BANK_KEYS, "place", "keywords", "rivals", "latest_volume")


def compute_brand_cooccurrence(history_df: DataFrame) -> DataFrame:
    """Sum demand for keywords that mention two brands, and rank each brand's competitors, per country and year.

    Word n-grams of each keyword are equi-joined to the brands, which avoids testing every keyword against every bank.
    """
    brand = regexp_replace(
        array_join(_words("bank"), " "), LEGAL_SUFFIX_PATTERN, ""
    ).alias("brand")
    brands_df = materialize_lookup(
        history_df.select("bank")
        .distinct()
        .select(brand)
        .filter(col("brand") != "")
        .distinct()
    )
    max_brand_words = brands_df.agg(F.max(size(split("brand", " ")))).first()[0] or 1

    def build_ngrams_at(_word: Column, position: Column) -> Column:
        lengths = sequence(lit(1), lit(max_brand_words))
        return transform(
            lengths,
            lambda length: array_join(F.slice("words", position + 1, length), " "),
        )

    yearly_df = keyword_volumes(history_df).groupBy(
        "country", year("period").cast("long").alias("year"), "keywords"
    )
    yearly_df = scratch.checkpoint(
        yearly_df.agg(F.sum("volume").alias("volume")).withColumn(
            "words", _words("keywords")
        )
    )
    ngrams_df = yearly_df.withColumn(
        "brand", explode(flatten(transform("words", build_ngrams_at)))
    ).drop("words")
    mentions_by_keyword = lookup_join(
        ngrams_df, brands_df, ["brand"], "keywords"
    ).groupBy("country", "year", "keywords", "volume")
    pairs_df = (
        mentions_by_keyword.agg(collect_set("brand").alias("brands"))
        .withColumn("brand", explode("brands"))
        .withColumn("rival", explode(array_remove("brands", col("brand"))))
        .groupBy("country", "year", "brand", "rival")
        .agg(count("*").alias("keyword_count"), F.sum("volume").alias("volume"))
    )
    ranked_df = add_rank_and_total(
        pairs_df, ["country", "year", "brand"], "volume", "rival"
    )
    return ranked_df.select(*pairs_df.columns, col("rank").alias("rival_rank"))


def _words(col_name: str) -> Column:
    return regexp_extract_all(lower(col_name), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
