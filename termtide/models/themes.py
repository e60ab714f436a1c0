"""Discover themes shared by tracked and untracked keywords across languages.

1. Learn a glossary from the catalog's translations and use it to translate every keyword into English word by word.
2. Remove stop words, along with bank and product line names, since themes apply across banks.
3. Find collocations (adjacent words that usually co-occur) and merge each run into a phrase, such as "credit card".
4. Use a keyword's first phrase as its theme, as qualifiers tend to follow. Fall back to the word that occurs most often
   in keywords without a phrase. A word that usually accompanies phrases, such as "rates", is only a qualifier.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from termtide import scratch
from termtide.functions.text import given, text_id, words
from termtide.operators.joins import lookup_join, salted_join
from termtide.operators.rows import keep_last

# Minimum number of distinct keywords that must support a translation, phrase or theme.
MIN_KEYWORDS = 3
# Minimum Dice coefficient for two adjacent words to count as a phrase.
MIN_OVERLAP = 0.15
# English function words that carry no meaning on their own.
STOP_WORDS = (
    "a an and at by for from how in is me my near of on or the to vs what with".split()
)
# Minimum share of a word's occurrences that must align with its translation. Below this, catalog errors dominate.
MIN_AGREEMENT = 0.5


def discover_themes(
    entries: DataFrame, vocabulary: DataFrame, min_keywords: int = MIN_KEYWORDS
) -> DataFrame:
    """Return each market's keywords with their ``theme`` (null if none fits) and its keyword and market counts."""
    keywords = scratch.checkpoint(vocabulary.withColumn("id", text_id("keywords")))
    terms = scratch.checkpoint(_extract_english_terms(keywords, entries, min_keywords))
    assignments = scratch.checkpoint(
        keywords.join(_assign_themes(terms, min_keywords), "id", "left")
    )
    theme_stats = (
        assignments.filter(isnotnull("theme"))
        .groupBy("theme")
        .agg(
            count("*").alias("theme_keywords"),
            count_if(~col("tracked")).alias("theme_untracked"),
            count_distinct("market").alias("theme_markets"),
        )
        .filter(col("theme_keywords") >= min_keywords)
    )
    enriched = salted_join(assignments, theme_stats, ["theme"], "id", "left")
    enriched = enriched.withColumn(
        "theme", when(isnotnull("theme_keywords"), col("theme"))
    )
    return enriched.select(
        "market", "keywords", "tracked", "max_volume", *theme_stats.columns
    )


def learn_glossary(entries: DataFrame, min_keywords: int = MIN_KEYWORDS) -> DataFrame:
    """Map each ``word`` to the ``english`` word most consistently found at or next to its position in translations."""
    pairs = (
        entries.select("keywords", lower(given("en_translations")).alias("translation"))
        .dropna()
        .distinct()
    )
    tokens = pairs.select(
        words("keywords").alias("local"), words("translation").alias("translated")
    )
    tokens = tokens.select("*", posexplode("local").alias("place", "word"))
    aligned_pos = (col("place") * size("translated") / size("local")).cast("int")
    nearby_words = array_distinct(
        array_compact(
            array(*[get("translated", aligned_pos + offset) for offset in (0, -1, 1)])
        )
    )
    candidates = (
        tokens.select("word", posexplode(nearby_words).alias("distance", "english"))
        .groupBy("word", "english")
        .agg(count("*").alias("near"), count_if(col("distance") == 0).alias("opposite"))
    )
    best = keep_last(
        candidates,
        ["word"],
        [col("near") + col("opposite"), "english"],
        uses=F.sum("opposite"),
    )
    is_reliable = col("near") >= greatest(
        lit(min_keywords), col("uses") * MIN_AGREEMENT
    )
    return best.filter(is_reliable).select("word", "english")


def _extract_english_terms(
    keywords: DataFrame, entries: DataFrame, min_keywords: int
) -> DataFrame:
    """Return ``id``, ``place``, ``term`` and the ``next`` term for each distinct keyword's candidate theme words.

    ``in_name`` flags a non-leading word of a bank's name, such as "trust". It is dropped when it follows a brand.
    """

    def tokenize_names(column: str, all_are_brands: bool) -> DataFrame:
        name_tokens = entries.select(
            posexplode(words(lower(given(column)))).alias("place", "term")
        )
        return name_tokens.select(
            "term", ((col("place") == 0) | all_are_brands).alias("is_brand")
        )

    names = tokenize_names("bank", False).union(
        tokenize_names("local_bank_name", False)
    )
    names = (
        names.union(tokenize_names("bank_specific_name", True))
        .groupBy("term")
        .agg(F.max("is_brand").alias("is_brand"))
    )
    tokens = keywords.select("id", "keywords").distinct()
    tokens = tokens.select("id", posexplode(words("keywords")).alias("place", "word"))
    translated = lookup_join(
        tokens, learn_glossary(entries, min_keywords), ["word"], "id", "left"
    )
    translated = translated.select(
        "id", "place", coalesce("english", "word").alias("term")
    )

    token_window = Window.partitionBy("id").orderBy("place")
    in_name = col("is_brand").eqNullSafe(False)
    in_brand_span = (
        last(when(~in_name, isnotnull("is_brand")), ignorenulls=True)
        .over(token_window)
        .eqNullSafe(True)
    )
    terms = (
        lookup_join(translated, names, ["term"], "id", "left")
        .withColumn("named", in_brand_span)
        .filter(~col("named") & ~col("term").isin(STOP_WORDS))
        .select("id", "place", "term", in_name.alias("in_name"))
    )
    is_adjacent = lead("place").over(token_window) == col("place") + 1
    return terms.withColumn("next", when(is_adjacent, lead("term").over(token_window)))


def _assign_themes(terms: DataFrame, min_keywords: int) -> DataFrame:
    phrase_themes = scratch.checkpoint(_first_phrases(terms, min_keywords))
    joined = (
        terms.filter(~col("in_name"))
        .select("id", "term")
        .distinct()
        .join(phrase_themes, "id", "left")
    )
    counts = joined.groupBy("term").agg(
        count_if(isnull("theme")).alias("alone"), count("theme").alias("beside")
    )
    standalone_terms = counts.filter(
        (col("alone") >= min_keywords) & (col("alone") > col("beside"))
    )
    candidates = lookup_join(
        joined.filter(isnull("theme")), standalone_terms, ["term"], "id"
    )
    return phrase_themes.union(
        keep_last(candidates, ["id"], ["alone", "term"]).select("id", "term")
    )


def _first_phrases(terms: DataFrame, min_keywords: int) -> DataFrame:
    """Return the first phrase as the ``theme`` of each ``id`` that has one."""

    def count_frequent_ngrams(*columns: str) -> DataFrame:
        return (
            terms.select("id", *columns)
            .distinct()
            .groupBy(*columns)
            .count()
            .filter(col("count") >= min_keywords)
        )

    unigrams = scratch.checkpoint(count_frequent_ngrams("term"))
    bigrams = lookup_join(
        count_frequent_ngrams("term", "next"),
        unigrams.toDF("term", "uses"),
        ["term"],
        "next",
    )
    bigrams = lookup_join(bigrams, unigrams.toDF("next", "next_uses"), ["next"], "term")
    dice_score = 2 * col("count") / (col("uses") + col("next_uses"))
    collocations = bigrams.filter(
        (dice_score >= MIN_OVERLAP) & (2 * col("count") > least("uses", "next_uses"))
    )

    run_id = col("place") - row_number().over(Window.partitionBy("id").orderBy("place"))
    matches = lookup_join(
        terms, collocations.select("term", "next"), ["term", "next"], "id"
    ).withColumn("run", run_id)
    run_bigrams = sort_array(collect_list(struct("place", "term", "next")))
    phrases = matches.groupBy("id", "run").agg(
        concat_ws(" ", run_bigrams[0]["term"], run_bigrams["next"]).alias("theme")
    )
    return phrases.groupBy("id").agg(min_by("theme", "run").alias("theme"))
