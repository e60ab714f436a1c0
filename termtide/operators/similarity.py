"""Find near-duplicate keywords within a market using equi-joins on signatures instead of all-pairs comparison.

Both joins take two tables of distinct ``market`` and ``keywords`` and return ``market``, ``left`` and ``right``.
The signature join shuffles only numeric values; the keywords are joined back to verify each candidate exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from termtide import scratch
from termtide.functions.text import trigrams
from termtide.operators.joins import salted_join

# Number of code points per block of an edit signature.
BLOCK_SIZE = 64
BANDS, HASHES_PER_BAND = 12, 4
# Prevents floating-point error from dropping pairs that lie exactly on the threshold.
FLOAT_TOLERANCE = 1e-9


def one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs at Levenshtein distance 1: exactly one inserted, deleted or substituted code point."""
    left = _add_keyword_ids(left)
    right = _add_keyword_ids(right)
    candidates = _edit_signatures(left, "left", "right").join(
        _edit_signatures(right, "right", "left"), "signature"
    )
    pairs = _join_candidate_rows(candidates, left, right).select(
        "left.market", "left.keywords", "right.keywords"
    )
    return pairs.toDF("market", "left", "right").filter(
        levenshtein("left", "right", 1) == 1
    )


def _edit_signatures(keywords: DataFrame, side: str, other_side: str) -> DataFrame:
    """Generate signatures that two distinct keywords share only at edit distance 1, so every match is a result.

    For a substitution, deleting the same position from both keywords makes them equal; otherwise, deleting one
    code point from the longer gives the shorter. ``cut`` is the deletion position, with 0 meaning no deletion.
    Deletions are made within blocks whose surrounding text is hashed once, to avoid copying a long keyword
    for each position.
    """
    start, delete_pos = col("start"), col("cut")

    def hash_context(width: int) -> Column:
        return xxhash64(
            "market", F.left("keywords", start), substr("keywords", start + width + 1)
        )

    blocks = keywords.withColumn(
        "start", explode(sequence(lit(0), length("keywords"), lit(BLOCK_SIZE)))
    ).select(
        col("id").alias(f"{side}_id"),
        xxhash64(
            hash_context(BLOCK_SIZE), substring("keywords", start + 1, BLOCK_SIZE)
        ).alias("whole"),
        hash_context(BLOCK_SIZE + 1).alias("around"),
        substring("keywords", start + 1, BLOCK_SIZE + 1).alias("block"),
    )
    deletion_hash = xxhash64("around", overlay("block", lit(""), delete_pos, lit(1)))
    full_signatures = array(xxhash64("whole", lit(other_side)))
    deletion_signatures = array(
        xxhash64("shortened", lit(side)), xxhash64("shortened", delete_pos)
    )
    signature = explode(
        when(delete_pos == 0, full_signatures).otherwise(deletion_signatures)
    )
    return (
        blocks.withColumn(
            "cut", explode(sequence(lit(0), least(length("block"), lit(BLOCK_SIZE))))
        )
        .withColumn("shortened", when(delete_pos > 0, deletion_hash))
        .select(f"{side}_id", signature.alias("signature"))
    )


def trigram_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return pairs whose trigram sets have a Jaccard ``similarity`` of at least ``threshold``.

    Such a pair must share one of the few rarest trigrams of each keyword (prefix filtering; Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008), so joining on those finds them all.
    Since keywords far outnumber distinct trigrams, pairs must also share a MinHash band. Regardless of table
    size, this gives a false negative rate below 0.2% at similarity 0.8, and lower for more similar pairs.
    """
    combined = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    token_sets = scratch.checkpoint(
        _token_sets(_add_keyword_ids(combined, "is_left"), threshold)
    )
    left = token_sets.filter("is_left")
    right = token_sets.filter("NOT is_left")

    left_col = col("left")
    right_col = col("right")
    total_size = left_col["size"] + right_col["size"]
    min_overlap = total_size * threshold / (1 + threshold) - FLOAT_TOLERANCE
    # Positional filter: enough trigrams must remain from the first shared one onward.
    # Bitmap filter: each differing bit implies a trigram that is not shared.
    candidates = (
        _prefix_signatures(left, "left")
        .join(_prefix_signatures(right, "right"), "signature")
        .filter(least(left_col.remaining, right_col.remaining) >= min_overlap)
        .filter(
            bit_count(left_col.bits.bitwiseXOR(right_col.bits))
            <= total_size - 2 * min_overlap
        )
    )
    overlap = size(array_intersect(left_col.tokens, right_col.tokens))
    detail_cols = ["id", "market", "keywords", "size", "tokens"]
    return (
        _join_candidate_rows(
            candidates, left.select(*detail_cols), right.select(*detail_cols)
        )
        .select(
            left_col.market,
            left_col.keywords,
            right_col.keywords,
            overlap / (total_size - overlap),
        )
        .toDF("market", "left", "right", "similarity")
        .filter(col("similarity") >= threshold)
    )


def _token_sets(keywords: DataFrame, threshold: float) -> DataFrame:
    """Return each keyword's hashed trigrams, rarest first, and their ``prefix`` length for prefix filtering."""
    tokens = keywords.select(
        "is_left", "id", "market", explode(trigrams("keywords")).alias("trigram")
    )
    tokens = tokens.select(
        "is_left", "id", xxhash64("market", "trigram").alias("token")
    )
    token_sets = (
        salted_join(tokens, tokens.groupBy("token").count(), ["token"], "id")
        .groupBy("id", "is_left")
        .agg(
            sort_array(collect_list(struct("count", "token"))).token.alias("tokens"),
            count("*").alias("size"),
            bit_or(expr("shiftleft(1L, int(token & 63))")).alias("bits"),
        )
    )
    prefix_length = col("size") - ceil(col("size") * threshold - FLOAT_TOLERANCE) + 1
    return token_sets.withColumn("prefix", prefix_length.cast("int")).join(
        keywords, ["id", "is_left"]
    )


def _prefix_signatures(token_sets: DataFrame, side: str) -> DataFrame:
    filter_stats = struct(
        "size", "bits", (col("size") - col("place")).alias("remaining")
    )
    return (
        token_sets.withColumn("bands", _minhash_bands("tokens"))
        .select(
            "*", posexplode(F.slice("tokens", 1, col("prefix"))).alias("place", "token")
        )
        .withColumn("band", explode("bands"))
        .select(
            col("id").alias(f"{side}_id"),
            filter_stats.alias(side),
            xxhash64("token", "band").alias("signature"),
        )
    )


def _minhash_bands(tokens_col: str) -> Column:
    def hash_band(band_index: Column) -> Column:
        def compute_minhash(hash_index: Column) -> Column:
            return array_min(
                transform(
                    tokens_col, lambda token: xxhash64(band_index, hash_index, token)
                )
            )

        return xxhash64(
            transform(sequence(lit(1), lit(HASHES_PER_BAND)), compute_minhash)
        )

    return transform(sequence(lit(1), lit(BANDS)), hash_band)


def _add_keyword_ids(keywords: DataFrame, *extra_cols: str) -> DataFrame:
    return keywords.select(
        xxhash64("market", "keywords").alias("id"), "market", "keywords", *extra_cols
    )


def _join_candidate_rows(
    candidates: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Deduplicate candidate pairs and join their source rows as the structs ``left`` and ``right``."""
    pairs = candidates.select("left_id", "right_id").distinct()
    for side, df in (("left", left), ("right", right)):
        pairs = pairs.join(
            df.select(col("id").alias(f"{side}_id"), struct("*").alias(side)),
            f"{side}_id",
        )
    return pairs.filter(col("left.market") == col("right.market"))
