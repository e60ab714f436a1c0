"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Articles and other stop words are frequent in prose but rare in menus and adverts. A signature is one such anchor word
plus a short chain of the content words that follow it, so a text's signature set captures its prose and ignores most
boilerplate. Similar sets must have similar sizes, so partitioning the corpus by set size prunes most comparisons.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lpad,
    transform,
    when,
    xxhash64,
)

from termtide import scratch
from termtide.executors import ship_package
from termtide.llm.arrays import (
    combine_hashes,
    hash_bytes,
    lengths_to_offsets,
    iter_text_slices,
)
from termtide.llm.frames import wrap_in_struct, text_or_empty, unwrap_struct
from termtide.llm.linking import collapse_exact_duplicates, link_within_groups
from termtide.llm.near_dedup import NearDedupConfig, to_text_nodes, verify_links
from termtide.llm.prefix_filter import (
    EPSILON,
    split_groups_by_prefix,
    prune_unmatchable_sets,
)
from termtide.operators.components import connected_components

# Articles and auxiliary verbs, followed by prepositions and conjunctions, in English, German, French and Spanish.
ANCHOR_WORDS = """
    a an the am is are was were be been has have had do does did can will
    of to in on at by for from with as and or but that
    der die das den dem des ein eine ist sind war hat haben wird
    von zu im auf mit für als und oder
    le la les un une est sont était ont
    de du au en dans sur par pour avec et ou que
    el los las una es son fue ha han
    del al por para con y o
"""
# The most common pronouns and negations in those languages, skipped when building chains.
FUNCTION_WORDS = """
    not this it he she they we you i
    nicht sich er sie
    pas qui il elle
    no se su lo
"""
OUTER_PUNCTUATION_PATTERN = r"^[^\pL\pM\pN]+|[^\pL\pM\pN]+$"


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings. A chain takes every ``distance``-th content word after its anchor, up to ``chain`` words."""

    anchors: frozenset[str] = frozenset(ANCHOR_WORDS.split())
    skipped: frozenset[str] = frozenset(FUNCTION_WORDS.split())
    distance: int = 1
    chain: int = 3

    def signatures(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct signatures as sorted 64-bit hashes."""
        words = pc.utf8_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        word_ids = dict_encoded.indices.to_numpy()
        offsets = words.offsets.to_numpy()
        normalized = _normalize_words(dict_encoded.dictionary)
        hashes = hash_bytes(
            normalized.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )[word_ids]
        is_anchor = _is_in(normalized, self.anchors)[word_ids]
        is_word = ~_is_in(normalized, {""})[word_ids]
        content_positions = np.flatnonzero(
            ~_is_in(normalized, {"", *self.anchors, *self.skipped})[word_ids]
        )

        anchor_positions = np.flatnonzero(is_anchor)
        anchor_offsets = anchor_positions.searchsorted(offsets)
        chain_starts = content_positions.searchsorted(anchor_positions, side="right")
        text_ends = np.repeat(
            content_positions.searchsorted(offsets[1:]), np.diff(anchor_offsets)
        )
        content_hashes = np.append(hashes[content_positions], np.uint64(0))
        chain_indices = (
            chain_starts + step * self.distance - 1 for step in range(1, self.chain + 1)
        )
        chain_hashes = [
            content_hashes[np.where(indices < text_ends, indices, -1)]
            for indices in chain_indices
        ]
        signature_hashes = combine_hashes(
            [hashes[anchor_positions], *chain_hashes]
        ).view(np.int64)
        sets = [
            np.unique(signature_hashes[start:end])
            for start, end in pairwise(anchor_offsets)
        ]
        for text_idx in np.flatnonzero(np.diff(anchor_offsets) == 0).tolist():
            word_slice = slice(offsets[text_idx], offsets[text_idx + 1])
            packed_hashes = hashes[word_slice][is_word[word_slice]].tobytes()
            sets[text_idx] = hash_bytes([packed_hashes] if packed_hashes else []).view(
                np.int64
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sets))).astype(np.int32),
            np.concatenate(sets),
        )


def with_signatures(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "signatures",
    config: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Add each full text's signature set as a sorted bigint array, overwriting ``output_col`` if it exists.

    Case and punctuation around words are ignored, and chains are truncated at the end of the text. A text with no
    anchors gets a single signature over all its words, so only null texts and texts without words get an empty set.
    All rows are preserved, and identical texts get identical sets.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("array<bigint>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                config.signatures(texts[row_slice])
                for row_slice in iter_text_slices(texts)
            ]
        )

    return docs.withColumn(output_col, compute_signatures(text_or_empty(text_col)))


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a signature set as a string with 16 hexadecimal digits per signature."""
    return array_join(
        transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
    )


def length_partition(signatures: Column | str, threshold: float) -> Column:
    """Bucket sets by size so that any pair meeting the threshold falls in the same or adjacent buckets."""
    return floor(
        log(greatest(F.size(signatures), lit(1))) / -math.log(threshold - EPSILON)
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets.

    The result is 1 for two empty sets, and null if either set is null or the pair is pruned. A pair is pruned without
    being compared if its length partitions or sizes show that it cannot meet the threshold.
    """
    sizes = F.size(left), F.size(right)
    union_size = F.size(array_union(left, right))
    similarity = when(union_size == 0, 1.0).otherwise(
        (sum(sizes) - union_size) / union_size
    )
    if threshold <= 0:
        return similarity
    same_or_adjacent = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        <= 1
    )
    return when(
        same_or_adjacent & (least(*sizes) >= (threshold - EPSILON) * greatest(*sizes)),
        similarity,
    )


def compare_texts(
    docs: DataFrame, other_cols: Sequence[str], threshold: float = 0.2
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, plus ``NAME_fingerprint`` and ``near_NAME`` for each of ``other_cols``.

    ``near_NAME`` is the exact Jaccard similarity to ``text``, or 0 if the set sizes alone put it below the threshold.
    Null texts are treated as empty. All rows are preserved without a shuffle, and existing columns with the same names
    are overwritten.
    """
    wrapped = wrap_in_struct(
        docs, **{f"of_{name}": text_or_empty(name) for name in ("text", *other_cols)}
    )
    output_cols = {"fingerprint": format_fingerprint("of_text")}
    for name in ("text", *other_cols):
        wrapped = with_signatures(wrapped, f"of_{name}", f"of_{name}")
    for name in other_cols:
        output_cols[f"{name}_fingerprint"] = format_fingerprint(f"of_{name}")
        output_cols[f"near_{name}"] = coalesce(
            jaccard_similarity("of_text", f"of_{name}", threshold), lit(0.0)
        )
    return unwrap_struct(wrapped.withColumns(output_cols), *output_cols)


def cluster_by_signatures(
    docs: DataFrame, threshold: float = 0.8, signatures_per_block: int = 100_000
) -> DataFrame:
    """Cluster documents by the similarity of their ``signatures``, returning ``doc_id`` and ``class_id`` per row.

    ``class_id`` is the smallest id in the connected component. The result is exact: sets are compared only if they
    are in the same or adjacent length partitions and share one of their rarest signatures, which holds for every pair
    that meets the threshold. Null and empty sets form one cluster, rows with the same id share a cluster, and a null
    id gets a null ``class_id``. Other columns are ignored, and empty input gives an empty result.
    """
    signatures = coalesce("signatures", array().cast("array<bigint>"))
    nodes = docs.select(
        col("doc_id").cast("long").alias("node"), signatures.alias("signatures")
    )
    return _assign_class_ids(
        docs,
        _links(
            scratch.as_table(nodes.dropna(), "signatures"),
            threshold,
            signatures_per_block,
        ),
    )


def cluster_similar_prose(
    docs: DataFrame,
    threshold: float = 0.8,
    min_overlap: float = 0.25,
    signatures_per_block: int = 100_000,
) -> DataFrame:
    """Cluster documents by ``text`` as in ``cluster_by_signatures``, verifying each link against the full texts.

    Two lists whose only sentence is the same licence line have identical signatures. To avoid such false positives, a
    pair is linked only if its texts also overlap by ``min_overlap`` under the near-duplicate measure. Nulls, empty
    texts and duplicate ids are handled as in ``cluster_by_signatures``.
    """
    texts = to_text_nodes(docs)
    distinct, duplicate_links = collapse_exact_duplicates(
        scratch.as_table(with_signatures(texts).drop("text"), "signatures")
    )
    candidates = _links(distinct.drop("digest"), threshold, signatures_per_block)
    links = verify_links(
        candidates,
        distinct,
        texts,
        partial(SignatureMatcher, threshold),
        NearDedupConfig(min_overlap),
    )
    return _assign_class_ids(docs, links.union(duplicate_links))


def _links(sets: DataFrame, threshold: float, signatures_per_block: int) -> DataFrame:
    """Return links connecting the ``node`` ids whose ``signatures`` meet the similarity threshold."""
    sets = _filter_matchable_sets(sets, threshold)
    postings = _build_postings(
        sets, col("node"), length_partition("signatures", threshold).alias("partition")
    )
    load = greatest("total", lit(400)) / signatures_per_block
    postings = postings.withColumns({"label": col("node"), "load": load})
    group_keys = array(
        *[xxhash64("group", col("partition") + offset) for offset in (0, 1)]
    )
    members = split_groups_by_prefix(postings, threshold).withColumn(
        "group", explode(group_keys)
    )
    return link_within_groups(members, sets, partial(SignatureMatcher, threshold))


def _filter_matchable_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Drop sets with too many unshared signatures to match any other set. This typically removes most of a corpus."""
    keyed = sets.withColumn("set", xxhash64("signatures"))
    matchable = prune_unmatchable_sets(
        keyed.select(lit(0).alias("group"), "set"),
        _build_postings(keyed, col("set")),
        threshold,
    )
    matchable = scratch.as_table(matchable.select("set"), "screened")
    return scratch.as_table(
        keyed.join(matchable, "set", "left_semi").drop("set"), "matchable"
    )


def _build_postings(sets: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Explode sets into one row per signature for the prefix filter, all in a single group with equal weight."""
    # Give empty sets a placeholder element so that they match each other.
    elements = when(F.size("signatures") > 0, col("signatures")).otherwise(
        array(lit(0).cast("long"))
    )
    rows = sets.select(
        *passthrough_cols, elements.alias("element"), F.size(elements).alias("total")
    )
    return rows.withColumn("element", explode("element")).withColumns(
        {"group": lit(0), "weight": lit(1)}
    )


def _assign_class_ids(docs: DataFrame, links: DataFrame) -> DataFrame:
    clustered = docs.select(col("doc_id").cast("long").alias("node")).join(
        connected_components(links), "node", "left"
    )
    return clustered.select(
        col("node").alias("doc_id"), coalesce("root", "node").alias("class_id")
    )


class SignatureMatcher:
    """Matches signature sets by Jaccard similarity after pruning candidates by size."""

    def __init__(self, threshold: float, tile: pa.RecordBatch):
        self._threshold = threshold - EPSILON
        self._sets = tile["signatures"].to_numpy(zero_copy_only=False)
        self._sizes = tile["signatures"].value_lengths().to_numpy()

    def shortlist(self, row: int, candidates: np.ndarray) -> np.ndarray:
        size = self._sizes[row]
        candidate_sizes = self._sizes[candidates]
        return candidates[
            np.minimum(size, candidate_sizes)
            >= self._threshold * np.maximum(size, candidate_sizes)
        ]

    def matches(self, row: int, candidate: int) -> bool:
        intersection_size = len(
            np.intersect1d(self._sets[row], self._sets[candidate], assume_unique=True)
        )
        return intersection_size >= self._threshold * (
            self._sizes[row] + self._sizes[candidate] - intersection_size
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(words), OUTER_PUNCTUATION_PATTERN, ""
    )


def _is_in(words: pa.Array, value_set: set[str] | frozenset[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(value_set, words.type)).to_numpy(
        zero_copy_only=False
    )
