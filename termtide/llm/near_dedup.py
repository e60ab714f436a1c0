"""Cluster near duplicates using ProbMinHash, LSH banding and exact verification.

1. Compute a sketch for every text and collapse exact duplicates.
2. Compare sketches that share a band and connect likely matches into candidate groups. Texts that share only a
   passage are separated at this stage, before any text is shuffled.
3. Co-locate the texts of each candidate group and verify pairs by exact probability Jaccard similarity. In large
   groups with many different texts, only compare those that share one of their rarest shingles.
4. Compute the clusters as the connected components of the verified links.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from termtide import scratch
from termtide.executors import ship_package
from termtide.llm.arrays import lengths_to_offsets, iter_text_slices
from termtide.llm.frames import wrap_in_struct, text_or_empty, unwrap_struct
from termtide.llm.linking import (
    AllOfMatcher,
    Matcher,
    CandidateFilter,
    collapse_exact_duplicates,
    link_within_groups,
    link_candidates,
)
from termtide.llm.prefix_filter import (
    EPSILON,
    split_groups_by_prefix,
    prune_unmatchable_sets,
    compute_slack,
)
from termtide.llm.probminhash import (
    REGISTER_BYTES,
    NUM_REGISTERS,
    probability_jaccard,
    compute_sketches,
    compute_weighted_shingles,
)
from termtide.operators.components import connected_components


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity criteria and per-task block sizes for near-duplicate detection.

    LSH banding misses a pair exactly at ``threshold`` with probability at most ``miss_rate``, and more similar pairs
    far less often. The block and filter settings affect performance only, never the result. A candidate group is
    pruned (``screen_beyond``) or split (``divide_beyond``) once replicating its texts for every block comparison would
    cost more than the filter itself: pruning shuffles only the distinct shingles, while splitting shuffles all
    shingles twice.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-4
    sketches_per_block: int = 256
    texts_per_block: int = 128
    bytes_per_block: int = 4 << 20
    screen_beyond: int = 4
    divide_beyond: int = 16

    @property
    def band_width(self) -> int:
        """Maximum number of registers per band that satisfies ``miss_rate``."""
        miss_rates = {
            width: (1 - self.threshold**width) ** (NUM_REGISTERS // width)
            for width in range(1, NUM_REGISTERS + 1)
        }
        return max(
            (
                width
                for width, miss_rate in miss_rates.items()
                if miss_rate <= self.miss_rate
            ),
            default=1,
        )

    @property
    def min_agreement(self) -> float:
        """Minimum matching registers for a candidate pair, set five standard deviations below the threshold."""
        return NUM_REGISTERS * self.threshold - 5 * math.sqrt(
            NUM_REGISTERS * self.threshold * (1 - self.threshold)
        )


class SketchMatcher:
    """Matches sketches that agree in enough registers to be near-duplicate candidates."""

    def __init__(self, config: NearDedupConfig, tile: pa.RecordBatch):
        self._min_agreement = config.min_agreement
        self._sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), "<u2"
        ).reshape(-1, NUM_REGISTERS)

    def shortlist(self, row: int, candidates: np.ndarray) -> np.ndarray:
        agreement = (self._sketches[candidates] == self._sketches[row]).sum(
            axis=1, dtype=np.int16
        )
        meets_threshold = agreement >= self._min_agreement
        return candidates[meets_threshold][np.argsort(-agreement[meets_threshold])]

    def matches(self, row: int, candidate: int) -> bool:
        return True


class TextMatcher:
    """Matches full texts by exact similarity, pruning pairs by the weight of shingles unique within the tile."""

    def __init__(self, config: NearDedupConfig, tile: pa.RecordBatch):
        self._threshold = config.threshold - EPSILON
        self._shingles = compute_weighted_shingles(tile["text"], config.shingle_words)
        hashes, weights = (np.concatenate(column) for column in zip(*self._shingles))
        shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        starts = lengths_to_offsets(
            [len(shingles.hashes) for shingles in self._shingles]
        )[:-1]
        shared_weights = np.add.reduceat(
            weights * (np.bincount(shingle_ids)[shingle_ids] > 1), starts
        )
        self._slack = compute_slack(
            np.add.reduceat(weights, starts), shared_weights + EPSILON, config.threshold
        )

    def shortlist(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[self._slack[row] + self._slack[candidates] <= 1]

    def matches(self, row: int, candidate: int) -> bool:
        return (
            probability_jaccard(
                self._shingles[row], self._shingles[candidate], self._threshold
            )
            >= self._threshold
        )


def cluster_near_duplicates(
    docs_df: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``kept`` (true for the document with that id).
    Clustering is transitive, and texts are never truncated. Null, empty and blank texts all match each other, and a
    text shorter than one shingle only matches texts with the same words. Rows with the same id are treated as one
    document and get the same result. Rows with a null id can't be linked and are kept with a null ``class_id``.
    Other columns are ignored, and empty input returns an empty result.
    """
    joined_df = docs_df.select(col("doc_id").cast("long")).join(
        _find_duplicates(docs_df, config), "doc_id", "left"
    )
    return joined_df.select(
        "doc_id",
        coalesce("root", "doc_id").alias("class_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all columns unchanged."""
    wrapped_df = wrap_in_struct(docs_df, doc_id=col("doc_id").cast("long"))
    return unwrap_struct(
        wrapped_df.join(_find_duplicates(docs_df, config), "doc_id", "left_anti")
    )


def to_text_nodes(docs_df: DataFrame) -> DataFrame:
    """Return ``node``, ``text`` and the text's ``digest`` for each document with a non-null id."""
    texts_df = docs_df.select(
        col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
    ).dropna()
    return texts_df.withColumn("digest", unhex(sha2("text", 256)))


def verify_links(
    candidate_links_df: DataFrame,
    distinct_df: DataFrame,
    texts_df: DataFrame,
    matcher_factory: Callable[[pa.RecordBatch], Matcher],
    config: NearDedupConfig,
) -> DataFrame:
    """Link pairs that pass both the matcher and the similarity threshold, within each component of the candidate graph.

    ``distinct_df`` has one ``node`` per ``digest`` from ``to_text_nodes``, plus the columns the matcher reads.
    """
    endpoints = explode(array("node", "root")).alias("node")
    candidates_df = (
        connected_components(candidate_links_df)
        .select(endpoints, col("root").alias("group"))
        .distinct()
    )
    candidates_df = candidates_df.join(distinct_df, "node").join(
        texts_df, ["node", "digest"]
    )
    candidates_df = scratch.as_table(
        candidates_df.dropDuplicates(["node", "digest"]).drop("digest"), "neighbours"
    )
    load = greatest(
        lit(1 / config.texts_per_block), octet_length("text") / config.bytes_per_block
    )
    combined_matcher = partial(
        AllOfMatcher, [partial(TextMatcher, config), matcher_factory]
    )
    candidate_filters = _build_candidate_filters(candidates_df, config)
    return link_within_groups(
        candidates_df.withColumn("load", load),
        candidates_df.drop("group"),
        combined_matcher,
        candidate_filters,
    )


def _find_duplicates(docs_df: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``root``, the smallest id in its cluster. Roots themselves are omitted."""
    ship_package(docs_df.sparkSession)
    texts_df = to_text_nodes(docs_df)
    sketches_df = texts_df.select(
        "node", "digest", _compute_sketch("text", config.shingle_words).alias("sketch")
    )
    distinct_df, exact_links_df = collapse_exact_duplicates(
        scratch.as_table(sketches_df, "sketches")
    )

    band_bytes = config.band_width * REGISTER_BYTES
    band_starts = range(1, NUM_REGISTERS * REGISTER_BYTES - band_bytes + 2, band_bytes)
    band_hashes = array(
        *[
            xxhash64(lit(start), substring("sketch", start, band_bytes))
            for start in band_starts
        ]
    )
    load = lit(1 / config.sketches_per_block)
    buckets_df = distinct_df.select(
        explode(band_hashes).alias("group"), "node", load.alias("load")
    )
    sketch_matcher = partial(SketchMatcher, config)
    candidate_links_df = link_candidates(
        buckets_df, distinct_df.select("node", "sketch"), sketch_matcher
    )
    verified_links_df = verify_links(
        candidate_links_df, distinct_df, texts_df, sketch_matcher, config
    )
    return connected_components(
        verified_links_df.union(exact_links_df)
    ).withColumnRenamed("node", "doc_id")


def _build_candidate_filters(
    texts_df: DataFrame, config: NearDedupConfig
) -> list[CandidateFilter]:
    """Build filters that prune members by their unique shingles, then split groups by their rarest shared shingles."""

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            hashes, weights = zip(
                *compute_weighted_shingles(rows["text"], config.shingle_words)
            )
            rows = rows.drop_columns("text").append_column(
                "total", pa.array(map(np.sum, weights))
            )
            rows = rows.take(np.repeat(np.arange(len(rows)), list(map(len, hashes))))
            rows = rows.append_column(
                "element", pa.array(np.concatenate(hashes).view(np.int64))
            )
            yield rows.append_column("weight", pa.array(np.concatenate(weights)))

    def join_texts(members_df: DataFrame) -> DataFrame:
        return members_df.join(texts_df.select("node", "text"), "node")

    def explode_shingles(df: DataFrame) -> DataFrame:
        schema = f"{df.drop('text').schema.toDDL()}, total double, element bigint, weight double"
        return df.mapInArrow(generate_postings, schema)

    def prune_members(members_df: DataFrame) -> DataFrame:
        sets_df = join_texts(members_df).withColumn("set", xxhash64("text"))
        return prune_unmatchable_sets(
            sets_df.drop("text"),
            explode_shingles(sets_df.select("group", "set", "text")),
            config.threshold,
        )

    def split_groups(members_df: DataFrame) -> DataFrame:
        return split_groups_by_prefix(
            explode_shingles(join_texts(members_df)), config.threshold
        )

    return [
        CandidateFilter(config.screen_beyond, prune_members),
        CandidateFilter(config.divide_beyond, split_groups),
    ]


def _compute_sketch(text_col: str, shingle_words: int) -> Column:
    @arrow_udf("binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sketch_batches = (
            compute_sketches(compute_weighted_shingles(texts[row_slice], shingle_words))
            for row_slice in iter_text_slices(texts)
        )
        return pa.array(
            [registers.tobytes() for batch in sketch_batches for registers in batch],
            pa.binary(),
        )

    return sketch_udf(text_col)
