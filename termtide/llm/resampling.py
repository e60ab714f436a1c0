"""Select documents that resemble a target corpus using importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Both corpora are modelled as bags of hashed word n-grams. A bucket's gain is the log ratio of its target and source
probabilities, and a single array of gains is used to weight every document. Taking the top weights after adding Gumbel
noise samples without replacement in proportion to importance. Log values are stored as integer thousandths, so a radix
sort can rank the scores exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    floor,
    isnotnull,
    left,
    lit,
    log,
    max_by,
    sha2,
    struct,
    when,
)

from termtide import scratch
from termtide.executors import ship_package
from termtide.llm.arrays import iter_text_slices
from termtide.llm.frames import wrap_in_struct, text_or_empty, unwrap_struct
from termtide.llm.ngrams import hash_ngrams
from termtide.llm.radix_sort import rank_by_radix_sort

UNITS_PER_NAT = 1000
METRIC_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket gains (log probability ratios) for hashed word n-grams of length 1 to ``longest``."""

    gains: np.ndarray
    longest: int

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the floored mean gain over all features in ``text``.

        All three are 0 if the text is null or has no words. All rows are preserved, including duplicates, and no
        shuffle is needed. Existing columns with these names are replaced. Empty input produces empty output.
        """
        ship_package(docs.sparkSession)

        @arrow_udf(", ".join(f"{name} bigint" for name in METRIC_COLUMNS))
        def compute_metrics(texts: pa.Array) -> pa.Array:
            columns = np.hstack(
                [
                    self._measure(texts[row_slice])
                    for row_slice in iter_text_slices(texts)
                ]
            )
            return pa.StructArray.from_arrays(list(columns), list(METRIC_COLUMNS))

        return unwrap_struct(
            wrap_in_struct(docs, measures=compute_metrics(text_or_empty())).select(
                "row", "measures.*"
            ),
            *METRIC_COLUMNS,
        )

    def _measure(self, texts: pa.Array) -> np.ndarray:
        ngram_counts = []
        total_gains = np.zeros(len(texts), np.int64)
        for text_indices, bucket_ids in hash_ngrams(
            texts, self.longest, len(self.gains)
        ):
            ngram_counts.append(np.bincount(text_indices, minlength=len(texts)))
            np.add.at(total_gains, text_indices, self.gains.take(bucket_ids))
        return np.array(
            [
                ngram_counts[0],
                sum(ngram_counts),
                total_gains // np.maximum(sum(ngram_counts), 1),
            ]
        )


def fit_importance(
    source_df: DataFrame,
    target_df: DataFrame,
    num_buckets: int = 10_000,
    max_ngram: int = 2,
) -> ImportanceModel:
    """Fit per-bucket gains on the full ``text`` of every row in both DataFrames, with add-one smoothing.

    Null texts have no features, duplicate rows are counted each time, and empty input gives a uniform distribution.
    """
    if num_buckets < 1 or max_ngram < 1:
        raise ValueError(
            "There must be at least one bucket, and a feature has at least one word."
        )
    source_counts, target_counts = (
        [count + 1 for count in count_features_per_bucket(df, num_buckets, max_ngram)]
        for df in (source_df, target_df)
    )
    source_total = float(sum(source_counts))
    target_total = float(sum(target_counts))
    ratios = (
        target_count * source_total / (source_count * target_total)
        for source_count, target_count in zip(source_counts, target_counts)
    )
    return ImportanceModel(
        np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
        max_ngram,
    )


def count_features_per_bucket(
    docs: DataFrame, num_buckets: int, max_ngram: int
) -> list[int]:
    """Count the features in each hash bucket across all texts. Each task emits one partial count per bucket."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            for _, bucket_ids in hash_ngrams(texts, max_ngram, num_buckets):
                counts += np.bincount(bucket_ids, minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = dict(partial_counts_df.groupBy("bucket").sum("count").collect())
    return [totals.get(bucket, 0) for bucket in range(num_buckets)]


def sample_documents(
    weighted_df: DataFrame, percent: float, min_words: int = 0, seed: int = 0
) -> DataFrame:
    """Add ``score`` (``weight`` plus Gumbel noise) and a 1-based ``rank``, which is null for rows not sampled.

    Samples the top ``percent`` of rows with ``n_words >= min_words`` by score, rounding the sample size down and
    breaking ties by ascending ``doc_id``. The noise is deterministic given the id and seed. Null ids share one noise
    value and sort last in ties, rows with a null weight are never sampled, and duplicate rows get consecutive ranks.

    All other columns are shuffled by the sort, so drop the text first. Existing ``score`` and ``rank`` columns are
    replaced. Empty input produces empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percentage must lie between 0 and 100.")
    is_eligible = ((col("n_words") >= min_words) & isnotnull("weight")).eqNullSafe(True)
    scored_df = wrap_in_struct(
        weighted_df, score=col("weight") + _gumbel_noise(seed), eligible=is_eligible
    )
    scored_df = scratch.as_table(scored_df, "scores")
    sample_size = int(percent * scored_df.filter("eligible").count() // 100)
    ranked_df = rank_by_radix_sort(
        scored_df.filter("eligible"), [-col("score"), col("row.doc_id")]
    )
    ranked_df = ranked_df.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return unwrap_struct(
        ranked_df.unionByName(
            scored_df.filter("NOT eligible"), allowMissingColumns=True
        ),
        "score",
        "rank",
    )


def filter_sampled_documents(
    docs: DataFrame,
    model: ImportanceModel,
    percent: float,
    min_words: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``sample_documents``, with all input columns unchanged regardless of their names.

    Only ids and scores are sorted. The last sampled row sets the cutoff for a second pass, so no text is shuffled.
    Duplicate rows are kept or dropped together, even if they straddle the cutoff. Empty input produces empty output.
    """
    weighted_df = model.weigh(
        wrap_in_struct(docs, doc_id=col("doc_id"), text=col("text"))
    ).drop("text")
    ranked_df = sample_documents(weighted_df.drop("row"), percent, min_words, seed)
    (cutoff,) = ranked_df.agg(max_by(struct("score", "doc_id"), "rank")).first()
    if cutoff is None:
        return docs.limit(0)
    score = col("weight") + _gumbel_noise(seed)
    wins_tie = lit(True) if cutoff.doc_id is None else col("doc_id") <= cutoff.doc_id
    meets_cutoff = (score > cutoff.score) | ((score == cutoff.score) & wins_tie)
    return unwrap_struct(
        weighted_df.filter((col("n_words") >= min_words) & meets_cutoff)
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("long") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))
