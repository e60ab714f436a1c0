"""Language identification with support for mixed-language text.

Each word's script determines its candidate languages, which are scored using character trigram and whole-word
features. Viterbi decoding with a language-switch penalty then segments the text into monolingual spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct
from pyspark.sql.pandas.types import from_arrow_type

from termtide.executors import ship_package
from termtide.llm.arrays import SLICE_BYTES, iter_text_slices
from termtide.llm.frames import wrap_in_struct, text_or_empty, unwrap_struct
from termtide.llm.samples import count_by_label, sample_per_label
from termtide.llm.scripts import SCRIPTS, WordSpans, find_words
from termtide.llm.viterbi import decode_best_spans

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = regex.compile(r"\p{L}")

# Layout of each language's feature vector: hashed trigrams, then hashed words, then scripts.
HASH_BITS = 17
TRIGRAM_FEATURES = slice(0, 1 << HASH_BITS)
WORD_FEATURES = slice(TRIGRAM_FEATURES.stop, 2 << HASH_BITS)
SCRIPT_FEATURES = slice(WORD_FEATURES.stop, WORD_FEATURES.stop + len(SCRIPTS))
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

MIN_SCRIPT_SHARE = 0.02
BACKGROUND_SHARE = 0.05
EXCLUDED_LOG_SCORE = -1e4
# Each word has one score per language, so slices shrink above this many languages to bound memory use.
LANGUAGES_PER_SLICE = 16

SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(SPAN_TYPE)}
)


class SparseWeights(NamedTuple):
    """A bitmap of the features observed in a language, and the weights of those features."""

    seen: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros(SCRIPT_FEATURES.stop, np.float32)
        weights[np.flatnonzero(np.unpackbits(self.seen).view(bool))] = self.values
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """The log prior, feature weights and scripts of each language.

    A weight is the feature's log-likelihood ratio against a language in which it was never observed. Each language
    therefore needs 32 KB plus four bytes per observed feature, about 1 MB at most.
    """

    languages: list[str]
    priors: np.ndarray
    weights: list[SparseWeights]
    written_in: np.ndarray

    def judge(self, texts: list[str], switch_penalty: float) -> Iterator[tuple]:
        """Yield the predicted language, confidence score and spans for each text."""
        words = find_words(texts)
        scores = self._word_scores(words)
        lengths = words.ends - words.starts
        known_script_lengths = lengths * self.written_in.any(axis=0)[words.scripts]
        for text, text_start, first, last in zip(
            texts, words.text_starts, words.offsets, words.offsets[1:]
        ):
            if not self.languages or not LETTER_PATTERN.search(text):
                yield UNDETERMINED_LANGUAGE, 0.0, []
                continue
            scores[:, first] += self.priors
            path = decode_best_spans(
                scores[:, first:last].cumsum(axis=1), switch_penalty
            )
            letter_counts = np.zeros(len(self.languages))
            weighted_counts = np.zeros(len(self.languages))
            spans = []
            for start, end, language in path:
                span = slice(first + start, first + end)
                span_scores = scores[:, span].sum(axis=1)
                num_letters = known_script_lengths[span].sum()
                exp_scores = np.exp(span_scores - span_scores.max())
                letter_counts[language] += max(num_letters, 0.5)
                weighted_counts[language] += (
                    num_letters * exp_scores[language] / exp_scores.sum()
                )
                bounds = (
                    words.starts[span.start] - text_start,
                    words.ends[span.stop - 1] - text_start,
                )
                spans.append((*bounds, self.languages[language]))
            dominant = letter_counts.argmax()
            yield self.languages[dominant], min(
                1.0, weighted_counts[dominant] / lengths[first:last].sum()
            ), spans

    def _word_scores(self, words: WordSpans) -> np.ndarray:
        """Return a language-by-word score matrix. Words in unknown scripts score 0 for every language."""
        trigram_buckets, word_offsets, word_buckets = _extract_features(words)
        scores = np.full((len(self.languages), len(word_buckets)), EXCLUDED_LOG_SCORE)
        for row, sparse, scripts in zip(scores, self.weights, self.written_in):
            if (script_mask := scripts[words.scripts]).any():
                weights = sparse.dense()
                # Each letter appears in three trigrams, so divide by 3 to avoid triple counting.
                trigram_scores = (
                    np.add.reduceat(
                        weights[TRIGRAM_FEATURES].take(trigram_buckets), word_offsets
                    )
                    / 3
                )
                np.copyto(
                    row,
                    trigram_scores + weights[WORD_FEATURES].take(word_buckets),
                    where=script_mask,
                )
        scores[:, ~self.written_in.any(axis=0)[words.scripts]] = 0
        return scores


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 2_000
) -> LanguageModel:
    """Fit a model on the full ``text`` of at most ``docs_per_language`` randomly sampled documents per ``lang``.

    ``doc_id`` is used only for sampling, and priors use all rows. Rows with a null id or language are excluded from
    training, duplicate rows each count, and languages with no letters are skipped. Any number of languages is supported.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(
        "doc_id", col("lang").alias("label"), text_or_empty().alias("text")
    )
    label_counts = count_by_label(labelled)
    sample = labelled.join(
        sample_per_label(labelled, label_counts, docs_per_language), ["doc_id", "label"]
    )
    partial_counts = sample.select("label", "text").mapInArrow(
        _count_features, "label string, feature int, count bigint"
    )
    total_counts = partial_counts.groupBy("label", "feature").agg(
        F.sum("count").cast("float").alias("count")
    )
    feature_counts = total_counts.groupBy("label").agg(
        collect_list(struct("feature", "count")).alias("counts")
    )
    feature_counts = feature_counts.toArrow().sort_by("label")

    languages = feature_counts["label"].to_pylist()
    weights = []
    background = (
        sum(map(_relative_frequencies, feature_counts["counts"]))
        / max(len(languages), 1)
        + 1e-7
    )
    script_masks = np.zeros((len(languages), len(SCRIPTS)), bool)
    for scripts, frequencies in zip(
        script_masks, map(_relative_frequencies, feature_counts["counts"])
    ):
        odds = (1 - BACKGROUND_SHARE) * frequencies / (BACKGROUND_SHARE * background)
        weights.append(
            SparseWeights(np.packbits(frequencies > 0), np.log1p(odds[frequencies > 0]))
        )
        scripts[:] = frequencies[SCRIPT_FEATURES] >= MIN_SCRIPT_SHARE
    return LanguageModel(
        languages,
        np.log([label_counts[language] for language in languages]),
        weights,
        script_masks,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, computed from the full ``text`` alone and without a shuffle.

    Each span has a ``lang`` and covers code points [``start``, ``end``). The predicted language is the one whose spans
    contain the most letters, with ties broken alphabetically. The score is those spans' fraction of all letters,
    weighted by their posterior, so text entirely in unknown scripts gets the most common language and a score of 0.
    If the text is null or has no letters, or the model is empty, the result is ``und`` with a score of 0 and no spans.
    All rows are returned, including duplicates. Existing columns with the same names are replaced.
    """
    if switch_penalty <= 0:
        raise ValueError("The penalty for a switch must be positive.")
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = (
        SLICE_BYTES
        * LANGUAGES_PER_SLICE
        // max(len(model.languages), LANGUAGES_PER_SLICE)
    )

    @arrow_udf(from_arrow_type(PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        batches = [
            broadcast_model.value.judge(texts[rows].to_pylist(), switch_penalty)
            for rows in iter_text_slices(texts, slice_bytes)
        ]
        return pa.array(
            [prediction for batch in batches for prediction in batch], PREDICTION_TYPE
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again when filtering on its result.
    predictions = wrap_in_struct(
        docs, verdict=predict.asNondeterministic()(text_or_empty())
    )
    return unwrap_struct(predictions.select("row", "verdict.*"), *PREDICTION_TYPE.names)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the unchanged rows whose text is in one of the model's languages with a score of at least ``min_score``.

    An empty model cannot reject any language, so it drops only texts with no letters.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(LETTER_PATTERN.pattern))
    predictions = identify_languages(wrap_in_struct(docs, text=text_or_empty()), model)
    return unwrap_struct(
        predictions.where(
            (col("lang_pred") != UNDETERMINED_LANGUAGE) & (col("score") >= min_score)
        )
    )


def _extract_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each letter, each word's offset into those, and each word's bucket."""
    hashes = np.uint32(0)
    for letters in (words.letters[:-2], words.letters[1:-1], words.letters[2:]):
        hashes = (hashes + letters) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint32(15)
    hashes = hashes[words.letters[1:-1] != 0]
    lengths = words.ends - words.starts
    word_offsets = lengths.cumsum() - lengths
    word_hashes = (
        np.add.reduceat(hashes, word_offsets, dtype=np.uint32) * HASH_MULTIPLIER
    )
    return (
        (hashes >> (32 - HASH_BITS)).astype(np.intp),
        word_offsets,
        (word_hashes >> (32 - HASH_BITS)).astype(np.intp),
    )


def _relative_frequencies(counts: pa.ListScalar) -> np.ndarray:
    """Convert a language's sparse feature counts to a dense vector, normalized within each feature type."""
    frequencies, (features, observed_counts) = (
        np.zeros(SCRIPT_FEATURES.stop, np.float32),
        counts.values.flatten(),
    )
    frequencies[features.to_numpy()] = observed_counts.to_numpy()
    for feature_slice in (TRIGRAM_FEATURES, WORD_FEATURES, SCRIPT_FEATURES):
        frequencies[feature_slice] /= frequencies[feature_slice].sum()
    return frequencies


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            counts = 0
            for rows in iter_text_slices(texts):
                words = find_words(texts[rows].to_pylist())
                trigram_buckets, _, word_buckets = _extract_features(words)
                features = [
                    trigram_buckets,
                    WORD_FEATURES.start + word_buckets,
                    SCRIPT_FEATURES.start + words.scripts.astype(np.intp),
                ]
                counts += np.bincount(
                    np.concatenate(features), minlength=SCRIPT_FEATURES.stop
                )
            observed = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(observed)),
                    "feature": observed,
                    "count": counts[observed],
                }
            )
