"""Logistic regression domain classifier over term-presence features, evaluated as a Spark SQL expression."""

import math
import zlib
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    exp,
    explode,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from termtide import scratch
from termtide.llm.arrays import lengths_to_offsets
from termtide.llm.frames import collection_literal, text_or_empty
from termtide.llm.samples import count_by_label, sample_per_label

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
L2_PENALTY = 1e-3
MAX_FIT_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 20
GRADIENT_TOLERANCE = 1e-7


@dataclass(frozen=True)
class DomainClassifier:
    """A linear classifier with a bias per domain and a weight per selected term and domain."""

    domains: list[str]
    bias: list[float]
    weights: dict[str, list[float]]

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``tokens``, the number of words and symbol runs in ``text``, and ``posteriors``, a probability per domain.

        Each row is scored on its full text, without a shuffle. Null text is treated as empty and has no tokens.
        Existing columns with the same names are replaced.
        """

        def summarize_tokens(tokens: Column) -> Column:
            return struct(
                F.size(tokens).cast("long").alias("count"),
                self._posteriors(tokens).alias("posteriors"),
            )

        # Bind the tokens to a lambda variable so Spark tokenizes the text once for both outputs.
        scored = docs.withColumn(
            "tokens", transform(array(_tokens(text_or_empty())), summarize_tokens)[0]
        )
        return scored.withColumns(
            {"posteriors": col("tokens.posteriors"), "tokens": col("tokens.count")}
        )

    def _posteriors(self, tokens: Column) -> Column:
        lookup_weights = _build_term_lookup(self.weights, "array<double>")

        def add_term_weights(scores: Column, term: Column) -> Column:
            return coalesce(
                zip_with(
                    scores, lookup_weights(term), lambda score, weight: score + weight
                ),
                scores,
            )

        probabilities = aggregate(
            array_distinct(tokens),
            collection_literal(self.bias, "array<double>"),
            add_term_weights,
            _softmax,
        )
        return map_from_arrays(
            collection_literal(self.domains, "array<string>"), probabilities
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_domain: int = 2_000,
    min_chi_square: float = 25.0,
) -> DomainClassifier:
    """Fit a classifier from ``doc_id`` and ``domain`` labels, such as quality or source, for a subset of documents.

    Training samples at most ``docs_per_domain`` labels per domain; priors use all labels. Only terms with a
    chi-square statistic of at least ``min_chi_square`` are selected, so noise does not accumulate over long texts.
    Labels that contain a null or have no matching document are excluded from training, and duplicate labels count
    once. If there are no usable labels, the classifier has no domains.
    """
    labels = labels.select("doc_id", col("domain").cast("string").alias("label"))
    priors = count_by_label(labels)
    sample = docs.select("doc_id", "text").join(
        sample_per_label(labels, priors, docs_per_domain), "doc_id"
    )
    sample = scratch.as_table(
        sample.select("label", array_distinct(_tokens(text_or_empty())).alias("terms")),
        "labelled",
    )
    sample_sizes = count_by_label(sample)
    terms = (
        _select_terms_by_chi_square(sample, sample_sizes, min_chi_square)
        if len(sample_sizes) > 1
        else []
    )
    if not terms:
        return DomainClassifier(
            list(sample_sizes),
            [math.log(priors[domain]) for domain in sample_sizes],
            {},
        )

    lookup_feature = _build_term_lookup(
        {term: feature for feature, term in enumerate(terms, 1)}, "int"
    )
    features = array_prepend(
        sort_array(array_compact(transform("terms", lookup_feature))), 0
    )
    patterns = (
        sample.groupBy("label", features.alias("features"))
        .count()
        .orderBy("label", "features")
        .toArrow()
    )
    # Reweight the sample to restore the original class distribution.
    counts = patterns["count"].to_numpy()
    domains = patterns["label"].to_numpy()
    sample_weights = np.array(
        [
            counts * (domains == domain) * (priors[domain] / size)
            for domain, size in sample_sizes.items()
        ]
    )
    bias, *weights = _fit_softmax_regression(
        patterns["features"].to_numpy(),
        1 + len(terms),
        sample_weights / sample_weights.sum(),
    ).T.tolist()
    return DomainClassifier(list(sample_sizes), bias, dict(zip(terms, weights)))


def _fit_softmax_regression(
    patterns: np.ndarray, num_features: int, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized softmax regression. ``sample_weights`` and the result have one row per domain.

    Each pattern is a sparse list of feature indices starting with 0 for the bias, so time and memory scale with the
    terms present. Features are scaled to a mean square of 1; otherwise regularization would suppress rare terms,
    such as those of a low-resource language.
    """
    features = np.concatenate(patterns, dtype=np.intp)
    lengths = np.array(list(map(len, patterns)))
    starts = lengths_to_offsets(lengths)[:-1]
    totals = sample_weights.sum(axis=0)
    ridge = L2_PENALTY * (np.arange(num_features) > 0)
    scales = np.bincount(features, totals.repeat(lengths), num_features) ** -0.5

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.array(
            [np.add.reduceat(row[features], starts) for row in scales * weights]
        )
        scores -= np.logaddexp.reduce(scores)
        gradients = [
            np.bincount(features, errors.repeat(lengths), num_features)
            for errors in totals * np.exp(scores) - sample_weights
        ]
        return (
            np.sum(ridge * weights**2) / 2 - np.sum(sample_weights * scores),
            ridge * weights + scales * gradients,
        )

    return scales * _minimize_lbfgs(
        loss_and_gradient, np.zeros((len(sample_weights), num_features))
    )


def _minimize_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
) -> np.ndarray:
    """Minimize a smooth convex loss using L-BFGS (Nocedal, 1980) with backtracking line search."""
    loss, gradient = loss_and_gradient(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    scale = 1.0
    for _ in range(MAX_FIT_ITERATIONS):
        if np.abs(gradient).max() < GRADIENT_TOLERANCE:
            break
        step, alphas = -gradient, []
        for point_delta, gradient_delta, curvature in reversed(history):
            alphas.append(np.sum(point_delta * step) / curvature)
            step -= alphas[-1] * gradient_delta
        step *= scale
        for point_delta, gradient_delta, curvature in history:
            step += (
                alphas.pop() - np.sum(gradient_delta * step) / curvature
            ) * point_delta
        while (trial := loss_and_gradient(point + step))[0] > loss + 1e-4 * np.sum(
            gradient * step
        ):
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := np.sum(step * gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
            scale = curvature / np.sum(gradient_delta**2)
        point, (loss, gradient) = point + step, trial
    return point


def _select_terms_by_chi_square(
    sample: DataFrame, sample_sizes: dict[str, int], min_chi_square: float
) -> list[str]:
    """Return the sorted terms that meet the chi-square threshold. Their number is bounded by the sample size."""
    domain_counts = array(
        *[count_if(col("label") == domain) for domain in sample_sizes]
    )
    terms = sample.select("label", explode("terms").alias("term")).groupBy("term")
    terms = terms.agg(
        domain_counts.alias("counts"),
        (count("*") / sum(sample_sizes.values())).alias("share"),
    )
    share = col("share")
    deviation = sum(
        (col("counts")[i] - size * share) ** 2 / size
        for i, size in enumerate(sample_sizes.values())
    )
    chi_square = try_divide(deviation, share * (1 - share))
    return sorted(
        row.term
        for row in terms.filter(chi_square >= min_chi_square).select("term").collect()
    )


def _build_term_lookup(values: dict, value_type: str) -> Callable[[Column], Column]:
    """Build a function that maps a term to its value, or to null if it is missing.

    Spark map lookups are linear scans, so terms are bucketed into many small maps by CRC32.
    """
    buckets = [{} for _ in range(len(values) + 1)]
    for term, value in values.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = value
    maps = collection_literal(buckets, f"array<map<string,{value_type}>>")
    return lambda term: maps[(crc32(term) % len(buckets)).cast("int")][term]


def _tokens(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def _softmax(scores: Column) -> Column:
    exp_scores = transform(scores, lambda score: exp(score - array_max(scores)))
    return aggregate(
        exp_scores,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(exp_scores, lambda x: x / total),
    )
