"""Resample a corpus to target domain weights, given probabilistic domain assignments for each document.

A document with t tokens, posteriors p and sampling rate r contributes an expected r * t * p tokens to the domains.
Projected gradient descent fits one rate per document so that these sum to the targets in the least-squares sense.
The rates stay on the executors. Each step runs one aggregation, which returns a few sums per domain.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    transform,
)

from termtide import scratch
from termtide.llm.frames import collection_literal, deterministic_uniform

log = logging.getLogger(__name__)

# The first step size never increases the loss. Larger ones help once many rates are clipped to a bound.
STEP_SIZES = (1, 2, 4, 16, 64)
STEPS_PER_CHECKPOINT = 8
MIN_PROGRESS = 0.01


@dataclass(frozen=True)
class MixPlan:
    """Fitted gradient steps, with the target and expected token counts per domain.

    Replaying the steps on a document's posteriors gives its sampling rate, so applying the plan needs no join.
    """

    targets: dict[str, float]
    expected: dict[str, float]
    steps: list[list[float]]
    max_rate: float

    def rate(self, docs_df: DataFrame, seed: int = 0) -> DataFrame:
        """Add each document's sampling ``rate`` and ``copies``, the rate after unbiased stochastic rounding.

        Rounding is deterministic given ``doc_id`` and ``seed``, so duplicate rows get the same result. Null posteriors
        are treated as 0, which leaves the rate at its initial value. Existing columns with these names are overwritten.
        """
        posteriors = _posterior_columns(self.targets)
        rate = aggregate(
            collection_literal(self.steps, "array<array<double>>"),
            lit(min(1.0, self.max_rate)),
            lambda rate, step: _apply_gradient_step(
                rate, posteriors, step, self.max_rate
            ),
        )
        copies = floor(col("rate") + deterministic_uniform(seed, "doc_id")).cast("int")
        return docs_df.withColumn("rate", rate).withColumn("copies", copies)

    def sample(self, docs_df: DataFrame, seed: int = 0) -> DataFrame:
        """Resample the corpus by emitting each row from ``rate`` ``copies`` times, with a zero-based ``copy`` index."""
        copy_indices = transform(array_repeat(lit(0), "copies"), lambda _, index: index)
        return self.rate(docs_df, seed).withColumn("copy", explode(copy_indices))


def fit_mix(
    docs_df: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 50,
) -> MixPlan:
    """Fit sampling rates in [0, ``max_rate``] for documents with ``tokens`` and a ``posteriors`` map keyed by domain.

    ``total_tokens`` is allocated in proportion to ``weights``. It defaults to the total at which the highest-weighted
    domain is sampled exactly once. Domains missing from the corpus are skipped, and domains without a weight are
    unconstrained. If no domains remain, as with empty input, the corpus is unchanged. Nulls are treated as 0, and
    duplicate rows are counted separately.

    Rates start at 1. Fitting stops when every domain is within ``tolerance`` (a fraction of the total) of its target,
    or when the loss plateaus. Targets that are infeasible within the bounds are logged and approximated as closely as
    possible.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "The greatest rate must be positive, and no weight may be negative."
        )
    max_rate = float(max_rate)
    rates_df = scratch.as_table(
        docs_df.select("tokens", "posteriors", lit(min(1.0, max_rate)).alias("rate")),
        "rates",
    )
    available_tokens = {
        domain: tokens
        for domain, tokens in zip(
            weights, _sum_weighted_tokens(rates_df, _posterior_columns(weights))
        )
        if tokens > 0
    }
    if not any(weights[domain] for domain in available_tokens):
        return MixPlan({}, {}, [], max_rate)
    top_domain = max(available_tokens, key=weights.get)
    targets = np.array([weights[domain] for domain in available_tokens], dtype=float)
    targets *= (
        available_tokens[top_domain] / weights[top_domain]
        if total_tokens is None
        else total_tokens / targets.sum()
    )

    posteriors = _posterior_columns(available_tokens)
    steps, expected = _run_gradient_descent(
        rates_df, posteriors, targets, max_rate, tolerance * targets.sum(), max_steps
    )
    plan = MixPlan(
        dict(zip(available_tokens, targets.tolist())),
        dict(zip(available_tokens, expected.tolist())),
        steps,
        max_rate,
    )
    if np.abs(targets - expected).max() > tolerance * targets.sum():
        log.warning(
            "The mix comes to %s tokens in place of %s.", plan.expected, plan.targets
        )
    return plan


def _run_gradient_descent(
    rates_df: DataFrame,
    posteriors: list[Column],
    targets: np.ndarray,
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> tuple[list[list[float]], np.ndarray]:
    """Run projected gradient descent and return the steps taken and the final expected tokens per domain."""
    # Precondition with the inverse overlap matrix so that overlapping domains converge like well-separated ones.
    overlap = _sum_weighted_tokens(
        rates_df, [left * right for left in posteriors for right in posteriors]
    ).reshape(len(posteriors), -1)
    preconditioner = np.linalg.pinv(overlap + 1e-3 * np.diag(overlap.sum(axis=1)))

    def compute_loss(tokens: np.ndarray) -> float:
        return (targets - tokens) @ preconditioner @ (targets - tokens)

    steps, expected = [], _sum_weighted_tokens(
        rates_df, [col("rate") * posterior for posterior in posteriors]
    )
    while len(steps) < max_steps and np.abs(targets - expected).max() > abs_tolerance:
        trial_steps = [
            (step_size * preconditioner @ (targets - expected)).tolist()
            for step_size in STEP_SIZES
        ]
        trial_rates = [
            _apply_gradient_step(col("rate"), posteriors, step, max_rate)
            for step in trial_steps
        ]
        trial_tokens = _sum_weighted_tokens(
            rates_df,
            [rate * posterior for rate in trial_rates for posterior in posteriors],
        ).reshape(len(trial_steps), -1)
        best_index = int(np.argmin([compute_loss(tokens) for tokens in trial_tokens]))
        if compute_loss(trial_tokens[best_index]) >= (1 - MIN_PROGRESS) * compute_loss(
            expected
        ):
            break
        steps.append(trial_steps[best_index])
        rates_df, expected = (
            rates_df.withColumn("rate", trial_rates[best_index]),
            trial_tokens[best_index],
        )
        if len(steps) % STEPS_PER_CHECKPOINT == 0:
            rates_df = scratch.as_table(rates_df, "rates")
    return steps, expected


def _apply_gradient_step(
    rate: Column,
    posteriors: Sequence[Column],
    step: Sequence[float] | Column,
    max_rate: float,
) -> Column:
    """Apply one gradient step and clip the rate to [0, ``max_rate``]."""
    updated_rate = sum(
        (posterior * step[index] for index, posterior in enumerate(posteriors)), rate
    )
    return greatest(lit(0.0), least(lit(max_rate), updated_rate))


def _posterior_columns(domains: Mapping[str, float]) -> list[Column]:
    return [coalesce(col("posteriors")[domain], lit(0.0)) for domain in domains]


def _sum_weighted_tokens(df: DataFrame, factors: Sequence[Column]) -> np.ndarray:
    sums = [coalesce(F.sum(col("tokens") * factor), lit(0.0)) for factor in factors]
    return np.array(df.agg(array(*sums)).first()[0], dtype=float)
