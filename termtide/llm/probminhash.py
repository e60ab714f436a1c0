"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash sketches that estimate it.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions" (2018), and
Ertl, "ProbMinHash" (2020). If no shingle repeats within a text, the similarity equals the standard Jaccard index.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termtide.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    hash_word_lists,
    mix_bits,
)

NUM_REGISTERS = 128
REGISTER_BYTES = 2
TAG_MASK = np.uint64(0xFFFF)
INFINITY_BITS = np.array(np.inf).view(np.uint64)


class Shingles(NamedTuple):
    """Sorted hashes of a text's distinct shingles, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray


def compute_weighted_shingles(texts: pa.Array, width: int) -> list[Shingles]:
    """Compute each text's shingles of ``width`` lowercased words. Shorter or empty texts produce a single shingle.

    A shingle that occurs n times has weight 1 + ln n, so one heavily repeated line can't dominate the similarity.
    """
    word_hashes, offsets = hash_word_lists(
        pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    )
    padded_hashes = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    shingle_hashes = combine_hashes(
        padded_hashes[shift : len(padded_hashes) - width + 1 + shift]
        for shift in range(width)
    )
    shingle_sets = []
    for text_index, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
        padded_start = text_start + text_index * (width - 1)
        hashes, counts = np.unique(
            shingle_hashes[
                padded_start : padded_start + max(text_end - text_start - width + 1, 1)
            ],
            return_counts=True,
        )
        shingle_sets.append(Shingles(hashes, 1 + np.log(counts)))
    return shingle_sets


def compute_sketches(shingle_sets: list[Shingles]) -> np.ndarray:
    """Compute one row of registers per text. Two texts match in a register with probability equal to their similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random register, which
    stores a 16-bit tag of its earliest arrival. A process stops once its time exceeds the maximum across its text's
    registers, so most shingles in a long text need only one draw. Active processes advance together in growing batches.
    """
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    seeds, rates = (np.concatenate(column) for column in zip(*shingle_sets))
    current_times = np.zeros(len(seeds))
    # Positive floats sort like their bit patterns, so with the tag in the low bits one minimum updates time and tag.
    registers = np.full((len(shingle_sets), NUM_REGISTERS), INFINITY_BITS)
    num_draws = 0
    while len(seeds):
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64
        )
        random_bits = mix_bits(seeds + (draw_indices * GOLDEN_RATIO_64)[:, None])
        interarrival_times = (
            -np.log(((random_bits >> np.uint64(32)) + 0.5) / 2**32) / rates
        )
        arrival_times = current_times + interarrival_times.cumsum(axis=0)
        register_indices = text_indices * NUM_REGISTERS + (
            (random_bits >> np.uint64(16)) & np.uint64(NUM_REGISTERS - 1)
        ).view(np.int64)
        np.minimum.at(
            registers.ravel(),
            register_indices.ravel(),
            (
                arrival_times.view(np.uint64) & ~TAG_MASK | random_bits & TAG_MASK
            ).ravel(),
        )
        active = np.flatnonzero(
            arrival_times[-1].view(np.uint64) & ~TAG_MASK
            <= registers.max(axis=1)[text_indices]
        )
        text_indices = text_indices[active]
        seeds = seeds[active]
        rates = rates[active]
        current_times = arrival_times[-1, active]
        num_draws += len(draw_indices)
    return registers.astype("<u2")


def probability_jaccard(x: Shingles, y: Shingles, floor: float = 0.0) -> float:
    """Compute the exact probability Jaccard similarity, returning 0 early if its upper bound is below ``floor``."""
    y_indices = y.hashes.searchsorted(x.hashes)
    is_shared = y.hashes.take(y_indices, mode="clip") == x.hashes
    x_shared = x.weights[is_shared]
    y_shared = y.weights[y_indices[is_shared]]
    x_total = x.weights.sum()
    y_total = y.weights.sum()
    # Merging all shared shingles into one gives an upper bound on the similarity.
    if (
        not len(x_shared)
        or 1 / (x_total / x_shared.sum() + y_total / y_shared.sum() - 1) < floor
    ):
        return 0.0
    # Shingle i contributes 1 / sum_j max(x_j / x_i, y_j / y_i). Sorting by x / y reduces this to two cumulative sums.
    order = np.argsort(x_shared / y_shared)
    x_shared = x_shared[order]
    y_shared = y_shared[order]
    x_suffix_sums = x_total - x_shared.cumsum()
    y_prefix_sums = y_total - y_shared.sum() + y_shared.cumsum()
    return float((1 / (x_suffix_sums / x_shared + y_prefix_sums / y_shared)).sum())
