"""Suffix array utilities for finding token sequences that repeat across the pages of a concatenated token stream."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling, returning the order and per-position ranks.

    Suffixes with the same first ``depth`` tokens share a rank. Sorting deeper is unnecessary, since a longer repeat
    is a series of overlapping repeats of this length.
    """
    order, ranks = _sort_and_rank(tokens)
    sorted_depth = 1
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:] + 1
        order, ranks = _sort_and_rank(keys)
        sorted_depth += step
    return order, ranks


def count_pages_per_value(
    values: np.ndarray, page_ids: np.ndarray, size: int
) -> np.ndarray:
    """Count the distinct pages on which each integer in ``range(size)`` occurs in ``values``."""
    page_count = page_ids.max(initial=0) + 1
    pairs = np.sort(values * page_count + page_ids)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) != 0] // page_count, minlength=size
    )


def compute_coverage_mask(start_mask: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by a span of ``length`` starting at any position in ``start_mask``."""
    start_counts = np.cumsum(start_mask)
    return (
        start_counts
        > np.concatenate([np.zeros(length, start_counts.dtype), start_counts])[
            : len(start_counts)
        ]
    )


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return order, ranks
