"""Exact integer matrix multiplication and nearest-neighbor search using BLAS.

BLAS only multiplies floats, and float64 is exact only below 2^53. Integers are therefore split into limbs narrow
enough that their dot products stay below that limit. Each pair of limb matrices is multiplied in float64, and the
results are shifted and summed in int64 (Ozaki, Ogita, Oishi and Rump, 2012). Rounding errors cannot affect
tie-breaking on any machine.
"""

import numpy as np

EXACT_BITS = 52
MAX_DISTANCE = np.iinfo(np.int64).max
# Distances whose floating-point estimate exceeds this may have overflowed int64.
MAX_SAFE_DISTANCE = 0.99 * MAX_DISTANCE


def max_limb_bits(num_terms: int) -> int:
    """Return the largest limb width, in bits, that keeps dot products of ``num_terms`` terms below 2^53."""
    return (EXACT_BITS - max(num_terms - 1, 0).bit_length()) // 2


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split an int64 matrix into float64 limbs, where limb i has weight 2^(i * bits). The last limb carries the sign."""
    magnitude = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    *low_shifts, top_shift = range(0, max(magnitude.bit_length(), 1), bits)
    limbs = [
        *((values >> shift) & ((1 << bits) - 1) for shift in low_shifts),
        values >> top_shift,
    ]
    return [limb.astype(np.float64) for limb in limbs]


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T``. Each result is exact if it fits in int64."""
    bits = max_limb_bits(left.shape[1])
    products = np.zeros((len(left), len(right)), np.int64)
    right_limbs = split_limbs(right, bits)
    for i, left_limb in enumerate(split_limbs(left, bits)):
        for j, right_limb in enumerate(right_limbs):
            products += (left_limb @ right_limb.T).astype(np.int64) << (i + j) * bits
    return products


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest entry and its squared distance, which must fit in int64.

    Ties resolve to the lowest index.
    """
    distances = exact_dot_products(points, -2 * entries)
    distances += _squared_norms(entries)
    distances += _squared_norms(points)[:, None]
    points_f64 = points.astype(np.float64)
    entries_f64 = entries.astype(np.float64)
    if (
        2
        * (
            _squared_norms(points_f64).max(initial=0)
            + _squared_norms(entries_f64).max()
        )
        > MAX_SAFE_DISTANCE
    ):
        distances[
            _squared_norms(points_f64)[:, None]
            + _squared_norms(entries_f64)
            - 2 * points_f64 @ entries_f64.T
            > MAX_SAFE_DISTANCE
        ] = MAX_DISTANCE
    nearest_indices = distances.argmin(axis=1)
    min_distances = distances[np.arange(len(points)), nearest_indices]
    if (min_distances == MAX_DISTANCE).any():
        raise OverflowError(
            "A squared distance doesn't fit 64 bits. Choose a smaller scale."
        )
    return nearest_indices, min_distances


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(axis=1)
