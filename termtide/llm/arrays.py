"""NumPy and Arrow array helpers used inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 512

# Constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, so memory usage is independent of Spark's batch size."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES,
        dtype=np.int64,
    )
    return iter_equal_runs(end_offsets // target_bytes)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *boundaries.tolist(), len(values)])
        )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the numeric column ``key``. The input must be sorted by that column."""
    chunks = (
        batch[run]
        for batch in batches
        for run in iter_equal_runs(batch[key].to_numpy())
    )
    for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
        yield pa.concat_batches(list(group))


def hash_word_lists(word_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and the start offset of each list followed by the final end offset."""
    encoded = word_lists.flatten().dictionary_encode()
    vocab_hashes = hash_bytes(
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return vocab_hashes[encoded.indices.to_numpy()], lengths_to_offsets(
        word_lists.value_lengths().to_numpy()
    )


def hash_bytes(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on the order of the arrays."""
    combined = np.uint64(0)
    for hashes in hash_arrays:
        combined = mix_bits(combined + hashes)
    return combined


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
