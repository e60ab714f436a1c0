"""Vectorized word n-gram hashing for batches of texts."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE_BYTE = ord(" ")
# UTF-8 byte translation: lowercase A-Z, map non-alphanumeric ASCII to a space, and leave other bytes unchanged.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE_BYTE for byte in range(256)
).lower()
CRC_MASK = 0xFFFFFFFF
CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), CRC_MASK) ^ CRC_MASK for byte in range(256)], np.uint32
)
# Hashing is vectorized up to this many bytes per word. The few longer words are finished individually.
MAX_VECTORIZED_BYTES = 48


def hash_ngrams(
    texts: pa.Array, max_n: int, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 1 to ``max_n``, yield the text indices and hash buckets of all word n-grams.

    The bucket is the CRC-32 of the space-joined words, modulo ``num_buckets``. N-grams are never materialized as
    strings: each checksum is computed incrementally from that of its (n-1)-gram prefix.
    """
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded_texts, b""]).translate(NORMALIZATION_TABLE), np.uint8
    )
    word_boundaries = np.flatnonzero(np.diff(data != SPACE_BYTE)) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in encoded_texts], dtype=np.int64)
    text_indices = np.repeat(
        np.arange(len(encoded_texts)),
        np.diff(starts.searchsorted(text_ends), prepend=0),
    )
    states = np.full(len(starts), CRC_MASK, np.uint32)
    for prefix_length in range(max_n):
        num_ngrams = len(starts[prefix_length:])
        # Every word is preceded by a space, which serves as the separator when extending an n-gram.
        states = _update_crc_states(
            states[:num_ngrams],
            data,
            starts[prefix_length:] - bool(prefix_length),
            ends[prefix_length:],
        )
        in_same_text = text_indices[prefix_length:] == text_indices[:num_ngrams]
        yield text_indices[:num_ngrams][in_same_text], ~states[
            in_same_text
        ] % np.uint32(num_buckets)


def _update_crc_states(
    states: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each CRC state updated with its byte range of ``data``."""
    lengths = np.minimum(ends - starts, MAX_VECTORIZED_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    sorted_states = states[order]
    sorted_starts = starts[order]
    for offset, num_finished in enumerate(
        np.cumsum(np.bincount(lengths))[:-1].tolist()
    ):
        active_states = sorted_states[num_finished:]
        active_states[:] = CRC_TABLE.take(
            active_states.astype(np.uint8)
            ^ data[offset:].take(sorted_starts[num_finished:])
        ) ^ (active_states >> 8)
    updated_states = np.empty_like(states)
    updated_states[order] = sorted_states
    for word_index in np.flatnonzero(ends - starts > MAX_VECTORIZED_BYTES).tolist():
        remaining_bytes = data[
            starts[word_index] + MAX_VECTORIZED_BYTES : ends[word_index]
        ]
        updated_states[word_index] = (
            zlib.crc32(remaining_bytes, int(updated_states[word_index]) ^ CRC_MASK)
            ^ CRC_MASK
        )
    return updated_states
