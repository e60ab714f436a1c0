"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from termtide.executors import ship_package
from termtide.llm.arrays import lengths_to_offsets, iter_text_slices
from termtide.llm.frames import text_or_empty

BYTES_PER_TOKEN_ID = 4
CACHED_WORDS = 1_000_000
TEXT_BYTES_PER_BATCH = 4 << 20
WORDS_PER_BATCH = 20_000
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same ids.
WHITESPACE_PROBE_TEXT = " It's one,  two\tof the\r\nthree .\x0b12 34\x0c- é ́x\n\n"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split the result into pieces of at most ``max_length`` ids.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its
    ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``eos_id``. Duplicate rows and null ids
    get no special handling, and other columns are ignored. Only the driver needs the tokenizer file.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for rows in iter_text_slices(batch["text"], encoder.bytes_at_once):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    *encoder.encode(batch["text"][rows]),
                    eos_id,
                    max_length,
                )
                # Otherwise Arrow's pool retains several times the live memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(encode_batches, PIECES_SCHEMA)


class TextEncoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        full_text_ids = self._encode_each(pa.array([WHITESPACE_PROBE_TEXT]))
        per_word_ids = self._encode_each(pa.array(WHITESPACE_PROBE_TEXT.split()))
        self._by_word = full_text_ids.flatten() == per_word_ids.flatten()
        self.bytes_at_once = (
            TEXT_BYTES_PER_BATCH if self._by_word else TEXT_BYTES_PER_BATCH // 4
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            encoded = self._encode_each(texts)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        encoded = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, moving the words to the front of the LRU cache and evicting any overflow."""
        positions = pc.index_in(self._words, distinct_words)
        hits = positions.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(distinct_words)) == 0)
        ids = pa.concat_arrays(
            [
                self._ids.filter(positions.is_valid()),
                self._encode_each(distinct_words.take(misses)),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))
        self._words = pa.concat_arrays(
            [distinct_words, self._words.filter(positions.is_null())]
        )[:CACHED_WORDS]
        self._ids = pa.concat_arrays([ids, self._ids.filter(positions.is_null())])[
            :CACHED_WORDS
        ]
        return ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for start in range(0, len(texts), WORDS_PER_BATCH):
            batch = (
                texts[start : start + WORDS_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return this Python worker's cached encoder, single-threaded by default since Spark gives it one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    eos_id: int,
    max_length: int,
) -> pa.RecordBatch:
    ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    start = (
        np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    ) * max_length
    length = np.minimum(doc_lengths[doc_idx] - start, max_length)
    byte_offsets = (lengths_to_offsets(length) * BYTES_PER_TOKEN_ID).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(),
        len(doc_idx),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
    )
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_lengths[doc_idx],
    }
    return pa.record_batch({**columns, "ids": pieces})
