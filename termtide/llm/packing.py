"""Pack document pieces into training sequences using first-fit decreasing bin packing (Johnson, 1974).

Pieces are hashed into random groups, so each group reflects the corpus's length distribution and is packed
independently. Spark sorts each group by descending length, and the task streams through it, tracking only the
remaining capacity of each sequence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termtide.executors import ship_package, spread
from termtide.llm.frames import wrap_in_struct, unwrap_struct
from termtide.llm.tokens import BYTES_PER_TOKEN_ID, tokenize_into_pieces

DOCS_PER_GROUP = 2_000
GROUPS_PER_TASK = 16
SEQUENCE_BITS = 32


class FirstFitPacker:
    """Packs equal-capacity bins using a tournament tree that tracks the maximum free space in each subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in logarithmic time. Return the bin index and offset."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit a sequence of {self._capacity}."
            )
        if self._room[1] < length:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves = len(bins)
        self._room = [0] * self._leaves + bins
        for node in reversed(range(1, self._leaves)):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def pack_documents(
    docs_df: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize documents with ``tokenize_into_pieces`` and pack the pieces, with their ids, using ``pack_pieces``."""
    return pack_pieces(
        tokenize_into_pieces(docs_df, tokenizer_path, eos_id, capacity),
        capacity,
        compute_group_count(docs_df),
    )


def compute_group_count(
    docs_df: DataFrame, docs_per_group: int = DOCS_PER_GROUP
) -> int:
    """Return the number of packing groups for a corpus. Each group leaves about half a sequence unused."""
    return max(1, docs_df.count() // docs_per_group)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, groups: int, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Offsets are contiguous from 0. Sequence ids are unique and store the group in their upper 32 bits. Ties in length
    are broken by id and start, nulls first, so the result doesn't depend on partitioning. Duplicate rows are placed
    separately. A null length is treated as 0, and a length above ``capacity`` raises an error. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty result.
    """
    ship_package(pieces_df.sparkSession)
    wrapped_df = wrap_in_struct(
        pieces_df,
        group=pmod(xxhash64(lit(seed), "doc_id", "start"), groups),
        length=coalesce(col("length").cast("long"), lit(0)),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = packer = None
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            placements = []
            for group, length in zip(
                group_ids.tolist(), batch["length"].to_numpy().tolist()
            ):
                if group != current_group:
                    current_group = group
                    packer = FirstFitPacker(capacity)
                placements.append(packer.place(length))
            bin_indices, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = (group_ids << SEQUENCE_BITS) + bin_indices
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    partitioned_df = spread(wrapped_df, "group", at_least=groups // GROUPS_PER_TASK)
    sorted_df = partitioned_df.sortWithinPartitions(
        "group", desc("length"), "row.doc_id", "row.start"
    )
    schema = wrapped_df.select(
        "row", col("group").alias("sequence_id"), col("length").alias("offset")
    ).schema
    return unwrap_struct(
        sorted_df.mapInArrow(pack_partition, schema), "sequence_id", "offset"
    )


def build_padded_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Build one row per ``sequence_id`` with its ``tokens`` count, piece start ``offsets`` and padded token ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(
        token_ids,
        padded_length * BYTES_PER_TOKEN_ID,
        lit(pad_id.to_bytes(BYTES_PER_TOKEN_ID, "little")),
    )
    return sequences_df.select(
        "sequence_id",
        "tokens",
        col("parts.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
