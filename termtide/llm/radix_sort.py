"""Exact global ranking with a distributed least-significant-digit radix sort (Zagha and Blelloch, 1991).

Rows are split into blocks by position. Each pass is a stable counting sort on one digit. A row's new position is the
number of rows with a smaller digit, plus those with the same digit in earlier blocks, plus those with the same digit
earlier in its own block. The first two terms are prefix sums over the block histograms. No group is larger than a
block, regardless of key skew.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from termtide import scratch
from termtide.executors import get_parallelism
from termtide.llm.arrays import lengths_to_offsets
from termtide.llm.frames import (
    MIN_LONG,
    wrap_in_struct,
    collection_literal,
    unwrap_struct,
)

MAX_ROWS_PER_BLOCK = 1 << 20


def rank_by_radix_sort(
    df: DataFrame,
    sort_keys: Sequence[Column],
    output_col: str = "rank",
    digit_bits: int = 12,
) -> DataFrame:
    """Add a consecutive 1-based rank, sorting ascending by the bigint keys with the first key most significant.

    Nulls sort last. Rows with equal keys, including duplicates, get consecutive ranks in input order. Only the bits
    needed to cover a key's range require a pass. Every pass shuffles all columns, so keep the rows narrow. An existing
    column named ``output_col`` is replaced. Empty input produces empty output.
    """
    key_cols = {f"key_{i}": key.cast("long") for i, key in enumerate(sort_keys)}
    # Materialize the positions so that a task retry can't assign different ones.
    positioned_df = scratch.as_table(
        wrap_in_struct(df, **key_cols, position=monotonically_increasing_id()), "line"
    )
    key_stats = [
        struct(F.min(key), F.max(key), count_if(isnull(key))) for key in key_cols
    ]
    row_count, *key_stats = positioned_df.agg(count("*"), *key_stats).first()
    digits = [
        digit
        for key, stats in zip(key_cols, key_stats)
        for digit in _extract_digits(col(key), *stats, digit_bits)
    ]
    rows_per_block = min(
        MAX_ROWS_PER_BLOCK,
        math.ceil(max(row_count, 1) / get_parallelism(df.sparkSession)),
    )
    for digit in reversed(digits or [lit(0)]):
        positioned_df = scratch.as_table(
            counting_sort_pass(positioned_df, digit, rows_per_block), "line"
        )
    return unwrap_struct(
        positioned_df.select("row", (col("position") + 1).alias(output_col)), output_col
    )


def counting_sort_pass(df: DataFrame, digit: Column, rows_per_block: int) -> DataFrame:
    """Recompute each row's 0-based ``position`` with a stable sort on ``digit``, a small non-negative integer."""
    blocks_df = df.withColumns(
        {"block": expr(f"position DIV {rows_per_block}"), "digit": digit.cast("int")}
    )
    digit_counts = df.groupBy(digit.cast("int").alias("digit")).count().toArrow()
    digit_starts = lengths_to_offsets(
        np.bincount(
            digit_counts["digit"].to_numpy(), digit_counts["count"].to_numpy()
        ).astype(np.int64)
    )
    digit_offset = collection_literal(digit_starts.tolist(), "array<bigint>")[
        col("digit")
    ]
    # Each window partition holds only one count per block.
    block_offset = F.sum("count").over(
        Window.partitionBy("digit").orderBy("block")
    ) - col("count")
    histograms_df = blocks_df.groupBy("block", "digit").count()
    offsets_df = histograms_df.select(
        "block", "digit", (digit_offset + block_offset).alias("offset")
    )
    local_index = (
        row_number().over(Window.partitionBy("block", "digit").orderBy("position")) - 1
    )
    positioned_df = blocks_df.join(offsets_df, ["block", "digit"]).withColumn(
        "position", col("offset") + local_index
    )
    return positioned_df.select(*df.columns)


def _extract_digits(
    key: Column,
    min_key: int | None,
    max_key: int | None,
    null_count: int,
    digit_bits: int,
) -> Iterator[Column]:
    """Yield the digits that can vary across a key's values, most significant first."""
    if min_key is None:
        return
    if null_count:
        yield key.isNull()
    # Subtract the minimum to save passes. If that would overflow, flip the sign bit instead to preserve the order.
    unsigned_key = zeroifnull(
        key - min_key if max_key - min_key < -MIN_LONG else key.bitwiseXOR(MIN_LONG)
    )
    for shift in reversed(range(0, (max_key - min_key).bit_length(), digit_bits)):
        yield shiftrightunsigned(unsigned_key, shift).bitwiseAND((1 << digit_bits) - 1)
