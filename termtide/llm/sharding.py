"""Partition rows into sorted shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Each pass counts the exact bytes between candidate boundaries (probes). The next pass adds probes wherever a shard
boundary is still outside the tolerance. These passes read three numbers per row, and full rows are shuffled only once.

A key is never split across shards. If heavy keys prevent balanced shards, each is assigned to a shard first, and the
histogram is used to fill the remaining capacity.
"""

import heapq
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, greatest, lit, row_number

from termtide import scratch
from termtide.executors import get_parallelism
from termtide.llm.frames import (
    MIN_LONG,
    wrap_in_struct,
    collection_literal,
    unwrap_struct,
    with_range_index,
)

PROBES_PER_BOUNDARY = 64
RANGES_PER_TASK = 4


class KeyRange(NamedTuple):
    """Statistics for the rows between two consecutive probes."""

    start: tuple[int, int]
    rows: int
    size: int
    low_key: int
    high_key: int
    low_tie: int
    high_tie: int

    def probes(self, num_splits: int) -> set[tuple[int, int]]:
        """Return evenly spaced probes that split the range, or none if all its rows share a key and tiebreaker."""
        if self.low_key < self.high_key:
            return {
                (key, MIN_LONG)
                for key in _evenly_spaced_probes(
                    self.low_key, self.high_key, num_splits
                )
            }
        return {
            (self.low_key, tie)
            for tie in _evenly_spaced_probes(self.low_tie, self.high_tie, num_splits)
        }


def histogram_sort(
    rows: DataFrame,
    key: Column,
    tie: Column,
    size: Column,
    num_shards: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``shard`` and ``slot``, numbered consecutively from 0 and ordered by the bigint columns ``key`` and ``tie``.

    Rows with the same key always share a shard, and each boundary is within ``tolerance`` (a fraction of the shard's
    byte size) of its ideal position. If key order can't satisfy both, keys larger than twice the tolerance are assigned
    out of order, largest first, each to the least loaded shard. A key larger than a shard therefore gets a dedicated
    shard, and the other shards split the rest evenly. With fewer keys than shards, some shards are empty.

    Rows with equal key and tiebreaker, including duplicates, get consecutive slots. Null keys and tiebreakers sort
    first, and a size that is null or below 1 counts as 1. Existing ``shard`` and ``slot`` columns are replaced. Empty
    input produces empty output. Each shard consists of many independently numbered ranges, so no task has to hold all
    rows for a key.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("There must be at least one shard, and some tolerance.")
    keyed_df = wrap_in_struct(
        rows,
        key=coalesce(key.cast("long"), lit(MIN_LONG)),
        tie=coalesce(tie.cast("long"), lit(MIN_LONG)),
        size=greatest(size.cast("long"), lit(1)),
    )
    ranges, shard_ids = _plan_shards(
        scratch.as_table(keyed_df.drop("row"), "sort-keys"), num_shards, tolerance
    )
    slot_offsets, shard_row_counts = [], Counter()
    for key_range, shard in zip(ranges, shard_ids):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += key_range.rows
    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "tie")) - 1
    )
    indexed_df = with_range_index(
        keyed_df, ["key", "tie"], [key_range.start for key_range in ranges]
    ).withColumn("place", index_in_range)
    indexed_df = indexed_df.withColumns(
        {
            "shard": get(collection_literal(shard_ids, "array<int>"), "range"),
            "slot": get(collection_literal(slot_offsets, "array<bigint>"), "range")
            + col("place"),
        }
    )
    return unwrap_struct(indexed_df, "shard", "slot")


def _plan_shards(
    sizes_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[KeyRange], list[int]]:
    """Return the sorted key ranges and the shard assigned to each."""
    ranges, shard_ends, slack_bytes = _refine_ranges(
        sizes_df, {(MIN_LONG, MIN_LONG)}, {}, [0] * num_shards, tolerance
    )
    heavy_key_shards = {}
    if straddling_sizes := [
        end - start
        for start, end, _ in _group_ranges_by_key(ranges)
        if _straddles_boundary(shard_ends, start, end, slack_bytes)
    ]:
        heavy_threshold = (
            2
            * tolerance
            * _compute_fill_level(
                [*straddling_sizes, *[0] * (num_shards - len(straddling_sizes))],
                shard_ends[-1],
            )
        )
        # There are at most 1 + 1 / (2 * tolerance) heavy keys per shard, which bounds the collect.
        heavy_key_sizes = (
            sizes_df.groupBy("key")
            .agg(F.sum("size").alias("size"))
            .filter(col("size") > heavy_threshold)
            .collect()
        )
        heavy_key_shards, loads = _assign_keys_to_shards(
            dict(heavy_key_sizes), num_shards
        )
        heavy_key_probes = {
            (key + step, MIN_LONG)
            for key in heavy_key_shards
            for step in (0, 1)
            if key + step < -MIN_LONG
        }
        ranges, shard_ends, _ = _refine_ranges(
            sizes_df,
            heavy_key_probes | {key_range.start for key_range in ranges},
            heavy_key_shards,
            loads,
            tolerance,
        )
    shard_by_range = {
        key_range: heavy_key_shards[key_range.low_key]
        for key_range in ranges
        if key_range.low_key in heavy_key_shards
    }
    for start, end, group_ranges in _group_ranges_by_key(
        [key_range for key_range in ranges if key_range.low_key not in heavy_key_shards]
    ):
        shard_by_range |= dict.fromkeys(
            group_ranges, bisect_right(shard_ends, (start + end) / 2)
        )
    return ranges, [shard_by_range[key_range] for key_range in ranges]


def _refine_ranges(
    sizes_df: DataFrame,
    probes: set[tuple[int, int]],
    heavy_key_shards: dict[int, int],
    loads: list[int],
    tolerance: float,
) -> tuple[list[KeyRange], list[float], float]:
    """Add probes until every boundary is within tolerance or inside a single key, and no range is too large for a task.

    ``loads`` holds the bytes per shard already taken by the keys in ``heavy_key_shards``. Returns the ranges, each
    shard's target end offset in bytes over the remaining keys, and the allowed deviation from it in bytes.
    """
    target_num_ranges = RANGES_PER_TASK * get_parallelism(sizes_df.sparkSession)
    while True:
        ranges = _build_histogram(sizes_df, sorted(probes))
        total_bytes = sum(key_range.size for key_range in ranges)
        new_probes = set()
        fill_level = _compute_fill_level(loads, total_bytes)
        shard_ends = list(accumulate(max(fill_level - load, 0) for load in loads))
        slack_bytes = tolerance * fill_level
        for key_range in ranges:
            if key_range.size * target_num_ranges > total_bytes:
                new_probes |= key_range.probes(
                    2 * key_range.size * target_num_ranges // total_bytes
                )
        for start, end, (first_range, *_) in _group_ranges_by_key(
            key_range
            for key_range in ranges
            if key_range.low_key not in heavy_key_shards
        ):
            if first_range.low_key < first_range.high_key and _straddles_boundary(
                shard_ends, start, end, slack_bytes
            ):
                new_probes |= first_range.probes(PROBES_PER_BOUNDARY)
        if not new_probes:
            return ranges, shard_ends, slack_bytes
        probes = new_probes | {key_range.start for key_range in ranges}


def _straddles_boundary(
    shard_ends: list[float], start: int, end: int, slack_bytes: float
) -> bool:
    """Return whether a boundary between shards is inside the byte range and over ``slack_bytes`` from both ends."""
    boundary_index = bisect_right(shard_ends, start + slack_bytes)
    return (
        boundary_index < len(shard_ends) - 1
        and shard_ends[boundary_index] < end - slack_bytes
    )


def _assign_keys_to_shards(
    key_sizes: dict[int, int], num_shards: int
) -> tuple[dict[int, int], list[int]]:
    """Return the key-to-shard mapping and the resulting bytes per shard. Shards are ordered by their minimum key."""
    bins = [(0, [])] * num_shards
    for key in sorted(key_sizes, key=lambda key: (-key_sizes[key], key)):
        load, keys = bins[0]
        heapq.heapreplace(bins, (load + key_sizes[key], [*keys, key]))
    bins.sort(key=lambda shard_bin: min(shard_bin[1], default=math.inf))
    return {key: shard for shard, (_, keys) in enumerate(bins) for key in keys}, [
        load for load, _ in bins
    ]


def _compute_fill_level(loads: list[int], total_bytes: float) -> float:
    """Return the target bytes per shard, excluding shards whose existing load already exceeds that target."""
    loads_desc = sorted(loads, reverse=True)
    remaining_shards = len(loads)
    for load in loads_desc[:-1]:
        if load > total_bytes / remaining_shards:
            total_bytes = total_bytes - load
            remaining_shards = remaining_shards - 1
    return total_bytes / remaining_shards


def _build_histogram(
    sizes_df: DataFrame, probes: list[tuple[int, int]]
) -> list[KeyRange]:
    """Return the non-empty ranges in sorted order. The result size is bounded by the number of probes."""
    min_max_exprs = [
        agg_func(name) for name in ("key", "tie") for agg_func in (F.min, F.max)
    ]
    histogram_df = (
        with_range_index(sizes_df, ["key", "tie"], probes)
        .groupBy("range")
        .agg(count("*"), F.sum("size"), *min_max_exprs)
    )
    return [
        KeyRange(probes[range_index], *stats)
        for range_index, *stats in sorted(histogram_df.collect())
    ]


def _group_ranges_by_key(
    ranges: Iterable[KeyRange],
) -> Iterator[tuple[int, int, list[KeyRange]]]:
    """Yield the start and end byte offsets and the ranges of each group that must share a shard.

    A group is either the consecutive ranges of one key or a single range.
    """
    start = 0
    for _, group in groupby(
        ranges, lambda key_range: (key_range.low_key, key_range.high_key)
    ):
        group_ranges = list(group)
        end = start + sum(key_range.size for key_range in group_ranges)
        yield start, end, group_ranges
        start = end


def _evenly_spaced_probes(low: int, high: int, num_splits: int) -> set[int]:
    """Return the interior split points that divide the integer range [low, high] into ``num_splits`` equal parts."""
    return {
        low + (high - low + 1) * step // num_splits for step in range(1, num_splits)
    } - {low}
