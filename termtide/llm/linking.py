"""Link similar members of candidate groups without materializing all pairs or sending a large group to one task.

Members are compared in tiles of bounded size. Each tile skips pairs that are already connected and returns a
spanning forest, so it emits fewer links than it has members.

A group that fits in one block forms a single tile. Larger groups are first linked block by block, with a few members
replicated to every block, which connects large clusters of near-duplicates in linear time. Any pair that could still
merge two connected components has a member outside the group's largest component, and a member with slack of at most
0.5. The smaller of these two sets becomes the probe side and is compared with all other members. When both sets are
large, as with templated text, an exact filter prunes or splits the group and the result is linked recursively. Every
pair that could merge two components is tested.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    transform,
    when,
    xxhash64,
)

from termtide import scratch
from termtide.executors import ship_package, spread
from termtide.llm.arrays import iter_sorted_groups
from termtide.operators.components import connected_components
from termtide.operators.joins import lookup_join, salted_join
from termtide.operators.rows import keep_first

# Members replicated to every block of their group increase each block's size by this fraction.
MAX_REPLICATED_SHARE = 1 / 16
LINKS_PER_BATCH = 10_000


class Matcher(Protocol):
    """Compares the rows of one tile by index."""

    def shortlist(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the candidates in ``others`` that may match ``row``, most likely first."""

    def matches(self, row: int, other: int) -> bool:
        """Return whether a shortlisted candidate matches ``row``."""


class AllOfMatcher:
    """Matches a pair only if all of the given matchers do."""

    def __init__(
        self,
        matchers: Sequence[Callable[[pa.RecordBatch], Matcher]],
        tile: pa.RecordBatch,
    ):
        self._matchers = [matcher(tile) for matcher in matchers]

    def shortlist(self, row: int, others: np.ndarray) -> np.ndarray:
        for matcher in self._matchers:
            others = matcher.shortlist(row, others)
        return others

    def matches(self, row: int, other: int) -> bool:
        return all(matcher.matches(row, other) for matcher in self._matchers)


class CandidateFilter(NamedTuple):
    """A member filter that keeps every matching pair in some group, and the probe block count above which to apply it."""

    beyond_blocks: int
    apply: Callable[[DataFrame], DataFrame]


def collapse_exact_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row with the smallest ``node`` per ``digest``, and links from its duplicates to that node."""
    distinct = scratch.as_table(
        keep_first(rows, ["digest"], ["node"], copies=F.count("*")), "distinct"
    )
    representatives = distinct.filter(col("copies") > 1).select(
        "digest", col("node").alias("other")
    )
    links = salted_join(
        rows.select("digest", "node"), representatives, ["digest"], "node"
    )
    return distinct.drop("copies"), links.select("node", "other")


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Callable[[pa.RecordBatch], Matcher],
    filters: Sequence[CandidateFilter] = (),
) -> DataFrame:
    """Return (``node``, ``other``) links with the same connected components as all matching pairs within the groups.

    ``members`` has bigint columns ``group`` and ``node``, and ``load``, the fraction of a block that the node occupies.
    Optional columns are ``label``, the node's existing component, and ``slack`` from ``split_groups_by_prefix``.
    ``payloads`` has ``node`` and the columns that the matcher reads. ``filters`` are tried in order.
    """
    members = _get_candidate_groups(members)
    links = _link_tiles(_assign_block_tiles(members), payloads, matcher)
    large_groups = members.filter(col("blocks") > 1)
    if large_groups.isEmpty():
        return links
    components = connected_components(links.union(large_groups.select("node", "label")))
    unresolved = _get_unresolved_members(
        large_groups.join(components, "node", "left").withColumn(
            "label", coalesce("root", "node")
        )
    )
    needs_filtering = (
        col("seekers") > filters[0].beyond_blocks if filters else lit(False)
    )
    links = _link_tiles(
        _assign_probe_tiles(unresolved.filter(~needs_filtering)), payloads, matcher
    ).union(components)
    if unresolved.filter(needs_filtering).isEmpty():
        return links
    filtered = filters[0].apply(
        unresolved.filter(needs_filtering).select("group", "node", "label", "load")
    )
    return links.union(
        link_within_groups(
            scratch.as_table(filtered, "narrowed"), payloads, matcher, filters[1:]
        )
    )


def link_candidates(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Callable[[pa.RecordBatch], Matcher],
) -> DataFrame:
    """Like ``link_within_groups``, but connect all members of a multi-block group and defer their verification."""
    members = _get_candidate_groups(members)
    is_large_group = col("blocks") > 1
    links = _link_tiles(
        _assign_block_tiles(members.filter(~is_large_group)), payloads, matcher
    )
    return links.union(members.filter(is_large_group).select("node", "leader"))


def _get_candidate_groups(members: DataFrame) -> DataFrame:
    """Return the members of non-singleton groups, with each group's number of ``blocks``.

    Groups with identical nodes are merged. The ``leader`` is the node with the lowest slack, or the lowest id if slack
    is not provided. If all other members are edits of one text, that text is the leader.
    """
    leader = min_by("node", "slack") if "slack" in members.columns else F.min("node")
    defaults = {"label": col("node"), "slack": lit(0.0)}
    members = members.withColumns(
        {name: value for name, value in defaults.items() if name not in members.columns}
    )
    members = members.select(
        "group",
        "node",
        *defaults,
        least("load", lit(1.0)).cast("decimal(9,8)").alias("load"),
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        ceil(F.sum("load")).cast("long").alias("blocks"),
        F.sum(xxhash64("node").cast("decimal(20,0)")).alias("nodes"),
        leader.alias("leader"),
    )
    candidates = salted_join(members, groups.filter(col("size") > 1), ["group"], "node")
    merged = candidates.groupBy(
        xxhash64("nodes", "size").alias("group"), "node", "label", "load", "blocks"
    )
    return scratch.as_table(
        merged.agg(*[F.min(name).alias(name) for name in ("slack", "leader")]),
        "candidate-groups",
    )


def _assign_block_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per block, replicating the group's leader and a sample of its members to every block."""
    blocks = col("blocks")
    is_sampled = (
        pmod(xxhash64("node", lit("visitor")), ceil(blocks / MAX_REPLICATED_SHARE)) == 0
    )
    is_replicated = is_sampled | (col("node") == col("leader"))
    tiles = when(is_replicated, sequence(lit(0), blocks - 1)).otherwise(
        array(_hash_to_block(blocks))
    )
    return members.select(
        "node",
        "label",
        transform(tiles, lambda block: _tile_assignment(block, block)).alias("seats"),
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of groups that still have pairs to test.

    ``seeks`` flags probe-side members. ``seekers`` and ``others`` are the group's probe and non-probe block counts.
    """
    members = scratch.as_table(
        members.select("group", "node", "label", "load", "slack"), "crowded-groups"
    )
    has_low_slack = col("slack") <= 0.5
    components = members.groupBy("group", "label").agg(
        F.sum("load").alias("load"),
        F.sum(when(has_low_slack, col("load"))).alias("close"),
    )
    groups = components.groupBy("group").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        F.sum("load").alias("all"),
        (F.sum("load") - F.max("load")).alias("stray"),
        F.sum("close").alias("close"),
    )
    members = lookup_join(
        members, groups.filter("stray > 0 AND close > 0"), ["group"], "node"
    )
    probe_columns = {
        "seeks": when(
            col("stray") <= col("close"), col("label") != col("largest")
        ).otherwise(has_low_slack),
        "seekers": ceil(least("stray", "close")).cast("long"),
        "others": ceil(col("all") - least("stray", "close")).cast("long"),
    }
    return members.withColumns(probe_columns)


def _assign_probe_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each probe block with every block in its group."""
    is_probe = col("seeks")
    probe_blocks = col("seekers")
    other_blocks = col("others")
    block = when(is_probe, _hash_to_block(probe_blocks)).otherwise(
        probe_blocks + _hash_to_block(other_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1
    )
    return members.select(
        "node",
        "label",
        transform(
            paired_blocks, lambda paired_block: _tile_assignment(block, paired_block)
        ).alias("seats"),
    )


def _hash_to_block(count: Column) -> Column:
    return pmod(xxhash64("node", "group"), count)


def _tile_assignment(block: Column, paired_block: Column) -> Column:
    """Return the tile id for a pair of blocks and the side ``block`` is on: -1 or 1, or 0 if paired with itself."""
    tile = xxhash64("group", least(block, paired_block), greatest(block, paired_block))
    return struct(
        tile.alias("tile"), signum(block - paired_block).cast("int").alias("side")
    )


def _link_tiles(
    seats: DataFrame, payloads: DataFrame, matcher: Callable[[pa.RecordBatch], Matcher]
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = (
            link
            for tile in iter_sorted_groups(batches, "tile")
            for link in _spanning_forest(tile, matcher(tile))
        )
        while link_batch := list(islice(links, LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), ["node", "other"]
            )

    ship_package(seats.sparkSession)
    tile_rows = seats.join(payloads, "node").select("*", inline("seats")).drop("seats")
    tiles = spread(tile_rows, "tile").sortWithinPartitions("tile", "side")
    return scratch.as_table(
        tiles.mapInArrow(link_partition, "node bigint, other bigint"), "links"
    )


def _spanning_forest(
    tile: pa.RecordBatch, matcher: Matcher
) -> Iterator[tuple[int, int]]:
    """Yield a link for each merge of two components.

    Rows must be sorted by side. In a two-block tile, only rows on opposite sides are compared.
    """
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    left_size = int(tile["side"].to_numpy().searchsorted(0))
    for row in range(left_size or len(nodes) - 1):
        start = left_size or row + 1
        others = start + np.flatnonzero(labels[start:] != labels[row])
        for other in matcher.shortlist(row, others).tolist() if len(others) else ():
            if labels[other] != labels[row] and matcher.matches(row, other):
                labels[labels == labels[other]] = labels[row]
                yield nodes[row], nodes[other]
