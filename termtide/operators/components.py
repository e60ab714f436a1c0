"""Connected components of a graph with string or numeric node IDs.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converge in a polylogarithmic number of iterations on any graph. Before each iteration, every
task runs a local union-find over as many edges as fit in memory, which eliminates most of those iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from termtide import scratch
from termtide.executors import ship_package
from termtide.operators.joins import salted_join

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component."""
    ship_package(edge_list.sparkSession)
    src, dst = edge_list.columns
    edges = edge_list.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        edges = scratch.checkpoint(edges.distinct())
        num_partitions = 1 + edges.count() // MAX_EDGES_IN_MEMORY
        edges = scratch.checkpoint(
            edges.coalesce(num_partitions).mapInArrow(_collapse_to_stars, edges.schema)
        )
        if _has_converged(edges):
            return edges.distinct()
        edges = small_star(large_star(edges))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = salted_join(edges, min_neighbours, ["root"], "node", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours (at most one per collapsed batch) to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return edges.join(min_neighbours, "node").select(
        relinked_node.alias("node"), col("smallest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each root as its own root."""
    assignments = edges.select(explode(array("node", "root")).alias("node"), "root")
    return (
        assignments.distinct()
        .groupBy("node")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )


def _collapse_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges with star graphs that preserve connectivity, using a union-find of bounded size."""
    parents, node_type = {}, None

    def find_root(node):
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    def flush_stars() -> pa.RecordBatch:
        columns = [
            pa.array(parents.keys(), node_type),
            pa.array(map(find_root, list(parents)), node_type),
        ]
        parents.clear()
        return pa.record_batch(columns, ["node", "root"])

    for batch in batches:
        node_type = batch["node"].type
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        if len(parents) >= MAX_EDGES_IN_MEMORY:
            yield flush_stars()
    if parents:
        yield flush_stars()
