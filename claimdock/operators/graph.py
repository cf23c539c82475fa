"""Graph algorithms whose iteration count grows only logarithmically with path length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.operators.skew import join_group_aggregates
from claimdock.runtime import spill, union_all
from claimdock.session import MAX_EDGES_IN_MEMORY


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest of (node, parent) edges.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor. Nodes that have
    reached their root leave the active set.
    """
    active = parents.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = union_all([active, *resolved]).toDF(
            "root", "above", "further", "above_arrived"
        )
        updated = active.join(ancestors, "root", "left").selectExpr(
            "node",
            "nvl(above, root) AS root",
            "depth + nvl(further, 0) AS depth",
            "nvl(above_arrived, true) AS arrived",
        )
        updated = spill(updated)
        resolved.append(updated.filter("arrived"))
        active = updated.filter("NOT arrived")
        if active.isEmpty():
            return union_all(resolved).drop("arrived")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (a, b), label each `node` with the smallest node in its component (`least`).

    The smallest node itself gets no row. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Between rounds, each task
    runs union-find on its own partition, which eliminates most iterations.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS least"
    )
    union_find = partial(
        _local_union_find, limit=MAX_EDGES_IN_MEMORY.of(input_edges.sparkSession)
    )
    while True:
        edges = spill(
            edges.hint("rebalance", "least").mapInArrow(union_find, edges.schema)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(spill(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("least")).toDF("least", "lowest")
    joined = join_group_aggregates(edges, min_neighbours, ["least"], "left")
    return joined.selectExpr("node", "nvl(lowest, least) AS least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("least").alias("lowest"))
    joined = join_group_aggregates(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(least = lowest, node, least) AS node", "lowest AS least"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, least, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _local_union_find(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find over a partition's edges, flushing whenever `limit` edges are held in memory."""
    parents: dict = {}

    def find_root(node):
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush(schema: pa.Schema) -> pa.RecordBatch:
        star_edges = pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=schema
        )
        parents.clear()
        return star_edges

    for batch in batches:
        for edge in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
            if len(parents) >= limit:
                yield flush(batch.schema)
    if parents:
        yield flush(batch.schema)
