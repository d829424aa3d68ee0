"""Distributed connected components over an undirected edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from seqlake.operators.skew import skew_safe_lookup
from seqlake.workspace import materialize

# This many edges take 8 MB with 64-bit node IDs.
_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame, near: str | None = None) -> DataFrame:
    """Label each `node` in the edges `(a, b)` with the smallest node in its `component`.

    Each partition first runs union-find on its own edges, assigning every node a local root. A node
    with different roots in different partitions yields edges between those roots, and only these
    cross-partition edges need further passes. A node has at most one row per partition, so even a
    very large component is never shuffled into a single task.

    `near` optionally names a column whose value is shared by connected nodes. Partitioning by it
    reduces the number of cross-partition edges.
    """
    forest = _build_local_forest(
        edges.hint("rebalance", near) if near else edges.hint("rebalance")
    )
    roots = _aggregate_roots(forest)
    if roots.filter("is_torn").isEmpty():
        return roots.select("node", col("lowest").alias("component"))
    cross_edges = (
        skew_safe_lookup(forest, roots.filter("is_torn"), ["node"], "inner")
        .select(col("root").alias("a"), col("lowest").alias("b"))
        .distinct()
    )
    merged_roots = _contract_components(cross_edges.hint("rebalance")).toDF(
        "lowest", "component"
    )
    component = coalesce("component", "lowest").alias("component")
    return materialize(
        skew_safe_lookup(roots, merged_roots, ["lowest"]).select("node", component)
    )


def connected_components_from_materialized(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Compute connected components from materialized edges, which may contain duplicates.

    Materialized edges are cheap to count. If they fit in one task they are merged in a single pass,
    since distributing them would split components across partitions and require extra passes.
    """
    if edges.count() > edges_per_task:
        return connected_components(edges.distinct())
    return _build_local_forest(edges.repartition(1)).toDF("node", "component")


def _contract_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, iterating until convergence.

    Each pass points every node at its root's root (pointer jumping), repartitions by node, and
    merges within each partition again. These are the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which need at most about
    log(n) squared passes for n nodes, and in practice fewer than log(n).
    """
    while True:
        forest = _build_local_forest(edges)
        roots = _aggregate_roots(forest)
        if roots.filter("is_torn").isEmpty():
            return roots.select("node", "lowest")
        next_roots = roots.select(col("node").alias("root"), col("lowest").alias("b"))
        relabeled = skew_safe_lookup(forest, next_roots, ["root"], "inner")
        edges = relabeled.select(col("node").alias("a"), "b").hint("rebalance", "a")


def _build_local_forest(input_edges: DataFrame) -> DataFrame:
    edges = input_edges.select(col("a").alias("node"), col("b").alias("root"))
    return materialize(edges.mapInArrow(_merge_partition, edges.schema))


def _aggregate_roots(forest: DataFrame) -> DataFrame:
    """Return each node's minimum root (`lowest`) and whether its roots conflict (`is_torn`)."""
    return forest.groupBy("node").agg(
        F.min("root").alias("lowest"), (F.min("root") != F.max("root")).alias("is_torn")
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition, including roots, to the smallest node reachable from it."""
    if not (batch_list := list(batches)):
        return
    edges = pa.Table.from_batches(batch_list)
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks).unique().sort()
    )
    a, b = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    yield from pa.table({"node": nodes, "root": nodes.take(root)}).to_batches(100_000)
