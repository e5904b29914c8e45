"""Connected components of a graph of any size, without joins.

Nodes are hash-partitioned, and edges always point from the larger node to the smaller. Passes
alternate between grouping edges by their larger and their smaller endpoint, as in the small-star
and large-star algorithm, and each partition contracts its local subgraph. Within a component, each
node links to the smallest node in its partition, and only that node links to the root. Even a giant
component's root thus has about one edge per partition, and no task holds the whole component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import NotConvergedError
from tickloom.llm.frames import checkpoint
from tickloom.llm.words import mix64

EDGE_SCHEMA = "node bigint, parent bigint"

_PARTITIONED_EDGE_SCHEMA = (
    f"{EDGE_SCHEMA}, node_part bigint, parent_part bigint, settled boolean"
)


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node connected to each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to at most one outgoing edge per node, preserving connectivity."""
    nodes, roots = find_local_roots(src, dst)
    return pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)


@dataclass(frozen=True)
class _NodePartitioner:
    count: int

    def of(self, nodes: np.ndarray) -> np.ndarray:
        return (mix64(nodes.view(np.uint64)) % self.count).astype(np.int64)

    def parents(self, nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return each node's parent: the smallest node with the same root and partition.

        That node's own parent is the root. ``nodes`` must be sorted in ascending order.
        """
        partitions = self.of(nodes)
        group_ids = np.unique(roots, return_inverse=True)[1] * self.count + partitions
        _, first_indices, group_ids = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        min_nodes = nodes[first_indices[group_ids]]
        return np.where(
            (min_nodes == nodes) | (partitions == self.of(roots)), roots, min_nodes
        )

    def contract(
        self, edges: pa.Table | pa.RecordBatch, owner: int | None = None
    ) -> pa.Table:
        """Contract edges into stars; ``settled`` is true if they already formed those stars.

        If ``owner`` is given, only the edges that point into that partition are replaced. The rest
        belong to other tasks and are used only to find smaller roots.
        """
        src = edges["node"].to_numpy()
        dst = edges["parent"].to_numpy()
        nodes, roots = find_local_roots(src, dst)
        converged = np.array_equal(
            self.parents(nodes, roots)[nodes.searchsorted(src)], dst
        )
        if owner is not None:
            is_owned = self.of(dst) == owner
            is_endpoint = np.isin(nodes, np.concatenate([src[is_owned], dst[is_owned]]))
            nodes = nodes[is_endpoint]
            roots = roots[is_endpoint]
        parents = self.parents(nodes, roots)
        is_edge = nodes != parents
        nodes, parents = nodes[is_edge], parents[is_edge]
        if not converged and not len(nodes):
            # A partition that owns no edges re-emits an input edge to report non-convergence.
            nodes, parents = src[:1], dst[:1]
        columns = [
            nodes,
            parents,
            self.of(nodes),
            self.of(parents),
            np.full(len(nodes), converged),
        ]
        return pa.table(
            columns, ["node", "parent", "node_part", "parent_part", "settled"]
        )


def connected_components(
    edges: DataFrame, *, edges_per_task: int = 500_000, max_passes: int = 100
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the bigint columns ``node`` and ``parent``, is undirected, and is read twice.
    Duplicate edges, self-loops and edges with a null endpoint are ignored. The number of passes is
    logarithmic in the longest path, and each pass is checkpointed to the shared directory.
    """
    edges = edges.select("node", "parent").filter(F.col("node") != F.col("parent"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    partitioner = _NodePartitioner(
        max(parallelism, math.ceil(edges.count() / edges_per_task))
    )

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from partitioner.contract(batch).to_batches()

    def apply_small_star(group: pa.Table) -> pa.Table:
        return partitioner.contract(group)

    def apply_large_star(group: pa.Table) -> pa.Table:
        return partitioner.contract(group, owner=group["part"][0].as_py())

    def resolve_roots(group: pa.Table) -> pa.Table:
        forest = build_spanning_forest(
            group["node"].to_numpy(), group["parent"].to_numpy()
        )
        return pa.table(forest.columns, ["node", "root"])

    partition_id = F.explode(
        F.array_distinct(F.array("node_part", "parent_part"))
    ).alias("part")
    stars = edges.mapInArrow(contract_batches, _PARTITIONED_EDGE_SCHEMA)
    for _ in range(max_passes):
        stars = stars.groupBy("node_part").applyInArrow(
            apply_small_star, _PARTITIONED_EDGE_SCHEMA
        )
        by_partition = stars.select("node", "parent", partition_id).groupBy("part")
        stars = checkpoint(
            by_partition.applyInArrow(apply_large_star, _PARTITIONED_EDGE_SCHEMA)
        )
        if stars.filter(~F.col("settled")).isEmpty():
            return stars.groupBy("node_part").applyInArrow(
                resolve_roots, "node bigint, root bigint"
            )
    raise NotConvergedError(f"the components did not settle in {max_passes} passes")


def with_component_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest node in the row's component, including its own node."""
    roots = connected_components(edges).withColumnRenamed("node", node_col)
    joined = df.join(roots, node_col, "left")
    return joined.withColumn("component_id", F.coalesce("root", node_col)).drop("root")
