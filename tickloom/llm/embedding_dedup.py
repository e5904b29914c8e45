"""Embedding near-duplicate detection using an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Vectors are partitioned
into Voronoi cells by nearest pivot. If two vectors in different cells are within the radius, the
cell boundary lies between them, so by the triangle inequality one of them is within half the radius
of that boundary. Replicating only those vectors to the other cell finds every pair and allows each
cell to be joined independently.

Exact duplicates are collapsed before the join, and results are joined back on a 128-bit digest.
Cells too large for one task are split into tiles. Each tile returns link counts and a spanning
forest rather than every matching pair.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import to_list_array, lengths_to_offsets
from tickloom.llm.components import EDGE_SCHEMA, find_local_roots, with_component_id
from tickloom.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    column,
    get_group_representatives,
    with_salt,
    checkpoint,
)

MIN_COSINE = 0.98

# Tolerance so that rounding errors can only over-replicate a vector, never miss a cell.
_EPSILON = 1e-9
_ROUTING_BATCH_SIZE = 512


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    max_pivots: int = 8_192,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return the integer ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same label and vector dimension, and their double-precision
    cosine similarity is at least ``min_cosine``. Labels are ignored if ``label_col`` is None. Each
    connected component is identified by its smallest id, and that row is marked as kept.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or contains
    a null or non-finite element. Each id must identify a single vector; repeated rows count as
    exact duplicates. No other columns are read. ``max_pivots`` limits the pivot sample size and
    ``block_rows`` the rows on each side of a tile; neither affects the result.
    """
    vector = column(vector_col)
    label = column(label_col) if label_col else F.lit("")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        column(id_col).isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    space = F.concat(F.size(vector).cast("string"), F.lit(":"), label.cast("string"))
    rows = vectors.select(
        column(id_col).cast("bigint"), F.when(is_valid, space), vector
    )
    rows = rows.toDF("vec_id", "space", "vector")

    by_vector = rows.dropna(subset="space").groupBy("space", "vector")
    points = checkpoint(
        by_vector.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    links = checkpoint(_links(points, min_cosine, max_pivots, block_rows))
    return _join_results_to_rows(
        checkpoint(rows.select("vec_id", _vector_digest().alias("digest"))), links
    )


def _vector_digest() -> Column:
    hashes = (
        F.xxhash64(F.lit(part), "space", "vector").alias(part)
        for part in ("high", "low")
    )
    return F.when(F.col("space").isNotNull(), F.struct(*hashes))


def _join_results_to_rows(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Join each representative's results back to its duplicates without shuffling the vectors."""
    rows = with_salt(rows, "vec_id")
    representatives = get_group_representatives(
        rows.dropna(subset="digest"), ["digest"], "vec_id"
    )
    link_counts = links.groupBy(F.col("node").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    groups = with_component_id(
        representatives.join(link_counts, "leader", "left"), "leader", links
    )

    component_id = F.coalesce("component_id", "vec_id")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return rows.join(groups, ["digest", "salt"], "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _VoronoiCells:
    """Pivots for each space (label and dimension). A space without pivots is a single cell."""

    pivots: dict[str, np.ndarray]
    radius: float

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each point's ``home`` cell and all of its target ``cells``, including ``home``."""
        for batch in batches:
            space_ids = pc.index_in(
                batch["space"], pa.array(self.pivots.keys(), pa.string())
            )
            space_ids = space_ids.fill_null(-1).to_numpy()
            pivots = [*self.pivots.values(), None]
            for space_id in np.unique(space_ids):
                points = batch.filter(space_ids == space_id)
                for start in range(0, len(points), _ROUTING_BATCH_SIZE):
                    chunk = points.slice(start, _ROUTING_BATCH_SIZE)
                    home, mask = self._place(chunk, pivots[space_id])
                    cells = to_list_array(
                        mask.nonzero()[1], lengths_to_offsets(mask.sum(axis=1))
                    )
                    yield chunk.append_column("home", home).append_column(
                        "cells", cells
                    )

    def _place(
        self, points: pa.RecordBatch, pivots: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        if pivots is None:
            return np.zeros(len(points), np.int64), np.ones((len(points), 1), bool)
        cosines = _normalize_vectors(points["vector"]) @ pivots.T
        home = cosines.argmax(axis=1)
        pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home] @ pivots.T, 0))
        # Distance to a cell boundary is the cosine margin divided by the distance between pivots.
        margins = cosines.max(axis=1, keepdims=True) - cosines
        return home, margins <= pivot_distances * self.radius / 2 + _EPSILON


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_cells(
    points: DataFrame, min_cosine: float, max_pivots: int
) -> _VoronoiCells:
    """Sample pivots, skipping any so close to another that their cells would share all points."""
    radius = math.sqrt(max(2 - 2 * min_cosine, 0) + _EPSILON)
    sample_size = min(max_pivots, math.isqrt(points.count()) // 2 + 1)
    sample = bounded_sample(points, "node", sample_size).toArrow().sort_by("node")
    indices_by_space = defaultdict(list)
    for index, space in enumerate(sample["space"].to_pylist()):
        indices_by_space[space].append(index)
    pivots = {}
    for space, indices in indices_by_space.items():
        candidates = _normalize_vectors(sample["vector"].take(indices))
        max_cosines = np.array(
            [
                (candidates[:i] @ pivot).max(initial=-9)
                for i, pivot in enumerate(candidates)
            ]
        )
        pivots[space] = candidates[
            np.sqrt(np.maximum(2 - 2 * max_cosines, 0)) > 2 * radius
        ]
    return _VoronoiCells(pivots, radius)


def _links(
    points: DataFrame, min_cosine: float, max_pivots: int, block_rows: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with a connected ``parent`` and its ``links`` count."""
    cells = _build_cells(points, min_cosine, max_pivots)
    schema = f"{points.schema.toDDL()}, home bigint, cells array<bigint>"
    routed = checkpoint(points.mapInArrow(cells.route, schema)).withColumn(
        "cell", F.explode("cells")
    )

    def compute_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, cell, low, high, include_self_join = (part.as_py() for part in key)
        left, right = (tile.filter(pc.field("block") == block) for block in (low, high))
        return pa.concat_tables(
            _summarize_links(
                _compute_adjacency(left, other, cell, other is left, min_cosine),
                left,
                other,
            )
            for other in ([right, left] if include_self_join else [right])
        )

    tiles = _assign_tiles(routed, block_rows).groupBy(
        "space", "cell", "low", "high", "with_itself"
    )
    return tiles.applyInArrow(compute_tile_links, f"{EDGE_SCHEMA}, links bigint")


def _assign_tiles(routed: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each cell into home and replica blocks; pair each with every home block.

    A home block's self-join runs in its tile with the first replica block, avoiding an extra tile.
    """
    is_home = F.col("cell") == F.col("home")

    def count_blocks(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / block_rows), F.lit(1))

    block_counts = routed.groupBy("space", "cell").agg(
        count_blocks(is_home).alias("own"), count_blocks(~is_home).alias("foreign")
    )
    oversized_cells = checkpoint(
        block_counts.filter(F.col("own") + F.col("foreign") > 2)
    )
    oversized_cells = broadcast_if_small(oversized_cells, 40 + F.octet_length("space"))
    n_home = F.coalesce("own", F.lit(1))
    n_replica = F.coalesce("foreign", F.lit(1))
    node_hash = F.hash("node", "cell")
    block = F.when(is_home, F.pmod(node_hash, n_home)).otherwise(
        n_home + F.pmod(node_hash, n_replica)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_home, n_home + n_replica).otherwise(n_home) - 1
    )
    assignments = routed.join(oversized_cells, ["space", "cell"], "left").select(
        *routed.columns,
        n_home.alias("own"),
        block.alias("block"),
        F.explode(F.array_remove(partner_blocks, block)).alias("partner"),
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tile_cols = {"low": low, "high": high, "with_itself": high == F.col("own")}
    return assignments.withColumns(tile_cols).drop("own", "partner")


def _compute_adjacency(
    left: pa.Table, right: pa.Table, cell: int, same_block: bool, min_cosine: float
) -> np.ndarray:
    """Return the adjacency matrix between the home points in ``left`` and the points in ``right``.

    Each pair is reported in only one tile.
    """
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)), bool)
    adjacency = (
        _normalize_vectors(left["vector"]) @ _normalize_vectors(right["vector"]).T
        >= min_cosine
    )
    if same_block:
        return np.triu(adjacency, 1)
    # Points replicated to each other's cells are compared twice; count them in the lower cell only.
    home_cells = right["home"].to_numpy()
    cells = left["cells"].combine_chunks()
    in_lower_cell = np.zeros((len(left), cell + 1), bool)
    in_lower_cell[cells.value_parent_indices(), np.minimum(cells.flatten(), cell)] = (
        True
    )
    in_lower_cell[:, cell] = False
    return adjacency & ~in_lower_cell[:, np.minimum(home_cells, cell)]


def _summarize_links(
    adjacency: np.ndarray, left: pa.Table, right: pa.Table
) -> pa.Table:
    row_mask = adjacency.any(axis=1)
    col_mask = adjacency.any(axis=0)
    adjacency = adjacency[row_mask][:, col_mask]
    points = pa.concat_tables([left.filter(row_mask), right.filter(col_mask)])
    nodes = points["node"].to_numpy()
    copies = points["copies"].to_numpy()
    n_left = len(adjacency)
    if not n_left:
        return pa.table({"node": nodes, "parent": nodes, "links": copies})
    # Each point's first edge is enough to connect a dense cluster, leaving few edges to add.
    rows = np.concatenate([np.arange(n_left), adjacency.argmax(axis=0)])
    cols = np.concatenate([adjacency.argmax(axis=1), np.arange(adjacency.shape[1])])
    _, roots = find_local_roots(rows, n_left + cols)
    extra_rows, extra_cols = np.nonzero(
        adjacency & (roots[:n_left, None] != roots[n_left:])
    )
    endpoints = (
        nodes[np.append(rows, extra_rows)],
        nodes[n_left + np.append(cols, extra_cols)],
    )
    node_ids, roots = find_local_roots(*endpoints)
    links = np.concatenate([adjacency @ copies[n_left:], copies[:n_left] @ adjacency])
    return pa.table(
        {"node": nodes, "parent": roots[node_ids.searchsorted(nodes)], "links": links}
    )
