"""Connected components: in-memory union-find per task, and a distributed version on edge lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.hot_groups import NODE_COL, join_by_key
from shelfcast.sources.workspace import materialize, release, scratch_scope

ROOT_COL = "root"
EDGE_SCHEMA = f"{NODE_COL} bigint, {ROOT_COL} bigint"

# Number of edges a task buffers before contracting them.
CONTRACTED_LINKS = 1 << 20


class UnionFind:
    """Union-find over ``range(size)``. ``roots`` maps each element to the minimum of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while True:
            left, right = self.roots[left], self.roots[right]
            unmerged = left != right
            if not unmerged.any():
                return
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is an undirected edge list with the same two columns; duplicate edges and self-loops
    are allowed. Each iteration contracts the edges within a task into stars, then applies pointer
    jumping to halve path lengths. A large star is never collected into a single task.
    """
    oriented_df = links.select(
        F.greatest(NODE_COL, ROOT_COL).alias(NODE_COL),
        F.least(NODE_COL, ROOT_COL).alias(ROOT_COL),
    )
    stars_df = materialize(
        _contract_edges(oriented_df.filter(F.col(NODE_COL) != F.col(ROOT_COL)))
    )
    while not _are_disjoint(stars_df):
        with scratch_scope() as checkpoint:
            compressed_df = checkpoint(_contract_edges(_compress_paths(stars_df)))
        release(stars_df)
        stars_df = compressed_df
    return stars_df


def _compress_paths(stars_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its root, if the root has one."""
    parents_df = stars_df.groupBy(NODE_COL).agg(F.min(ROOT_COL)).toDF(ROOT_COL, "above")
    # Few leaves are also roots, so this lookup table can usually be broadcast.
    internal_nodes_df = parents_df.join(stars_df.select(ROOT_COL).distinct(), ROOT_COL)
    joined_df = join_by_key(stars_df, internal_nodes_df, ROOT_COL, spread_by=NODE_COL)
    return joined_df.select(NODE_COL, F.coalesce("above", ROOT_COL).alias(ROOT_COL))


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Return True if no leaf has multiple roots or is itself a root."""
    endpoints_df = stars_df.select(
        F.posexplode(F.array(ROOT_COL, NODE_COL)).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_leaf = 1 AND links > 1").count() == 0


def _contract_edges(links: DataFrame) -> DataFrame:
    # After the first contraction, a node has one root for each edge batch it appeared in.
    roots_df = links.groupBy(NODE_COL).agg(F.collect_set(ROOT_COL).alias("roots"))
    return roots_df.mapInArrow(_to_stars, EDGE_SCHEMA)


def _to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        nodes = batch[NODE_COL].take(pc.list_parent_indices(batch["roots"]))
        edge_buffer.append(
            np.column_stack([nodes.to_numpy(), batch["roots"].flatten().to_numpy()])
        )
        if sum(map(len, edge_buffer)) >= CONTRACTED_LINKS:
            yield _build_star_batch(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _build_star_batch(np.concatenate(edge_buffer))


def _build_star_batch(edges: np.ndarray) -> pa.RecordBatch:
    ids, indices = np.unique(edges.ravel(), return_inverse=True)
    union_find = UnionFind(len(ids))
    union_find.link(indices[0::2], indices[1::2])
    roots = ids[union_find.roots]
    return pa.record_batch({NODE_COL: ids[ids != roots], ROOT_COL: roots[ids != roots]})
