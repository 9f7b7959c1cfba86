"""Vectorized scoring of a batch of rows with many shallow trees.

Boosted trees often share splits, so each distinct split is evaluated only once. All trees are then
traversed together, level by level, with each node's rows stored as a bitset (one bit per row).
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row's root-to-leaf path is encoded in a single byte.
MAX_TREE_BATCH_DEPTH = 8
# Number of trees scored together, which bounds the memory usage of a batch.
TREE_BATCH_SIZE = 32


class TreeBatch(NamedTuple):
    """A batch of trees with their nodes grouped by level.

    Attributes:
        thresholds: Distinct split thresholds per feature. Their order defines the split IDs.
        levels: For each level, the indices of its internal nodes, their split IDs, the trees that
            have internal nodes at that level, and each such tree's start offset.
        values: Leaf values for each tree, indexed by root-to-leaf path.
    """

    thresholds: dict[int, np.ndarray]
    levels: list[tuple[np.ndarray, ...]]
    values: np.ndarray

    def add_predictions(self, features: np.ndarray, totals: np.ndarray) -> None:
        """Add each tree's prediction to ``totals`` in order. ``features`` has a row per feature."""
        num_rows = features.shape[1]
        padded = np.pad(features, [(0, 0), (0, -num_rows % 64)])
        root_masks = np.full((len(self.values), padded.shape[1] // 8), 0xFF, np.uint8)
        thresholds = {
            i: cutoffs.astype(features.dtype)[:, None]
            for i, cutoffs in self.thresholds.items()
        }
        feature_masks = (
            np.packbits(padded[i] > cutoffs, 1) for i, cutoffs in thresholds.items()
        )
        split_masks = np.vstack([root_masks[:0], *feature_masks]).view("u8")
        node_masks = root_masks.view("u8")
        paths = np.zeros((len(self.values), num_rows), np.uint8)
        for nodes, split_ids, tree_ids, tree_offsets in self.levels:
            parent_masks = node_masks[nodes]
            right_masks = parent_masks & split_masks[split_ids]
            goes_right = np.bitwise_or.reduceat(right_masks, tree_offsets).view(
                np.uint8
            )
            paths += paths
            paths[tree_ids] += np.unpackbits(goes_right, 1, count=num_rows)
            node_masks = np.hstack([parent_masks ^ right_masks, right_masks]).reshape(
                2 * len(nodes), parent_masks.shape[1]
            )
        for leaf_values, tree_paths in zip(self.values, paths):
            totals += leaf_values.take(tree_paths)


def build_tree_batch(
    address: np.ndarray,
    split_feature: np.ndarray,
    threshold: np.ndarray,
    value: np.ndarray,
) -> TreeBatch:
    """Build a batch from the concatenated nodes of trees up to ``MAX_TREE_BATCH_DEPTH`` deep."""
    tree_ids = np.cumsum(address == 1) - 1
    depth = np.frexp(address)[1] - 1
    is_leaf = np.isinf(threshold)
    max_depth = depth.max()
    thresholds = {}
    split_ids = np.zeros(len(address), np.int16)
    levels = []
    for feature_idx in np.unique(split_feature[~is_leaf]).tolist():
        mask = ~is_leaf & (split_feature == feature_idx)
        offset = sum(map(len, thresholds.values()))
        thresholds[feature_idx], threshold_idx = np.unique(
            threshold[mask], return_inverse=True
        )
        split_ids[mask] = offset + threshold_idx
    for level in range(max_depth):
        mask = ~is_leaf & (depth == level)
        nodes = np.flatnonzero(mask[depth == level]).astype(np.int16)
        levels.append(
            (nodes, split_ids[mask], *np.unique(tree_ids[mask], return_index=True))
        )
    leaf_values = np.zeros((tree_ids[-1] + 1, 1 << max_depth))
    paths = (address ^ 1 << depth) << max_depth - depth
    leaf_values[tree_ids[is_leaf], paths[is_leaf]] = value[is_leaf]
    return TreeBatch(thresholds, levels, leaf_values)
