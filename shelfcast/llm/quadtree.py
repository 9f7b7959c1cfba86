"""k-squared tree (k = 2) encoding of a sparse square matrix.

Each node stores four bits marking which of its quadrants contain a nonzero cell. Only those
quadrants get a node on the next level, in bit order, so a child's index is the number of set bits
before its own. An all-zero quadrant takes one bit regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def encode(
    rows: np.ndarray, columns: np.ndarray, height: int
) -> tuple[bytes, np.ndarray]:
    """Encode distinct cells below ``2**height``; return the tree and each leaf's input index."""
    if max(rows.max(), columns.max()) >> height:
        raise ValueError(f"a tree of height {height} has no room for these cells")
    morton_codes = np.zeros(len(rows), np.int64)
    for bit in range(height):
        morton_codes |= (2 * (rows >> bit & 1) + (columns >> bit & 1)).astype(
            np.int64
        ) << 2 * bit
    leaf_order = np.argsort(morton_codes)
    nodes, levels = morton_codes[leaf_order], []
    for _ in range(height):
        parents, parent_indices = np.unique(nodes >> 2, return_inverse=True)
        bits = np.zeros((len(parents), 4), bool)
        bits[parent_indices, nodes & 3] = True
        nodes, levels = parents, [bits, *levels]
    return np.packbits(np.concatenate(levels)).tobytes(), leaf_order


def join_leaves_on_column(
    left_tree: bytes, right_tree: bytes, height: int
) -> tuple[np.ndarray, ...]:
    """Return the left and right indices of all leaf pairs that share a matrix column.

    Both trees are traversed together over pairs of quadrants that span the same columns. A pair is
    pruned as soon as either quadrant is all zero.
    """
    left = right = np.zeros(1, np.int32)
    for left_children, right_children in zip(
        _iter_child_indices(left_tree, height), _iter_child_indices(right_tree, height)
    ):
        # Axes: (node pair, left row half, right row half, column half).
        left, right = np.broadcast_arrays(
            left_children[left, :, None], right_children[right, None]
        )
        both_present = (left >= 0) & (right >= 0)
        left = left[both_present]
        right = right[both_present]
    return left, right


def _iter_child_indices(tree: bytes, height: int) -> Iterator[np.ndarray]:
    """Yield each level's child indices by (node, row half, column half), with -1 for no child."""
    bits = np.unpackbits(np.frombuffer(tree, np.uint8))
    num_nodes = 1
    for _ in range(height):
        level_bits = bits[: 4 * num_nodes]
        bits = bits[4 * num_nodes :]
        ranks = np.cumsum(level_bits, dtype=np.int32)
        num_nodes = int(ranks[-1])
        yield np.where(level_bits, ranks - 1, -1).reshape(-1, 2, 2)
