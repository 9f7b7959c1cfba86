"""In-memory reference implementation of the Merkle manifest, built level by level."""

import hashlib
from itertools import groupby


def sha256_hex(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    """Compute the leaf digest of a row's values."""
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_tree_levels(digests: list[str]) -> list[list[str]]:
    """Build all levels of a Merkle tree, from the leaves to the root."""
    levels = [digests]
    while len(nodes := levels[-1]) > 1:
        levels.append([sha256_hex(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)])
    return levels


def build_proof_path(levels: list[list[str]], leaf_index: int) -> list[tuple[str, str]]:
    """Return a leaf's inclusion proof: (left, right) sibling digests per level below the root."""
    positions = [
        (nodes, leaf_index >> level) for level, nodes in enumerate(levels[:-1])
    ]
    return [
        (n[i - 1], "") if i % 2 else ("", "".join(n[i + 1 : i + 2]))
        for n, i in positions
    ]


def compute_root_from_proof(digest: str, path: list[tuple[str, str]]) -> str:
    """Recompute the Merkle root from a leaf digest and its proof path."""
    for left, right in path:
        digest = sha256_hex(left, digest, right)
    return digest


def build_proofs(rows: list[tuple]) -> list[tuple]:
    """Return (id, leaf, subroot, root, path) per (doc_id, source, lang, ...) row, in tree order."""

    def sort_key(row: tuple) -> tuple:
        doc_id, _, lang, *_ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            hash_leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [build_tree_levels([hash_leaf(row) for row in group]) for group in groups]
    top_tree = build_tree_levels([tree[-1][0] for tree in trees])
    return [
        (
            row[0],
            tree[0][i],
            tree[-1][0],
            top_tree[-1][0],
            build_proof_path(tree, i) + build_proof_path(top_tree, tree_id),
        )
        for tree_id, (group, tree) in enumerate(zip(groups, trees))
        for i, row in enumerate(group)
    ]
