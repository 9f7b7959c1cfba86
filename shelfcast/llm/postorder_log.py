"""Binary Merkle trees stored in one table, each as a postorder log of its nodes.

Node ``index`` at ``level`` covers the leaves starting at ``index * 2**level``. Its digest is the
SHA-256 of its two children's hex digests, or of its only child's at the end of a level. A node is
emitted after its last leaf, and the preceding leaves form one perfect subtree per set bit of their
count, so its ``position`` in the log has a closed form. Aligned blocks of leaves can therefore be
built independently, and siblings can be located without a search.
Appending leaves never moves a node of a full block, so only each tier's last block is rebuilt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize

TREE = "tree"
LEAVES = "leaves"
INDEX = "index"
DIGEST = "digest"
PATH = "path"
PREVIOUS_LEAVES_COL = "earlier"

# A block builder takes 2**BLOCK_LEVELS nodes of one level and builds BLOCK_LEVELS levels on top.
BLOCK_LEVELS = 10

_INPUT_COLS = (TREE, LEAVES, "level", INDEX, DIGEST)
_NODE_COLS = ("position", "level", INDEX, DIGEST)
_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in (TREE, LEAVES, *_NODE_COLS[:-1])), "digest string"]
)


def postorder_position(level: int, index: int, leaves: int) -> int:
    """Return the node's zero-based position in a postorder traversal."""
    last_leaf = min((index + 1) << level, leaves) - 1
    return 2 * last_leaf - last_leaf.bit_count() + level


def build_logs(leaves: DataFrame) -> DataFrame:
    """Build the trees over the leaves and return every node with its ``position`` and ``level``.

    Each leaf needs a ``tree``, its number of ``leaves``, a zero-based ``index`` and a ``digest``.
    """
    return _built_on(leaves.withColumn("level", F.lit(0)).select(*_INPUT_COLS))


def append_to_logs(log: DataFrame, leaves: DataFrame) -> DataFrame:
    """Append leaves to a log, giving the same result as ``build_logs`` on all the leaves.

    In both tables, the ``leaves`` column holds the tree's new leaf count. Log nodes also carry the
    previous count in ``earlier``. A tree may be new or receive no new leaves.
    """

    def in_full_block(top_level: str) -> Column:
        block = f"shiftright({INDEX}, int({top_level} - level))"
        return F.expr(f"{block} < shiftright({PREVIOUS_LEAVES_COL}, int({top_level}))")

    level = F.col("level")
    is_final = in_full_block(
        f"greatest(ceil(level / {BLOCK_LEVELS}), 1) * {BLOCK_LEVELS}"
    )
    is_last_block_input = (level % BLOCK_LEVELS == 0) & ~in_full_block(
        f"level + {BLOCK_LEVELS}"
    )
    reused_nodes = log.filter(is_last_block_input & (is_final | (level == 0))).select(
        *_INPUT_COLS
    )
    new_leaves = leaves.withColumn("level", F.lit(0)).select(*_INPUT_COLS)
    rebuilt = _built_on(materialize(reused_nodes).union(new_leaves))
    return rebuilt.union(log.filter(is_final).select(rebuilt.columns))


def is_root() -> Column:
    """Return a predicate that is true for nodes covering all leaves of their tree."""
    return F.expr(f"shiftleft(1L, int(level)) >= {LEAVES}")


def add_proof_paths(
    log: DataFrame, requests: DataFrame, root_paths: DataFrame, salt: Column
) -> DataFrame:
    """Add the Merkle proof ``path`` to rows that identify a leaf by ``tree`` and ``index``.

    A path has one step per level, with the sibling digests hashed ``before`` and ``after`` the
    node; a missing sibling is an empty string. Each log block is joined only to the rows that need
    it, and upper steps are looked up once per block, which avoids shuffling a path per leaf.

    Args:
        root_paths: Per ``tree``, a ``path`` continuing from its root, and any extra columns to add.
        salt: Splits a block's requests to limit skew when many rows request the same leaf.
    """
    upper_paths = root_paths.withColumn(INDEX, F.lit(0).cast("bigint"))
    for base_level in reversed(_get_tier_base_levels(log)[1:]):
        nodes = log.filter(F.col("level") == base_level).select(TREE, INDEX)
        shallow_roots = log.filter(is_root() & (F.col("level") < base_level)).select(
            TREE, INDEX
        )
        upper_paths = _prepend_steps(
            log, base_level, nodes.unionByName(shallow_roots), upper_paths, F.lit(0)
        )
    return _prepend_steps(log, 0, requests, upper_paths, salt)


def compute_root_from_path(digest: Column, path: Column) -> Column:
    """Compute the root hash from a leaf digest and its proof path."""
    return F.aggregate(
        path, digest, lambda acc, s: F.sha2(F.concat(s.before, acc, s.after), 256)
    )


def _built_on(given: DataFrame) -> DataFrame:
    """Build tree nodes tier by tier from the given leaves and precomputed roots of full blocks."""
    tiers, inputs = [], given.filter("level = 0")
    for base_level in _get_tier_base_levels(given):
        blocks = inputs.drop("level").withColumn(
            "block", F.shiftright(INDEX, BLOCK_LEVELS)
        )
        tier_nodes = blocks.groupBy(TREE, "block").applyInArrow(
            _make_block_builder(base_level, BLOCK_LEVELS), _SCHEMA
        )
        tiers.append(materialize(tier_nodes))
        available_nodes = tiers[-1].select(*_INPUT_COLS).union(given)
        inputs = available_nodes.filter(
            (F.col("level") == base_level + BLOCK_LEVELS) & ~is_root()
        )
    return reduce(DataFrame.unionByName, tiers)


def _get_tier_base_levels(nodes: DataFrame) -> range:
    """Return the base level of each tier in the tallest tree."""
    max_leaves = nodes.agg(F.max(LEAVES)).first()[0] or 1
    return range(0, max((max_leaves - 1).bit_length(), 1), BLOCK_LEVELS)


def _make_block_builder(
    base_level: int, num_levels: int
) -> Callable[[pa.Table], pa.Table]:
    def build_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(INDEX)
        tree, num_leaves, first_index = (
            block[name][0].as_py() for name in (TREE, LEAVES, INDEX)
        )
        top_level = min(base_level + num_levels, (num_leaves - 1).bit_length())
        nodes = [
            (
                tree,
                num_leaves,
                postorder_position(level, index, num_leaves),
                level,
                index,
                digest,
            )
            for level, index, digest in _iter_block_nodes(
                block[DIGEST].to_pylist(), first_index, base_level, top_level
            )
            if level > base_level or level == 0
        ]
        return pa.table(list(map(list, zip(*nodes))), names=[TREE, LEAVES, *_NODE_COLS])

    return build_block


def _iter_block_nodes(
    digests: Sequence[str], first: int, base_level: int, top_level: int
) -> Iterator[tuple]:
    """Yield (level, index, digest) for a block's input nodes and their ancestors, in postorder."""
    stack: list[str] = []
    for offset, digest in enumerate(digests):
        level, index = base_level, first + offset
        yield level, index, digest
        while level < top_level and (index % 2 or offset == len(digests) - 1):
            children = stack.pop() + digest if index % 2 else digest
            level, index = level + 1, index // 2
            digest = hashlib.sha256(children.encode()).hexdigest()
            yield level, index, digest
        stack.append(digest)


def _prepend_steps(
    log: DataFrame,
    base_level: int,
    requests: DataFrame,
    upper_paths: DataFrame,
    salt: Column,
) -> DataFrame:
    """Build paths for nodes at ``base_level`` by prepending in-block steps to block root paths."""
    top_level = base_level + BLOCK_LEVELS
    blocks = (
        log.filter(F.col("level").between(base_level, top_level - 1) & ~is_root())
        .groupBy(
            TREE, F.expr(f"shiftright({INDEX}, int({top_level} - level)) AS block")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("position", DIGEST)))[DIGEST].alias(
                "nodes"
            ),
            F.count_if(F.col("level") == base_level).cast("int").alias("size"),
            (F.max("level") - base_level).cast("int").alias("last_step"),
        )
    )
    block = F.shiftright(INDEX, BLOCK_LEVELS).alias("block")
    requests_by_block = requests.groupBy(TREE, block, salt.alias("part")).agg(
        F.collect_list(F.struct(*requests.columns)).alias("askers")
    )
    extra_cols = [
        name for name in upper_paths.columns if name not in (TREE, INDEX, PATH)
    ]

    def attach_path(request: Column) -> Column:
        block_steps = _get_block_proof_steps(
            (request[INDEX] % (1 << BLOCK_LEVELS)).cast("int")
        )
        return request.withField(PATH, F.coalesce(F.concat(block_steps, PATH), PATH))

    return (
        requests_by_block.join(
            upper_paths.withColumnRenamed(INDEX, "block").hint("merge"), [TREE, "block"]
        )
        .join(blocks.hint("merge"), [TREE, "block"], "left")
        .select(F.inline(F.transform("askers", attach_path)), *extra_cols)
    )


def _get_block_proof_steps(place: Column) -> Column:
    """Return in-block proof steps. Blocks are in postorder, so ``postorder_position`` applies."""

    def build_step(level: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1), level)
        first_leaf = (place - place % width).bitwiseXOR(width)
        last_leaf = F.least(first_leaf + width, "size") - 1
        sibling = F.get("nodes", 2 * last_leaf - F.bit_count(last_leaf) + level)
        left_sibling = F.when(first_leaf < place, sibling).otherwise("")
        right_sibling = F.when(first_leaf.between(place, last_leaf), sibling).otherwise(
            ""
        )
        return F.struct(left_sibling.alias("before"), right_sibling.alias("after"))

    return F.transform(F.sequence(F.lit(0), "last_step"), build_step)
