"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, cosine similarity ``t`` corresponds to distance ``sqrt(2 - 2t)``. A vector's
bucket in a hash table is a tuple of quantised Gaussian projections, so similar vectors tend to
collide. Vectors in the same bucket are compared exactly. Each pair is counted only in the first
table where it collides, so edges are counted locally and each task emits only a spanning forest
instead of the full edge list.

In layered LSH (Bahmani et al., 2012), many tables share their leading projections, called a route.
Each vector is shuffled once per route, and the receiving task builds all tables for that route.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import NODE_COL, ROOT_COL, UnionFind, connected_components
from shelfcast.llm.hot_groups import (
    COPIES_COL,
    CROSS_BLOCK_COL,
    SALTS_COL,
    SIDE_COL,
    group_duplicates,
    group_into_tiles,
    join_duplicate_groups,
)
from shelfcast.sources.workspace import materialize

VEC_ID_COL = "vec_id"
EMBEDDING_COL = "embedding"

# Quantisation step, as a multiple of the maximum distance between matching vectors.
RELATIVE_BUCKET_WIDTH = 4.0
# Target number of unrelated vectors in a vector's bucket; determines the number of projections.
TARGET_BUCKET_FALSE_POSITIVES = 256
MIN_PROJECTIONS = 7
# The equivalent target for the routing projections alone.
TARGET_ROUTE_FALSE_POSITIVES = 8192
MIN_ROUTE_PROJECTIONS = 2
# Fraction of the false-negative budget (1 - recall) given to routing, as each route costs a shuffle.
ROUTE_MISS_SHARE = 0.9
# Buckets are hashed into cells of this mean size. Oversized cells are split into blocks.
CELL_VECTORS = 2048
BLOCK_VECTORS = 16_384
BLOCK_COMPONENTS = 1 << 23
# Maximum copies of a vector in one shuffle. Additional routes run in further passes.
ROUTES_PER_PASS = 24

_STRIPE_VECTORS = 256
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of ``tables`` hash tables, each using ``projections`` random projections."""

    tables: int
    projections: int
    width: float
    seed: tuple[int, int]

    def buckets(self, vectors: pa.Array, tables: range) -> pa.Array:
        """Return each vector's buckets in the given tables, using separate projections per length."""
        lengths = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), len(tables)), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            unit_vectors = _normalise_vectors(vectors.take(rows))
            buckets[rows] = np.column_stack(
                [self.bucket(unit_vectors, table) for table in tables]
            )
        offsets = pa.array(np.arange(len(vectors) + 1) * len(tables), pa.int32())
        return pa.ListArray.from_arrays(offsets, buckets.ravel())

    def bucket(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Hash each row of ``unit_vectors`` to its bucket in one table."""
        rng = np.random.default_rng([*self.seed, unit_vectors.shape[1], table])
        directions = rng.standard_normal((unit_vectors.shape[1], self.projections))
        quantised = np.floor(
            unit_vectors @ directions / self.width + rng.random(self.projections)
        )
        return quantised.astype(np.int64) @ (
            rng.integers(1 << 62, size=self.projections) * 2 + 1
        )


@dataclass(frozen=True)
class LayeredLshTables:
    """Two-layer LSH with one hash table per combination of a ``routes`` and a ``local`` table."""

    routes: HashFamily
    local: HashFamily

    @classmethod
    def choose(
        cls, count: int, threshold: float, recall: float, seed: int
    ) -> LayeredLshTables:
        """Size the tables for ``count`` vectors to achieve ``recall`` on pairs at the threshold."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        max_distance = math.sqrt(2 - 2 * threshold)
        width = RELATIVE_BUCKET_WIDTH * max_distance
        p_near = collision_probability(max_distance, width)
        p_far = collision_probability(math.sqrt(2), width)

        def choose_num_projections(false_positives: int) -> int:
            return math.ceil(math.log(false_positives / max(count, 1), p_far))

        def build_family(
            layer: int, num_projections: int, miss_rate: float
        ) -> HashFamily:
            num_tables = math.ceil(math.log(miss_rate, 1 - p_near**num_projections))
            return HashFamily(num_tables, num_projections, width, (seed, layer))

        route_projections = max(
            choose_num_projections(TARGET_ROUTE_FALSE_POSITIVES), MIN_ROUTE_PROJECTIONS
        )
        total_projections = max(
            choose_num_projections(TARGET_BUCKET_FALSE_POSITIVES),
            MIN_PROJECTIONS,
            route_projections + 1,
        )
        routes = build_family(0, route_projections, ROUTE_MISS_SHARE * (1 - recall))
        route_recall = 1 - (1 - p_near**route_projections) ** routes.tables
        return cls(
            routes,
            build_family(
                1, total_projections - route_projections, 1 - recall / route_recall
            ),
        )


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that points ``distance`` apart collide in one quantised projection."""
    ratio = width / distance
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


def group_similar_embeddings(
    vectors: DataFrame, threshold: float = 0.9, recall: float = 0.99, seed: int = 42
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and
    ``kept`` for each input row.

    Two rows match if the double-precision cosine similarity of their ``embedding`` is at least
    ``threshold``; there are no false positives. Pairs at the threshold are found with probability
    ``recall``, closer pairs with higher probability, and exact duplicates always. Vectors that are
    null, zero or contain a null or non-finite element never match, nor do vectors of different
    lengths. Rows with duplicate ids count separately. A row with a null id matches nothing, has no
    component and is kept. Other columns are ignored, and empty input gives an empty result.
    """
    rows = vectors.select(F.col(VEC_ID_COL).cast("bigint"), EMBEDDING_COL).withColumn(
        "digest", _embedding_digest()
    )
    distinct = group_duplicates(
        rows.dropna(), VEC_ID_COL, "digest", F.first(EMBEDDING_COL).alias(EMBEDDING_COL)
    )
    unique_vectors = materialize(
        distinct.withColumn("class_no", F.monotonically_increasing_id())
    )
    count = unique_vectors.count()
    tables = LayeredLshTables.choose(count, threshold, recall, seed)
    num_cells = count // CELL_VECTORS + 1
    routes = range(tables.routes.tables)
    route_batches = (
        routes[start:][:ROUTES_PER_PASS] for start in routes[::ROUTES_PER_PASS]
    )
    edge_dfs = [
        materialize(
            _find_similarity_edges(unique_vectors, tables, batch, num_cells, threshold)
        )
        for batch in route_batches
    ]
    edges = reduce(DataFrame.union, edge_dfs)

    degrees = edges.groupBy("class_no").agg(F.sum("links").alias("links"))
    roots = connected_components(edges)
    clustered = unique_vectors.join(degrees, "class_no", "left").join(
        roots, NODE_COL, "left"
    )
    results = clustered.select(
        "digest",
        SALTS_COL,
        (F.zeroifnull("links") + F.col(COPIES_COL) - 1).alias("n_links"),
        F.coalesce(ROOT_COL, NODE_COL).alias(ROOT_COL),
    )
    component = F.coalesce(ROOT_COL, VEC_ID_COL)
    return join_duplicate_groups(
        rows.drop(EMBEDDING_COL), results, VEC_ID_COL, "digest"
    ).select(
        VEC_ID_COL,
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col(VEC_ID_COL)).alias("kept"),
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the embedding, or null if the id is null or the vector is invalid."""
    is_finite = F.forall(EMBEDDING_COL, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col(VEC_ID_COL).isNotNull()
        & is_finite
        & F.exists(EMBEDDING_COL, lambda x: x != 0)
    )
    halves = (
        F.xxhash64(F.lit(half), EMBEDDING_COL).alias(half) for half in ("low", "high")
    )
    return F.when(is_valid, F.struct(*halves))


def _find_similarity_edges(
    unique_vectors: DataFrame,
    tables: LayeredLshTables,
    routes: range,
    num_cells: int,
    threshold: float,
) -> DataFrame:
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        return tables.routes.buckets(vectors, routes)

    passthrough_columns = "class_no", NODE_COL, COPIES_COL, EMBEDDING_COL
    hashed = unique_vectors.select(
        *passthrough_columns,
        F.arrow_udf(compute_buckets, "array<bigint>")(EMBEDDING_COL).alias("all"),
    )
    entries = hashed.select(
        "*", F.posexplode_outer("all").alias("place", "bucket")
    ).select(
        *passthrough_columns,
        (F.col("place") + routes.start).alias("route"),
        F.pmod(F.hash("bucket"), num_cells).alias("cell"),
        F.size(EMBEDDING_COL).alias("length"),
    )
    num_blocks = F.greatest(
        F.count("*") / BLOCK_VECTORS, F.sum("length") / BLOCK_COMPONENTS
    )
    tiles = group_into_tiles(entries, ["route", "length", "cell"], num_blocks)
    schema = f"class_no bigint, links bigint, {NODE_COL} bigint, {ROOT_COL} bigint"
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, tables, threshold), schema
    )


def _find_tile_edges(
    tile: pa.Table, tables: LayeredLshTables, threshold: float
) -> pa.Table:
    """Return each matched vector's degree and union-find root, excluding edges of earlier routes.

    Buckets are recomputed here because that is cheaper than shuffling them.
    """
    size = len(tile)
    copies = tile[COPIES_COL].to_numpy()
    route = tile["route"][0].as_py()
    unit_vectors = _normalise_vectors(tile[EMBEDDING_COL].combine_chunks())
    *exclusion_keys, route_buckets = (
        tables.routes.bucket(unit_vectors, i) for i in range(route + 1)
    )
    if tile[CROSS_BLOCK_COL][0].as_py():
        exclusion_keys.insert(0, tile[SIDE_COL].to_numpy())
    degrees = np.zeros(size)
    union_find = UnionFind(size)
    for table in range(tables.local.tables):
        local_buckets = tables.local.bucket(unit_vectors, table)
        for left, right in _batched(
            _find_similar_pairs(
                unit_vectors, route_buckets + local_buckets, exclusion_keys, threshold
            )
        ):
            degrees += np.bincount(left, copies[right], size) + np.bincount(
                right, copies[left], size
            )
            union_find.link(left, right)
        exclusion_keys.append(local_buckets)
    columns = {
        "class_no": tile["class_no"],
        "links": degrees.astype(np.int64),
        NODE_COL: tile[NODE_COL],
        ROOT_COL: tile[NODE_COL].take(union_find.roots),
    }
    return pa.table(columns).filter(degrees > 0)


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    buckets: np.ndarray,
    exclusion_keys: list[np.ndarray],
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield the distinct pairs of rows that share a bucket and meet the similarity threshold.

    Pairs that agree on any of ``exclusion_keys`` are handled elsewhere. Each bucket is sorted by
    the first key, so most pairs in a dense cluster are pruned before computing cosine similarity.
    """
    sort_keys, *remaining_keys = exclusion_keys or [np.arange(len(unit_vectors))]
    order = np.lexsort((sort_keys, buckets))
    _, offsets, sizes = np.unique(buckets[order], return_index=True, return_counts=True)
    for offset, size in zip(offsets[sizes > 1], sizes[sizes > 1]):
        rows = order[offset : offset + size]
        members = unit_vectors[rows]
        member_keys = sort_keys[rows]
        for start in range(0, size, _STRIPE_VECTORS):
            stripe = slice(start, start + _STRIPE_VECTORS)
            candidates = slice(
                member_keys.searchsorted(member_keys[start], "right"), size
            )
            is_match = members[stripe] @ members[candidates].T >= threshold
            is_match &= member_keys[stripe, None] < member_keys[candidates]
            left, right = rows[stripe], rows[candidates]
            for keys in remaining_keys:
                has_match = is_match.any(axis=1)
                left = left[has_match]
                is_match = is_match[has_match]
                if not len(left):
                    break
                is_match &= keys[left, None] != keys[right]
            if is_match.any():
                left_indices, right_indices = np.nonzero(is_match)
                yield np.array([left[left_indices], right[right_indices]])


def _batched(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    pending, count = [], 0
    for pairs in chunks:
        pending.append(pairs)
        count += pairs.shape[1]
        if count >= _PAIR_BATCH_SIZE:
            yield np.hstack(pending)
            pending, count = [], 0
    if pending:
        yield np.hstack(pending)


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
