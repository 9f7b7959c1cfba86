"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import embedding_dedup, queries
from shelfcast.llm.embedding_dedup import (
    HashFamily,
    LayeredLshTables,
    group_similar_embeddings,
)
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.tables import read_table
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """For each unit vector, generate a random one with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def find_similar_pairs(vectors: np.ndarray) -> np.ndarray:
    return (units(vectors) @ units(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def buckets(family: HashFamily, vectors: np.ndarray) -> np.ndarray:
    return np.array(
        family.buckets(pa.array(list(vectors)), range(family.tables)).tolist()
    )


def build_expected_results(ids: list[int], adjacency: np.ndarray) -> list[tuple]:
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return sorted(
        (i, degree, roots[i], i == roots[i])
        for i, degree in zip(ids, adjacency.sum(axis=1))
    )


@pytest.mark.parametrize("count", [1_000, 10_000_000])
def test_lsh_meets_recall_and_false_positive_targets(count):
    rng = np.random.default_rng(0)
    tables = LayeredLshTables.choose(count, 0.9, recall=0.99, seed=1)
    anchors, negatives = (units(rng.normal(size=(4000, 64))) for _ in range(2))
    positives = random_vectors_at_cosine(anchors, 0.9, rng)
    layers = (tables.routes, tables.local)
    collisions = [
        (buckets(layer, anchors) == buckets(layer, positives)).any(axis=1)
        for layer in layers
    ]
    route_fpr, local_fpr = (
        (buckets(layer, anchors) == buckets(layer, negatives)).mean()
        for layer in layers
    )
    assert np.all(collisions, axis=0).mean() > 0.98
    assert route_fpr * count < 3 * embedding_dedup.TARGET_ROUTE_FALSE_POSITIVES
    assert (
        route_fpr * local_fpr * count
        < 3 * embedding_dedup.TARGET_BUCKET_FALSE_POSITIVES
    )


def test_colliding_pairs_are_counted_once_when_skewed_bucket_is_split(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 300)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(embedding_dedup, "ROUTES_PER_PASS", 3)
    rng = np.random.default_rng(1)
    anchors = units(rng.normal(size=(80, 24)))
    neighbors = random_vectors_at_cosine(anchors, 0.901, rng)
    dense_cluster = random_vectors_at_cosine(
        np.repeat(anchors[:1], 150, axis=0), 0.96, rng
    )
    duplicates = np.repeat(anchors[1:3], 40, axis=0)
    parts = (
        anchors,
        neighbors,
        7 * random_vectors_at_cosine(neighbors, 0.95, rng),
        random_vectors_at_cosine(anchors, 0.899, rng),
        dense_cluster,
        duplicates,
    )
    vectors = np.vstack(parts)
    ids = rng.permutation(len(vectors)).tolist()
    vectors_df = create_local_dataframe(
        spark, zip(ids, vectors.tolist()), VECTOR_SCHEMA
    )
    tables = LayeredLshTables.choose(len(vectors), 0.9, recall=0.99, seed=42)
    detectable_pairs = find_similar_pairs(vectors)
    for bucket_ids in (buckets(tables.routes, vectors), buckets(tables.local, vectors)):
        detectable_pairs &= (bucket_ids[:, None] == bucket_ids).any(axis=2)
    assert detectable_pairs.sum() > 0.99 * find_similar_pairs(vectors).sum()
    assert sorted(
        group_similar_embeddings(vectors_df).collect()
    ) == build_expected_results(ids, detectable_pairs)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (3, [1.0, 1.0, 0.0]),
    ]
    rows += [
        (4, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA), "digest", "kept", "salt"
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]
    expected += [(n, 0, n, True) for n in (3, 4, *range(10, 10 + len(invalid_vectors)))]
    actual = group_similar_embeddings(vectors_df).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_empty_result(spark):
    assert (
        group_similar_embeddings(
            create_local_dataframe(spark, [], VECTOR_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "embeddings").collect()
    vectors = np.array([row.embedding for row in rows])
    expected = build_expected_results(
        [row.vec_id for row in rows], find_similar_pairs(vectors)
    )
    assert sorted(queries.embedding_duplicates(spark, small_dir).collect()) == expected


def test_pairs_match_at_cosine_threshold_but_not_below(spark):
    # Both norms are exact in floating point: (9, 3, 3, 1) has an L2 norm of 10.
    vectors = [[1, 0, 0, 0], [9, 3, 3, 1], [-1, 0, 0, 0], [-9, 3, 3, 1.000001]]
    groups_df = group_similar_embeddings(
        create_local_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [0, 0, 2, 3]
