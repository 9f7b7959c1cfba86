"""Tests for SimHash fingerprints, pigeonhole search and connected components against brute force."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm import components, hot_groups, pigeonhole, queries
from shelfcast.llm.components import EDGE_SCHEMA, connected_components
from shelfcast.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    group_correlated_bits,
)
from shelfcast.llm.simhash import drop_near_duplicates, group_fingerprints, simhash
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_hamming_groups,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    votes = [int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def make_clustered_fingerprints(distance: int) -> dict[int, int]:
    """Generate chains with Hamming steps at or just above ``distance``, plus one dense cluster."""
    rng, fingerprints = random.Random(distance), []

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(120):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(4):
            fingerprints.append(
                flip_bits(fingerprints[-1], distance + rng.choice([0, 0, 1]))
            )
    fingerprints += [
        flip_bits(fingerprints[0], rng.randrange(distance + 4)) for _ in range(300)
    ]
    rng.shuffle(fingerprints)
    return {
        index - 50: to_signed_int64(value) for index, value in enumerate(fingerprints)
    }


def test_simhash_matches_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "a b c d e",
        generate_text(250_000, 1),
    ]
    actual = (
        make_documents_df(spark, enumerate(texts), 1)
        .select("doc_id", simhash())
        .collect()
    )
    assert dict(actual) == {
        n: to_signed_int64(reference_simhash(text)) for n, text in enumerate(texts)
    }


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 6)).cumsum(axis=2)
    thresholds = allocate_thresholds(costs)
    valid = [t for t in product(range(-1, 5), repeat=3) if sum(t) == 4 - 3 + 1]
    for query in range(50):
        totals = {
            t: sum(costs[part, query, t[part] + 1] for part in range(3)) for t in valid
        }
        assert tuple(thresholds[:, query]) == min(totals, key=totals.get)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(1)
    bits = rng.integers(2, size=(4000, 2))[:, np.arange(64) % 2] ^ (
        rng.random((4000, 64)) < 0.2
    )
    groups = group_correlated_bits(bits.T @ bits, len(bits), 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_skips_non_selective_partition(spark):
    rng = np.random.default_rng(2)
    fingerprints = rng.integers(1 << 42, size=20_000) << 22 | rng.integers(
        2, size=20_000
    ) * (2**22 - 1)
    plan = SearchPlan.fit(
        create_local_dataframe(spark, zip(fingerprints.tolist()), "fingerprint bigint"),
        4,
    )
    assert sorted(plan.partitions[0]) == list(range(22))
    costs = np.stack(
        [plan.estimated_costs(part, np.zeros(1, np.int64)) for part in range(3)]
    )
    first_threshold, *other_thresholds = allocate_thresholds(costs)[:, 0]
    assert first_threshold == -1 and sorted(other_thresholds) == [1, 2]


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_groups_match_brute_force_when_cells_are_split(spark, monkeypatch, distance):
    monkeypatch.setattr(pigeonhole, "CELL_FINGERPRINTS", 128)
    monkeypatch.setattr(pigeonhole, "BLOCK_FINGERPRINTS", 100)
    fingerprints = make_clustered_fingerprints(distance)
    fingerprints_df = create_local_dataframe(
        spark, fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    actual = group_fingerprints(fingerprints_df, distance).drop("fingerprint").collect()
    assert len(actual) == len(fingerprints) and dict(
        actual
    ) == reference_hamming_groups(fingerprints, distance)


def test_connected_components_handles_long_path_and_large_star_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "CONTRACTED_LINKS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (800, 800),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(session, edges * 2, EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_path_compression_avoids_skew_on_star_graph_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(hot_groups, "fits_broadcast", lambda rows: False)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    edges = [(1, 0), *((leaf, 1) for leaf in range(2, 4001))]
    compressed_df = components._compress_paths(
        create_local_dataframe(session, edges, EDGE_SCHEMA)
    )
    rows = compressed_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [(leaf, 0) for leaf in range(1, 4001)]
    assert np.bincount([row.task for row in rows]).max() < len(edges) / 4


def test_deduplication_keeps_one_document_per_group(spark):
    long_text = generate_text(4000, 1)
    other_text = generate_text(300, 2)
    rows = [
        (5, long_text),
        (3, f"{long_text} appended"),
        (9, long_text.upper()),
        (7, other_text),
        (7, other_text),
    ]
    rows += [
        (11, None),
        (10, " "),
        (12, ""),
        (None, other_text),
        (20, generate_text(300, 3)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "component_id", "first"
    )
    deduplicated_df = drop_near_duplicates(docs.select("first", *docs.columns[:-1]))
    assert deduplicated_df.columns == [
        "first",
        "doc_id",
        "text",
        "fingerprint",
        "component_id",
    ]
    actual = sorted(
        (row.doc_id or 0, row.fingerprint) for row in deduplicated_df.collect()
    )
    assert actual == [(doc_id, "mine") for doc_id in (0, 3, 7, 10, 20)]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    groups = reference_hamming_groups(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.simhash_groups(spark, medium_dir).collect()) == expected


def test_duplicate_ids_keep_smallest_text_regardless_of_input_order(spark):
    rows = [(1, generate_text(30, seed)) for seed in range(6)]
    for ordered_rows in (rows, rows[::-1]):
        docs = with_conflicting_columns(make_documents_df(spark, ordered_rows), "row")
        assert drop_near_duplicates(docs).collect() == [(*min(rows), "mine")]
