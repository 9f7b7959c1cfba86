"""Test the Merkle manifest against reference trees built level by level. All rows are synthetic."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import postorder_log
from shelfcast.llm.manifest import TOP_TREE_ID, Manifest, proof_digest
from shelfcast.llm.postorder_log import append_to_logs, build_logs, postorder_position
from shelfcast.sources.small_tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.plain_merkle import (
    compute_root_from_proof,
    hash_leaf,
    build_tree_levels,
    build_proofs,
    sha256_hex,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
SIZES = {None: 3, "": 1, "de": 16, "en": 37, "Z": 4, "é": 17, "🙂": 2, "￮": 5, "x": 65}


def postorder(levels, level, index):
    if level:
        for child in range(2 * index, min(2 * index + 2, len(levels[level - 1]))):
            yield from postorder(levels, level - 1, child)
    yield level, index


def make_documents_df(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMA).repartition(3)


def collect_proofs(manifest):
    proofs_df = manifest.proofs().orderBy("tree", "index")
    rows = proofs_df.select("doc_id", "leaf", "subroot", "root", "path").collect()
    return [(*row[:4], list(map(tuple, row.path))) for row in rows]


@pytest.fixture(scope="module")
def rows():
    langs = [lang for lang, size in SIZES.items() for _ in range(size)]
    texts = [*EDGE_CASE_TEXTS, "-", "long " * 200_000]
    base_rows = [
        (n * 37 % 151 - 20, f"s{n % 3}" if n % 5 else None, lang, n % 9 or None, text)
        for n, (lang, text) in enumerate(zip(langs, texts + ["text"] * len(langs)))
    ]
    duplicate_id_rows = [(500, "s", "en", 1, text) for text in "aab"]
    return [
        *base_rows,
        *duplicate_id_rows,
        (None, None, None, None, None),
        (None, "s", "en", 1, "a"),
    ]


@pytest.fixture(scope="module")
def manifest(spark, rows):
    return Manifest.of(
        with_conflicting_columns(
            make_documents_df(spark, rows), "leaf", "name", "tree", "rank"
        )
    )


def test_closed_form_position_matches_postorder_traversal():
    for num_leaves in range(1, 70):
        levels = build_tree_levels(["leaf"] * num_leaves)
        traversal = list(postorder(levels, len(levels) - 1, 0))
        assert [postorder_position(*node, num_leaves) for node in traversal] == list(
            range(len(traversal))
        )


def test_roots_and_proofs_match_reference(rows, manifest):
    expected = build_proofs(rows)
    assert collect_proofs(manifest) == expected and manifest.root == expected[0][3]
    assert [row.group for row in manifest.groups.orderBy("tree").collect()][:3] == [
        None,
        "",
        "Z",
    ]


def test_proof_lookup_uses_equi_joins_without_python_workers(manifest):
    plan = manifest.proofs()._jdf.queryExecution().executedPlan().toString()
    assert not re.search("NestedLoop|Cartesian|InArrow", plan)


def test_small_blocks_produce_identical_contiguous_logs(
    spark, rows, manifest, monkeypatch
):
    monkeypatch.setattr(postorder_log, "BLOCK_LEVELS", 2)
    small_block_manifest = Manifest.of(make_documents_df(spark, rows[::-1]))
    assert collect_proofs(small_block_manifest) == build_proofs(rows)
    nodes = sorted(small_block_manifest.log.collect())
    assert nodes == sorted(manifest.log.collect())
    for tree_id in range(TOP_TREE_ID, len(SIZES)):
        log = [node for node in nodes if node.tree == tree_id]
        levels = build_tree_levels([node.digest for node in log if node.level == 0])
        traversal = [
            levels[level][index]
            for level, index in postorder(levels, len(levels) - 1, 0)
        ]
        assert [(node.position, node.digest) for node in log] == list(
            enumerate(traversal)
        )


def test_stored_manifest_distinguishes_intact_modified_new_and_missing_rows(
    spark, rows, manifest, location
):
    manifest.save(location)
    stored = Manifest.load(location)
    changed_lang_row = (rows[20][0], rows[20][1], "fr", *rows[20][3:])
    empty_text_row = (*rows[0][:4], "")
    forged_rows = [(None, "s", "en", n, "forged") for n in range(50)]
    new_row = (999, "s", "en", 1, "a")
    received = [
        *rows[1:20],
        *rows[21:],
        changed_lang_row,
        empty_text_row,
        new_row,
        *forged_rows,
    ]
    verification_df = stored.verify(make_documents_df(spark, received)).withColumn(
        "proof", proof_digest(F.col("path"))
    )
    results = {row.row_digest: row for row in verification_df.collect()}
    assert {digest: row.copies for digest, row in results.items()} == {
        hash_leaf(row): received.count(row) for row in received
    }
    proofs = build_proofs(rows)
    for row in set(received) - {new_row}:
        matches = [p for p in proofs if p[1] == hash_leaf(row)] or [
            p for p in proofs if p[0] == row[0]
        ]
        (_, leaf, subroot, root, path), result = matches[0], results[hash_leaf(row)]
        assert (result.leaf, result.subroot, result.root) == (leaf, subroot, root)
        assert result.proof == sha256_hex(*map("".join, path))
        assert (result.folded_root, result.verified) == (
            compute_root_from_proof(hash_leaf(row), path),
            row in rows,
        )
    assert (results[hash_leaf(new_row)].leaf, results[hash_leaf(new_row)].verified) == (
        None,
        False,
    )
    missing_rows = stored.missing_from(make_documents_df(spark, received)).collect()
    assert sorted(map(tuple, missing_rows)) == sorted(
        (r[0], hash_leaf(r), 1) for r in (rows[0], rows[20])
    )


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark, rows, location):
    leaf = hash_leaf(rows[3])
    assert collect_proofs(Manifest.of(make_documents_df(spark, rows[3:4]))) == [
        (rows[3][0], leaf, leaf, leaf, [])
    ]
    empty = Manifest.of(make_documents_df(spark, []))
    assert empty.root is None and collect_proofs(empty) == []
    assert [
        row.verified
        for row in empty.verify(make_documents_df(spark, rows[:1])).collect()
    ] == [False]
    stored = Manifest.load(location, empty.save(location))
    assert stored.root is None and stored.log.isEmpty() and stored.entries.isEmpty()


def test_append_rebuilds_only_trailing_blocks_for_any_log_size(spark, monkeypatch):
    monkeypatch.setattr(postorder_log, "BLOCK_LEVELS", 2)
    sizes = [
        (old_size, old_size + added)
        for old_size in (*range(22), 64)
        for added in (0, 1, 3, 13)
    ]
    leaf_rows = [
        (t, *size, i, sha256_hex(str(i)))
        for t, size in enumerate(sizes)
        for i in range(size[1])
    ]
    schema = "tree long, earlier long, leaves long, index long, digest string"
    leaves_df = create_local_dataframe(spark, leaf_rows, schema)
    old_logs_df = build_logs(
        leaves_df.filter("index < earlier").withColumn("leaves", F.col("earlier"))
    )
    old_logs_df = old_logs_df.drop("leaves").join(
        leaves_df.select("tree", "earlier", "leaves").distinct(), "tree"
    )
    expected = sorted(build_logs(leaves_df).collect())

    captured_dfs = []
    original_built_on = postorder_log._built_on
    monkeypatch.setattr(
        postorder_log,
        "_built_on",
        lambda df: captured_dfs.append(df) or original_built_on(df),
    )
    assert (
        sorted(
            append_to_logs(old_logs_df, leaves_df.filter("index >= earlier")).collect()
        )
        == expected
    )
    rebuild_input_df = (
        captured_dfs[0]
        .filter(F.col("tree") == sizes.index((21, 22)))
        .select("level", "index")
    )
    assert sorted(rebuild_input_df.collect()) == [(0, 20), (0, 21), (2, 4), (4, 0)]


def test_incremental_append_matches_full_build(spark, rows, manifest):
    initial_rows = [
        row for row in rows if row[2] == "Z" or (row[2] != "de" and (row[0] or 0) < 60)
    ]
    initial = Manifest.of(make_documents_df(spark, initial_rows))
    updated = initial.appended(
        make_documents_df(spark, [row for row in rows if row not in initial_rows])
    )
    assert updated.root == manifest.root != initial.root
    for name in ("entries", "groups", "log"):
        assert Counter(getattr(updated, name).collect()) == Counter(
            getattr(manifest, name).collect()
        )
    consistency_by_group = dict(updated.consistency_with(initial.groups).collect())
    assert consistency_by_group == {row[2]: True for row in initial_rows}


def test_releases_store_finalized_nodes_once_and_remain_loadable(
    spark, rows, manifest, location
):
    initial_rows = [
        row for row in rows if row[2] == "Z" or (row[2] != "de" and (row[0] or 0) < 60)
    ]
    initial = Manifest.of(make_documents_df(spark, initial_rows))
    # Simulate a partial write left by a run that was killed while saving.
    (location / "_draft-0" / "manifest.json").write_text("{}")
    assert initial.save(location) == 0
    updated = Manifest.load(location).appended(
        make_documents_df(spark, [r for r in rows if r not in initial_rows])
    )
    assert [updated.save(location), manifest.save(location)] == [1, 1]

    for release, saved in ((0, initial), (None, manifest)):
        loaded = Manifest.load(location, release)
        assert loaded.root == saved.root
        for name in ("entries", "groups", "log"):
            actual, expected = (
                Counter(getattr(m, name).collect()) for m in (loaded, saved)
            )
            assert actual == expected

    def count_perfect_subtrees(doc_rows) -> int:
        return sum(
            2 * size - size.bit_count()
            for size in Counter(r[2] for r in doc_rows).values()
        )

    second_release_dir = location / "000000001"
    written_counts = [
        spark.read.parquet((second_release_dir / name).path).count()
        for name in ("entries", "nodes")
    ]
    assert written_counts == [
        len(rows) - len(initial_rows),
        count_perfect_subtrees(rows) - count_perfect_subtrees(initial_rows),
    ]
    with pytest.raises(ValueError, match="changed or removed"):
        initial.save(location)
    with pytest.raises(ValueError, match="other fields or groups"):
        replace(manifest, by="source").save(location)
    with pytest.raises(FileNotFoundError, match="only 2 releases"):
        Manifest.load(location, 2)


def test_empty_append_is_noop_and_out_of_order_append_is_rejected(spark, manifest):
    assert manifest.appended(make_documents_df(spark, [])).root == manifest.root
    with pytest.raises(ValueError, match="doc_id None belongs before"):
        manifest.appended(
            make_documents_df(
                spark, [(999, "s", "en", 1, "a"), (None, "s", "de", 1, "a")]
            )
        )


def test_rewritten_history_fails_consistency_check(spark, manifest):
    entries = manifest.entries.join(manifest.groups, "tree").orderBy("index").collect()
    group_leaves = {
        group: [entry.leaf for entry in entries if entry.group == group]
        for group in SIZES
    }
    intact = {
        None: group_leaves[None][:1],
        "de": group_leaves["de"],
        "x": group_leaves["x"][:33],
    }
    rewritten = {
        "en": ["altered", *group_leaves["en"][1:9]],
        "é": group_leaves["é"][1:8],
        "gone": ["leaf"],
    }
    rewritten["Z"] = [*group_leaves["Z"], "lost"]
    previous_groups = [
        (g, len(leaves), build_tree_levels(leaves)[-1][0])
        for g, leaves in (intact | rewritten).items()
    ]
    previous_groups_df = create_local_dataframe(
        spark, previous_groups, "group string, leaves bigint, subroot string"
    )
    consistency_by_group = dict(manifest.consistency_with(previous_groups_df).collect())
    assert consistency_by_group == {
        group: group in intact for group, _, _ in previous_groups
    }
