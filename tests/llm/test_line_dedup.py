"""Test line deduplication against exact line counts. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import line_dedup, queries, queries_sql
from shelfcast.llm.bloom import (
    ShardedBloomFilter,
    build_duplicate_filter,
    assign_shards,
)
from shelfcast.llm.line_dedup import remove_repeated_lines
from tests.helpers import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SHARED_LINES = [
    "Home | About",
    " home | ABOUT\r",
    "Ünï",
    "ünï",
    "é",
    "",
    " \t",
    "\xa0x",
    "x",
    "Top\x0b",
]


def reference_dedup(rows, min_documents, min_chars, keep_first):
    split_docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    keys = [
        [ascii_lower(line).strip(" \t\n\x0b\x0c\r") for line in lines]
        for _, lines in split_docs
    ]
    doc_freq = Counter(key for doc_keys in keys for key in set(doc_keys))
    seen = set()
    for (doc_id, text), (_, lines), doc_keys in zip(rows, split_docs, keys):
        dropped = []
        for line_index, key in enumerate(doc_keys):
            is_repeated = len(key) >= min_chars and doc_freq[key] >= min_documents
            if is_repeated and (key in seen or not keep_first):
                dropped.append(line_index)
            seen.add(key)
        deduped_text = "\n".join(np.delete(np.array(lines, object), dropped))
        yield doc_id, deduped_text if dropped else text, len(lines), dropped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    pool = SHARED_LINES * 20 + [generate_text(4, seed) for seed in range(600)]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(150)]
    long_text = "\n".join(f"line {n}\nHome | About" for n in range(30_000))
    return list(
        enumerate([*texts, *EDGE_CASE_TEXTS, "\n\n", "once\nonce\nONCE", long_text])
    )


@pytest.mark.parametrize(
    "options", [(2, 1, True), (10, 1, False), (3, 0, True), (2, 3, False)]
)
def test_dedup_matches_exact_count_reference(spark, rows, options):
    actual = remove_repeated_lines(
        make_documents_df(spark, rows[::-1]), *options
    ).collect()
    assert sorted(map(tuple, actual)) == list(reference_dedup(rows, *options))


def test_sharding_and_saturated_bloom_filter_do_not_affect_result(
    spark, rows, either_join, monkeypatch
):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 9000)
    monkeypatch.setattr(line_dedup, "BUFFERED_HASHES", 10)
    result_df = remove_repeated_lines(
        make_documents_df(spark, rows).repartition(20), filter_bytes=8
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        reference_dedup(rows, 2, 1, True)
    )


def test_only_candidate_duplicate_lines_are_shuffled(spark, monkeypatch):
    captured_dfs = []
    materialize = line_dedup.materialize
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[0],
    )
    docs_df = spark.range(0, 20_000, 1, 40).selectExpr(
        "id AS doc_id", "string(id % 19900) AS text"
    )
    assert remove_repeated_lines(docs_df).filter("text = ''").count() == 100
    assert 200 <= captured_dfs[0].count() < 500


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(2).integers(0, 1 << 64, 60_000, np.uint64)
    batches = [*np.split(hashes, 6), hashes[:5000], np.repeat(hashes[-1] + 1, 2)]
    shard_filters = {
        shard: build_duplicate_filter(
            (batch[assign_shards(batch, 3) == shard] for batch in batches),
            20_000,
            3,
            1 << 20,
        )
        for shard in range(3)
    }
    duplicate_filter = ShardedBloomFilter.of(
        {shard: words.tobytes() for shard, words in shard_filters.items()}, 3
    )
    assert duplicate_filter.may_hold(np.append(hashes[:5000], hashes[-1] + 1)).all()
    assert duplicate_filter.may_hold(hashes[5000:]).mean() < 0.01


def test_rows_with_duplicate_or_null_ids_keep_their_own_text(spark, either_join):
    rows = [
        (None, "a\nb"),
        (1, "c\na"),
        (1, "c\na"),
        (2, "a\nd"),
        (2, "e\nb\nc"),
        (3, None),
    ]
    result_df = remove_repeated_lines(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    expected = [(None, "a\nb"), (1, "c"), (1, "c"), (2, "d"), (2, "e"), (3, None)]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    column_names = "doc", "row", "lines", "key", "a.b", "n_lines"
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a\nb"), (2, "a")]), *column_names
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "dropped_lines"]
    assert tuple(max(result_df.collect())) == (2, "", *["mine"] * 5, 1, [0])
    assert remove_repeated_lines(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="min_documents"):
        remove_repeated_lines(docs_df, 1)


def test_query_matches_sql(spark, medium_dir):
    result_df = queries.boilerplate_lines(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries_sql.BOILERPLATE_LINES)
