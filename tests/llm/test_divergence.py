"""Test the source divergence audit against a dense-matrix reference. All texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import divergence, queries, queries_sql
from shelfcast.llm.divergence import DivergenceTermMatrix
from shelfcast.llm.quadtree import encode, join_leaves_on_column
from shelfcast.sources.small_tables import create_local_dataframe
from tests.helpers import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "lang string, source string, text string"


def shares(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def rank_items(group_key, scores):
    ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [
        (*group_key, item, scores[item], rank) for rank, item in enumerate(ranked, 1)
    ]


def reference_audit(rows, min_documents, top_k):
    pairs = []
    terms = []
    term_pattern = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    for lang in {row[0] or "" for row in rows}:
        docs = [
            (s or "", term_pattern.findall(ascii_lower(t)))
            for g, s, t in rows
            if (g or "") == lang
        ]
        doc_freq = Counter(word for _, words in docs for word in set(words))
        vocab = [word for word in doc_freq if doc_freq[word] >= min_documents]
        counts = {
            s: Counter(
                w for doc_source, words in docs if doc_source == s for w in words
            )
            for s, _ in docs
        }
        overall = shares(sum(counts.values(), Counter()), vocab)
        source_shares = {
            source: shares(term_counts, vocab) for source, term_counts in counts.items()
        }
        for source, p in source_shares.items():
            scores = {
                s: sum((p[w] - q[w]) ** 2 // q[w] for w in vocab)
                for s, q in source_shares.items()
            }
            pairs += rank_items(
                (lang, source), {s: score for s, score in scores.items() if s != source}
            )
            overrepresented = [
                w for w in vocab if counts[source][w] and p[w] > overall[w]
            ]
            scores = {
                w: (p[w] - overall[w]) ** 2 // overall[w] for w in overrepresented
            }
            terms += rank_items((lang, source), scores)[:top_k]
    return sorted(pairs), sorted(terms)


def run_audit(docs_df, min_documents, top_k):
    matrix = DivergenceTermMatrix.of(docs_df, min_documents)
    result_dfs = matrix.divergences(), matrix.distinctive_terms(top_k)
    return tuple(sorted(map(tuple, df.collect())) for df in result_dfs)


@pytest.fixture(scope="module")
def rows():
    typical = [
        ("en", f"s{n * n % 19}", generate_text(30, n, 20 + 9 * (n % 40)))
        for n in range(120)
    ]
    edge_cases = [
        (lang, s, text)
        for lang in (None, "")
        for s in (None, "é")
        for text in EDGE_CASE_TEXTS
    ]
    tied_sources = [("de", source, "b a c9c") for source in ("🙂", "￮", "Z", "a")]
    no_vocabulary = [("fr", "a", "un"), ("fr", "b", "deux"), ("es", "alone", "uno uno")]
    special_cases = [
        ("en", "silent", "123"),
        ("en", "long", generate_text(200_000, 1, 50)),
        ("de", "b", "a a"),
    ]
    return (
        typical + edge_cases + edge_cases + tied_sources + no_vocabulary + special_cases
    )


def test_quadtree_join_returns_exactly_the_leaf_pairs_with_equal_columns():
    rng = np.random.default_rng(3)
    for density in (0.01, 0.2, 1.0):
        cells = [
            np.nonzero(rng.random((num_rows, 50)) <= density) for num_rows in (5, 11)
        ]
        (left_tree, left_order), (right_tree, right_order) = (
            encode(*coords, 6) for coords in cells
        )
        expected = np.argwhere(
            cells[0][1][left_order][:, None] == cells[1][1][right_order]
        )
        actual = np.column_stack(join_leaves_on_column(left_tree, right_tree, 6))
        assert sorted(actual.tolist()) == expected.tolist()


def test_empty_quadrants_use_one_bit_regardless_of_size():
    tree, _ = encode(np.array([7]), np.array([60_000]), 16)
    assert len(tree) == 16 * 4 // 8
    with pytest.raises(ValueError, match="no room"):
        encode(np.array([7]), np.array([64]), 6)


def test_audit_matches_dense_reference(spark, rows):
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "term", "count", "row"
    )
    assert run_audit(docs_df.repartition(3), 3, 200) == reference_audit(rows, 3, 200)


def test_audit_matches_reference_with_small_tiles(spark, rows, monkeypatch):
    for name, value in {
        "BAND_GROUPS": 3,
        "STRIPE_TERMS": 16,
        "BUFFERED_COUNTS": 5,
    }.items():
        monkeypatch.setattr(divergence, name, value)
    assert run_audit(
        create_local_dataframe(spark, rows, SCHEMA).repartition(5), 2, 4
    ) == reference_audit(rows, 2, 4)


@pytest.mark.parametrize("rows", [[], [(None, "a", None), (None, "b", "")]])
def test_audit_handles_input_without_terms(spark, rows):
    assert run_audit(
        create_local_dataframe(spark, rows, SCHEMA), 3, 200
    ) == reference_audit(rows, 3, 200)


def test_smoothed_share_is_exact_for_trillions_of_words(spark):
    count, total = 7 * 10**12 + 1, 3 * 10**13 + 7
    counts_df = create_local_dataframe(
        spark, [(count, total, 11)], "n bigint, total bigint, vocabulary bigint"
    )
    [share] = counts_df.select(divergence._smoothed_share("n", "total")).first()
    assert share == 1 + 10**9 * (count + 1) // (total + 11)


def test_query_matches_sql(spark, small_dir):
    result_df = queries.source_divergence(spark, small_dir)
    assert_matches_sql(result_df, small_dir, queries_sql.SOURCE_DIVERGENCE)
