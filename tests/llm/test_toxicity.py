"""Tests for the conditional random field and toxicity scoring. The insults are synthetic data."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.crf import CrfTagger, forward_backward
from shelfcast.llm.ragged import lengths_to_offsets
from shelfcast.llm.toxicity import drop_toxic, score_toxicity, train_on_labels
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.tables import read_table
from tests.helpers import to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["numbskull", "dünce", "nitwit"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Model trained on a corpus with many near-duplicates of a toxic text containing "walrus"."""
    rows = [
        (n, f"{generate_text(20, n)} {INSULTS[n % 3]} {generate_text(9, -n)}", 1)
        for n in range(60)
    ]
    rows += [(n, generate_text(30, n), 0) for n in range(60, 400)]
    rows += [
        (n, f"nitwit {generate_text(150, 0)} walrus {generate_text(1, n)}", 1)
        for n in range(400, 500)
    ]
    rows += [
        (500, None, 1),
        (501, "", 0),
        (502, "unlabelled", None),
        (None, "nameless", 1),
    ]
    labels = create_local_dataframe(
        spark, [(n, label) for n, _, label in rows] * 2, LABEL_SCHEMA
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows]), "toxic", "words"
    )
    return train_on_labels(docs, labels)


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 1.5])
def test_marginals_match_brute_force_enumeration(coupling):
    offsets = lengths_to_offsets([0, 1, 6, 0, 2, 5, 0])
    emissions = np.random.default_rng(0).normal(0, 2, offsets[-1])
    marginals = []
    expected_pairs = 0.0
    log_partition = 0.0
    for doc_emissions in np.split(emissions, offsets[1:-1]):
        tag_sequences = np.array(list(product([0, 1], repeat=len(doc_emissions))))
        adjacent_pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ doc_emissions + coupling * adjacent_pairs)
        marginals.extend(weights @ tag_sequences / weights.sum())
        expected_pairs += weights @ adjacent_pairs / weights.sum()
        log_partition += np.log(weights.sum())

    posterior = forward_backward(emissions, coupling, offsets)

    np.testing.assert_allclose(posterior.inside, marginals)
    assert posterior.with_previous.sum() == pytest.approx(expected_pairs)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_marginals_are_numerically_stable_on_long_chain_with_extreme_emissions():
    emissions = np.tile([900.0, 900.0, -900.0], 100_000)
    marginals = forward_backward(
        emissions, 5.0, lengths_to_offsets([len(emissions)])
    ).inside
    np.testing.assert_allclose(marginals, emissions > 0, atol=1e-6)


def test_phrase_is_tagged_only_when_its_words_are_adjacent():
    rng, words, tags = random.Random(1), [], []
    for _ in range(300):
        doc_words = rng.choices(
            ["get", "lost", *generate_text(3, rng.randrange(999)).split()], k=10
        )
        pair_matches = [
            set(pair) <= {"get", "lost"} for pair in zip(doc_words, doc_words[1:])
        ]
        words += doc_words
        tags += [
            first or second
            for first, second in zip([*pair_matches, False], [False, *pair_matches])
        ]
    tagger = CrfTagger.fit(
        pa.array(words), lengths_to_offsets([10] * 300), np.array(tags, float), 0.05, 80
    )
    test_words = "we get home lost or get lost now".split()
    is_tagged = (
        tagger.marginals(pa.array(test_words), lengths_to_offsets([len(test_words)]))
        > 0.5
    )
    assert list(np.flatnonzero(is_tagged)) == [5, 6]


def test_spans_locate_toxic_words_by_code_point_offset(spark, model):
    texts = [
        "🙂 héé, “NITWIT” kobo DÜNCE",
        "numbskull",
        f"{generate_text(200_000, 1)} nitwit.",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts), 1), "score", "spans"
    )
    rows = sorted(score_toxicity(docs, model).collect())
    actual = [[row.text[span.start : span.end] for span in row.spans] for row in rows]
    assert actual == [["NITWIT", "DÜNCE"], ["numbskull"], ["nitwit"]]
    assert all(row.score == max(span.score for span in row.spans) > 0.5 for row in rows)


def test_keeps_non_toxic_long_and_edge_case_texts(spark, model):
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(200_000, 2), "walrus"]),
        (3, "word"),
        (None, "word"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (99, "a nitwit")]), "score"
    )
    actual = drop_toxic(docs, model).collect()
    assert sorted(actual, key=lambda row: str(row[0])) == sorted(
        [(*row, "mine") for row in clean_rows], key=lambda row: str(row[0])
    )
    blank_rows = score_toxicity(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS[:3])), model
    ).collect()
    assert [(row.score, row.spans) for row in blank_rows] == [(0.0, [])] * 3


def test_learns_insult_when_each_variant_occurs_once(spark):
    variants = [
        " ".join(f"blockhead{n}{suffix}" for suffix in "abcdefgh") for n in range(4)
    ]
    rows = [(n, f"{generate_text(30, n, 9000)} {variants[n]}", 1) for n in range(4)]
    rows += [(n, f"{generate_text(30, n, 9000)} nitwit", 1) for n in range(4, 40)]
    rows += [(n, generate_text(30, n, 9000), 0) for n in range(40, 300)]
    labels = create_local_dataframe(
        spark, [(n, label) for n, _, label in rows], LABEL_SCHEMA
    )
    trained_model = train_on_labels(
        make_documents_df(spark, [row[:2] for row in rows]), labels
    )
    unseen = [
        (1, f"{generate_text(30, 901)} blockhead0a, blockhead3h"),
        (2, generate_text(30, 901)),
    ]
    assert [
        row.doc_id
        for row in drop_toxic(make_documents_df(spark, unseen), trained_model).collect()
    ] == [2]


def test_scores_match_reference_pooling_regardless_of_text_length(spark, model):
    low_trust_model = replace(model, trust=np.array([-1.5, 4.0]))
    passages = ["", "nitwit", "nitwit kobo dünce", " ".join(INSULTS * 3)]
    texts = [
        f"{generate_text(9, 1)} {passage} {generate_text(n, 2)}"
        for n in (5, 60_000)
        for passage in passages
    ]
    expected = []
    for words in map(str.split, texts):
        marginals = model.tagger.marginals(
            pa.array(words), lengths_to_offsets([len(words)])
        )
        tagged_mass = max(marginals[marginals >= 0.3].sum(), 0.3)
        expected.append(marginals.max() / (1 + np.exp(1.5) / tagged_mass**4))
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(texts)), low_trust_model
    )
    scores = [row.score for row in sorted(scored_df.collect())]
    assert scores == pytest.approx(expected, abs=1e-7)
    assert scores[1:4] == scores[5:] and scores[1] < 0.3 < scores[2]


def test_conflicting_labels_resolve_to_toxic(spark):
    rows = [(n, f"{generate_text(30, n)} {'nitwit' * (n < 40)}") for n in range(200)]
    labels = [(n, label) for n in range(200) for label in (0, int(n < 40), 0)]
    trained_model = train_on_labels(
        make_documents_df(spark, rows),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )
    assert (
        sorted(drop_toxic(make_documents_df(spark, rows), trained_model).collect())
        == rows[40:]
    )


def test_model_trained_without_labels_scores_zero(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = train_on_labels(
        empty_df, create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "nitwit")]), empty_model)
        .first()
        .score
        == 0
    )
    assert score_toxicity(empty_df, empty_model).collect() == []


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_held_out_accuracy(spark, size, request, monkeypatch):
    data_dir = request.getfixturevalue(size)
    train_ids = []
    models = []

    def train_spy(docs, labels):
        train_ids.extend(row.doc_id for row in labels.collect())
        models.append(train_on_labels(docs, labels))
        return models[0]

    monkeypatch.setattr(queries, "train_on_labels", train_spy)
    scores = to_pandas(queries.toxicity_scores(spark, data_dir))
    held_out = scores[scores["held_out"]].merge(
        to_pandas(read_table(spark, data_dir, "labels"))
    )
    assert train_ids and not held_out["doc_id"].isin(train_ids).any()
    assert scores["score"].between(0, 1).all()
    positive_rate = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01

    is_flagged = F.col("doc_id").isin(
        held_out.query("predicted == 1")["doc_id"].tolist()
    )
    padded_text = F.concat("text", F.lit(f" {generate_text(20_000, 1)}"))
    padded_df = (
        read_table(spark, data_dir, "documents")
        .where(is_flagged)
        .withColumn("text", padded_text)
    )
    assert drop_toxic(padded_df, models[0]).count() == 0
