"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The CRF is trained on sequences of tagged words. When only document-level labels are available,
``train_on_labels`` derives tags from the words that distinguish the toxic documents. Training uses
bounded samples; scoring reads every word of every document and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.crf import STEM_LENGTH, CrfTagger
from shelfcast.llm.optimiser import minimise
from shelfcast.llm.ragged import (
    group_by_segment,
    lengths_to_offsets,
    offsets_to_segment_ids,
    make_struct_array,
)
from shelfcast.llm.texts import (
    DOC_ID_COL,
    TEXT_COL,
    Words,
    non_spaces,
    lookup_vocabulary_ids,
    apply_text_udf,
    unpunctuated,
)
from shelfcast.sources.workspace import materialize, scratch_scope

TOXIC = "toxic"
THRESHOLD = 0.3

# Minimum fraction of the documents containing a word that must be toxic for it to be a cue word.
CUE_PRECISION = 0.65
# Toxic documents with more distinct words than this are down-weighted proportionally.
FULL_EVIDENCE_WORDS = 300
# Prior expected number of cue words, and the minimum posterior required to tag a word.
EXPECTED_CUES = 30
MIN_CUE_PROBABILITY = 0.05
# Prior odds for a word that shares its stem with a likely cue.
RELATIVE_ODDS = 0.03
# Prior odds for a word when the other words with its stem, pooled, have a cue posterior of 1.
FAMILY_ODDS = 0.3
SEQUENCE_WORDS = 24

# MinHash seeds. Labelled documents that share any signature are treated as duplicates.
_SIGNATURE_SEEDS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_RESULT_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger with optional document-level score calibration.

    A document's score is its maximum marginal. ``trust`` holds the weights of a logistic factor
    that scales it based on the summed marginals of the tagged words, so a single tagged word is
    down-weighted when the labels support that. Document length is not a feature, so adding clean
    text around a passage does not change the score.
    """

    tagger: CrfTagger
    trust: np.ndarray | None = None

    def scores(self, marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the score of each document delimited by ``offsets``."""
        max_marginals, features = _pool_marginals(marginals, offsets)
        return (
            max_marginals
            if self.trust is None
            else (max_marginals * _sigmoid(features @ self.trust)).round(9)
        )


def train_on_labels(
    docs: DataFrame, labels: DataFrame, max_documents: int = 40_000
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` label is 0 or 1.

    In a toxic document each word is tagged with its cue probability; in a clean one all tags are 0.
    Toxic documents without a cue provide no word-level signal and are excluded. Documents are
    deduplicated so that ordinary words in a heavily duplicated one do not become cues. Labels with
    a null id or value are ignored, and conflicting labels resolve to toxic. If no cues are found,
    the model scores everything as clean.

    Args:
        max_documents: Maximum number of labelled documents to train on, sampled by id hash.
    """
    with scratch_scope():
        sample = _sample_labelled_docs(docs, labels, max_documents)
        deduplicated_ids = F.broadcast(materialize(_deduplicated_doc_ids(sample)))
        deduplicated_docs = sample.join(deduplicated_ids, DOC_ID_COL, "left_semi")
        tagger = fit_tagger(_build_tagged_sequences(deduplicated_docs))
        return ToxicityModel(tagger, _fit_calibration(deduplicated_docs, tagger))


def fit_tagger(
    sequences: DataFrame,
    max_sequences: int = 8_000,
    penalty: float = 0.05,
    steps: int = 80,
) -> CrfTagger:
    """Fit the CRF on rows of lowercase ``words`` and equal-length ``tags`` between 0 and 1.

    If no word is tagged, the tagger scores everything as clean.

    Args:
        max_sequences: Maximum number of training sequences per stratum (with and without a tagged
            word), sampled by a hash of their words and tags.
    """
    df = sequences.select("words", F.col("tags").cast("array<double>"))
    df = df.where(F.size("words") == F.size("tags"))
    is_tagged = F.array_max("tags") > 0
    row_hash = F.xxhash64("words", "tags")
    strata = (
        df.where(cond).orderBy(row_hash).limit(max_sequences)
        for cond in (is_tagged, ~is_tagged)
    )
    sample = DataFrame.union(*strata).toArrow()
    words, tags = (sample[name].combine_chunks() for name in ("words", "tags"))
    offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    flat_tags = tags.flatten().fill_null(0.0).to_numpy()
    return CrfTagger.fit(
        words.flatten().fill_null(""), offsets, flat_tags, penalty, steps
    )


def toxicity(model: ToxicityModel, threshold: float = THRESHOLD) -> Column:
    """Return a struct column with the ``score`` and toxic ``spans`` of the ``text`` column.

    A span is a run of words whose marginals meet the threshold. It has a ``start`` and exclusive
    ``end`` in code points, and its maximum marginal as ``score``. Null texts and texts without
    words score 0, and texts are never truncated. Rows are scored independently, so duplicate rows
    and empty tables need no special handling.
    """
    return apply_text_udf(lambda: partial(_score, model, threshold), _RESULT_SCHEMA)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the fields of ``toxicity`` as columns, overwriting any with the same names."""
    result = toxicity(model, threshold)
    return docs.withColumns({"score": result["score"], "spans": result["spans"]})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.where(toxicity(model, threshold)["score"] < threshold)


def _score(model: ToxicityModel, threshold: float, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, unpunctuated)
    # Round away floating-point noise, which depends on a text's position in its batch.
    marginals = model.tagger.marginals(
        pc.utf8_lower(words.strings), words.offsets
    ).round(9)
    scores = model.scores(marginals, words.offsets)
    doc_idx = offsets_to_segment_ids(words.offsets)
    toxic_idx = np.flatnonzero(marginals >= threshold)
    span_offsets = np.flatnonzero(
        np.diff(toxic_idx + doc_idx[toxic_idx], prepend=-2) > 1
    )
    first_idx = toxic_idx[span_offsets]
    starts, ends = words.spans(first_idx, np.maximum.reduceat(toxic_idx, span_offsets))
    span_scores = np.maximum.reduceat(marginals[toxic_idx], span_offsets)
    spans = make_struct_array(start=starts, end=ends, score=span_scores)
    return make_struct_array(
        score=scores, spans=group_by_segment(spans, doc_idx[first_idx], len(texts))
    )


def _pool_marginals(
    marginals: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's maximum marginal and calibration features.

    The features are an intercept and the log of the summed marginals of the tagged words.
    """
    doc_idx, (max_marginals, sums) = offsets_to_segment_ids(offsets), np.zeros(
        (2, len(offsets) - 1)
    )
    np.maximum.at(max_marginals, doc_idx, marginals)
    np.add.at(sums, doc_idx, np.where(marginals >= THRESHOLD, marginals, 0))
    return max_marginals, np.column_stack(
        [np.ones(len(max_marginals)), np.log(np.maximum(sums, THRESHOLD))]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_calibration(docs: DataFrame, tagger: CrfTagger) -> np.ndarray | None:
    """Fit a logistic regression on documents with a tagged word; return None if all are toxic."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, non_spaces)
        max_marginals, features = _pool_marginals(
            tagger.marginals(words.strings, words.offsets), words.offsets
        )
        return pa.array(
            list(features), mask=max_marginals < THRESHOLD, type=pa.list_(pa.float64())
        )

    features_df = docs.select(
        TOXIC,
        apply_text_udf(lambda: extract_features, "array<double>").alias("evidence"),
    )
    tagged = features_df.toArrow().drop_null()
    labels = tagged[TOXIC].to_numpy()
    features = np.array(tagged["evidence"].to_pylist())
    if labels.all():
        return None

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        slopes = np.append(0.0, weights[1:])
        loss = np.logaddexp(0, log_odds).sum() - log_odds @ labels + slopes @ slopes / 2
        return loss, (_sigmoid(log_odds) - labels) @ features + slopes

    return minimise(loss_and_gradient, np.zeros(features.shape[1]), steps=200)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    valid_labels = labels.select(
        DOC_ID_COL, (F.col(TOXIC).cast("int") > 0).alias(TOXIC)
    ).dropna()
    deduplicated_labels = valid_labels.groupBy(DOC_ID_COL).agg(
        F.max(TOXIC).alias(TOXIC)
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64(DOC_ID_COL)).limit(
        max_documents
    )
    return materialize(
        docs.select(DOC_ID_COL, TEXT_COL)
        .join(F.broadcast(materialize(sampled_labels)), DOC_ID_COL)
        .groupBy(DOC_ID_COL, TOXIC)
        .agg(F.min(TEXT_COL).alias(TEXT_COL))
        .select(DOC_ID_COL, TOXIC, _words_and_signatures().alias("parsed"))
        .select(DOC_ID_COL, TOXIC, "parsed.*")
    )


def _build_tagged_sequences(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn("words", F.array_remove(F.split(TEXT_COL, " "), ""))
    tagged = docs.select(TOXIC, "words", _cue_tags(_find_cue_words(docs)).alias("tags"))
    usable_length = F.when(
        ~F.col(TOXIC) | (F.array_max("tags") > 0), F.nullifzero(F.size("words"))
    )
    sequence_starts = F.explode(
        F.sequence(F.lit(1), usable_length, F.lit(SEQUENCE_WORDS))
    )
    return tagged.withColumn("first", sequence_starts).select(
        *(
            F.slice(name, F.col("first"), SEQUENCE_WORDS).alias(name)
            for name in ("words", "tags")
        )
    )


def _words_and_signatures() -> Column:
    """Return a struct of ``text`` (lowercase, space-separated words) and MinHash ``signatures``."""

    def parse(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, unpunctuated)
        strings = pc.utf8_lower(words.strings)
        doc_idx = offsets_to_segment_ids(words.offsets)
        encoded = strings.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(vocabulary, categorize=False)[
            encoded.indices.to_numpy()
        ]
        trigram_hashes = np.zeros_like(hashes)
        for shift, multiplier in enumerate(_SIGNATURE_SEEDS):
            word_idx = np.minimum(
                np.arange(len(hashes)) + shift, words.offsets[doc_idx + 1] - 1
            )
            trigram_hashes += hashes[word_idx] * multiplier
        signatures = np.zeros((len(_SIGNATURE_SEEDS), len(texts)), np.uint64)
        for signature_row, seed in zip(signatures, _SIGNATURE_SEEDS):
            np.maximum.at(signature_row, doc_idx, trigram_hashes * seed)
        return make_struct_array(
            text=pc.binary_join(group_by_segment(strings, doc_idx, len(texts)), " "),
            signatures=pa.array(list(signatures.view(np.int64).T)),
        )

    return apply_text_udf(lambda: parse, "text string, signatures array<bigint>")


def _deduplicated_doc_ids(sample: DataFrame) -> DataFrame:
    """Return the document ids that are the lowest in all of their (label, signature) buckets."""
    signatures = sample.select(
        DOC_ID_COL, TOXIC, F.posexplode("signatures").alias("place", "signature")
    )
    min_ids = signatures.groupBy(TOXIC, "place", "signature").agg(
        F.min(DOC_ID_COL).alias(DOC_ID_COL)
    )
    bucket_counts = min_ids.groupBy(DOC_ID_COL).count()
    return bucket_counts.where(F.col("count") >= len(_SIGNATURE_SEEDS)).select(
        DOC_ID_COL
    )


def _find_cue_words(docs: DataFrame) -> pa.Table:
    """Return each likely cue ``word`` in the bounded sample with its posterior ``probability``.

    The likelihood ratio compares a word's toxic document rate with the base rate over all words.
    The prior assumes ``EXPECTED_CUES`` cues in the vocabulary, and is higher for words that share a
    stem with a cue. Counts are also pooled over the other words with the same stem, so a highly
    inflected insult is learned even if each form appears only once.
    """
    distinct_words = docs.select(TOXIC, F.array_distinct("words").alias("words"))
    weight = FULL_EVIDENCE_WORDS / F.greatest(
        F.size("words"), F.lit(FULL_EVIDENCE_WORDS)
    )
    weighted = distinct_words.withColumn(
        "weight", F.when(F.col(TOXIC), weight).otherwise(0.0)
    )
    occurrences = weighted.select(
        TOXIC, "weight", F.explode_outer("words").alias("word")
    )
    agg_exprs = F.sum("weight").alias("in_toxic"), F.count_if(~F.col(TOXIC)).alias(
        "in_clean"
    )
    counts = materialize(occurrences.groupBy("word").agg(*agg_exprs)).dropna()
    vocab_size, toxic_total, clean_total = counts.agg(
        F.count("*"),
        F.zeroifnull(F.sum("in_toxic")) + 1,
        F.zeroifnull(F.sum("in_clean")) + 1,
    ).first()
    base_rate = toxic_total / (toxic_total + clean_total)
    default_odds = F.lit(min(EXPECTED_CUES / (vocab_size + 1), 0.01))

    def posterior(in_toxic: Column, in_clean: Column, prior_odds: Column) -> Column:
        toxic_rate = F.try_divide(in_toxic, in_toxic + in_clean)
        log_ratio = in_toxic * F.log(toxic_rate / base_rate) + F.zeroifnull(
            in_clean * F.log((1 - toxic_rate) / (1 - base_rate))
        )
        return F.when(
            toxic_rate >= max(CUE_PRECISION, base_rate),
            1 / (1 + F.exp(-log_ratio) / prior_odds),
        )

    word_counts = F.col("in_toxic"), F.col("in_clean")
    stemmed = counts.withColumn("stem", F.substring("word", 1, STEM_LENGTH))
    leave_one_out_counts = (
        F.sum(count).over(Window.partitionBy("stem")) - count for count in word_counts
    )
    with_stem_odds = stemmed.withColumn(
        "family_odds", FAMILY_ODDS * posterior(*leave_one_out_counts, default_odds)
    )

    def collect_cues(
        words: DataFrame, prior_odds: Column, min_probability: float
    ) -> pa.Table:
        scored = words.select(
            "word", posterior(*word_counts, prior_odds).alias("probability")
        )
        return scored.where(F.col("probability") >= min_probability).toArrow()

    cue_stems = {
        word[:STEM_LENGTH]
        for word in collect_cues(stemmed, default_odds, 0.5)["word"].to_pylist()
    }
    odds = F.when(F.col("stem").isin(sorted(cue_stems)), RELATIVE_ODDS).otherwise(
        default_odds
    )
    return collect_cues(
        with_stem_odds, F.greatest(odds, "family_odds"), MIN_CUE_PROBABILITY
    )


def _cue_tags(cues: pa.Table) -> Column:
    vocabulary = cues["word"].combine_chunks()
    probabilities = np.append(0.0, cues["probability"].to_numpy())

    def tag_words(words: pa.Array) -> pa.Array:
        tags = probabilities[lookup_vocabulary_ids(words.flatten(), vocabulary)]
        return group_by_segment(
            pa.array(tags), pc.list_parent_indices(words).to_numpy(), len(words)
        )

    toxic_tags = F.arrow_udf(tag_words, "array<double>")(
        F.when(F.col(TOXIC), F.col("words"))
    )
    return F.when(F.col(TOXIC), toxic_tags).otherwise(
        F.array_repeat(F.lit(0.0), F.size("words"))
    )
