"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

With two tags, the score of a tag sequence is the sum of the inside words' emissions, plus a
transition weight for each adjacent pair of inside words. The forward and backward messages reduce
to odds, and each recursion step is a map ``f -> (a + b f) / (1 + c f)``. These maps are closed
under composition, so a parallel scan computes all messages in a batch, regardless of text length.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.optimiser import minimise
from shelfcast.llm.texts import lookup_vocabulary_ids

STEM_LENGTH = 5
# L2 penalty multiplier for stems relative to words, since benign words can share the same stems.
STEM_PENALTY_FACTOR = 200

_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class Posterior:
    """Per-word marginals: P(word is inside) and P(word and its predecessor are both inside)."""

    inside: np.ndarray
    with_previous: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, transition_weight: float, offsets: np.ndarray
) -> Posterior:
    """Compute exact marginals for the sequences delimited by ``offsets``."""
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    # A transition potential of 1 makes adjacent words independent, marking a sequence boundary.
    transitions = np.full(
        len(odds) + 1, np.exp(np.clip(transition_weight, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    )
    transitions[offsets] = 1.0
    ones = np.ones(len(odds))
    forward = _scan(odds, odds * transitions[:-1], ones)
    backward = _scan(odds[::-1], (odds * transitions[1:])[::-1], ones)[::-1]
    inside_odds = forward * backward / odds
    prev_forward = _previous(forward, offsets)
    pair_odds = prev_forward * transitions[:-1] * backward
    return Posterior(
        inside_odds / (1 + inside_odds),
        pair_odds / (1 + prev_forward + backward + pair_odds),
        np.log1p(forward).sum(),
    )


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF tagger.

    A word's emission score is the sum of the bias, its word weight and its stem weight. ``weights``
    is laid out as word weights, stem weights, bias and transition weight. The word and stem blocks
    each start with an out-of-vocabulary entry fixed at 0.
    """

    words: pa.Array
    stems: pa.Array
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        words: pa.Array,
        offsets: np.ndarray,
        tags: np.ndarray,
        l2_penalty: float,
        max_iter: int,
    ) -> CrfTagger:
        """Maximise the log-likelihood of the tags minus ``l2_penalty / 2 * ||weights||^2``.

        Each tag is the probability that its word is inside a span, so hard labels are 0 and 1. The
        bias is not regularised, so that it alone determines the score of an unknown word.
        """
        vocabulary = words.unique()
        stems = _extract_stems(vocabulary).unique()
        model = cls(vocabulary, stems, np.zeros(len(vocabulary) + len(stems) + 4))
        if not tags.any():
            model.weights[-2] = -_MAX_LOG_ODDS
            return model
        features = model._features(words)
        tagged_pairs = tags @ _previous(tags, offsets)

        def count_features(word_probs: np.ndarray, pair_count: float) -> np.ndarray:
            counts = sum(
                np.bincount(ids, word_probs, len(model.weights)) for ids in features
            )
            counts[[0, len(vocabulary) + 1]] = 0
            counts[-2:] = word_probs.sum(), pair_count
            return counts

        observed = count_features(tags, tagged_pairs)
        initial_weights = model.weights.copy()
        penalties = np.full(len(observed), l2_penalty)
        penalties[len(vocabulary) + 1 : -2] *= STEM_PENALTY_FACTOR
        initial_weights[-2], penalties[-2] = np.log(tags.mean()), 0.0

        def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            posterior = _compute_posterior(weights, features, offsets)
            expected = count_features(posterior.inside, posterior.with_previous.sum())
            loss = posterior.log_partition + weights @ (
                penalties * weights / 2 - observed
            )
            return loss, expected - observed + penalties * weights

        return replace(
            model,
            weights=minimise(compute_loss_and_gradient, initial_weights, max_iter),
        )

    def marginals(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each word is inside a span, given its full sequence."""
        return _compute_posterior(self.weights, self._features(words), offsets).inside

    def _features(self, words: pa.Array) -> list[np.ndarray]:
        encoded = words.dictionary_encode()
        word_ids = lookup_vocabulary_ids(encoded.dictionary, self.words)
        stem_ids = (
            lookup_vocabulary_ids(_extract_stems(encoded.dictionary), self.stems)
            + len(self.words)
            + 1
        )
        return [ids[encoded.indices.to_numpy()] for ids in (word_ids, stem_ids)]


def _extract_stems(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)


def _compute_posterior(
    weights: np.ndarray, features: list[np.ndarray], offsets: np.ndarray
) -> Posterior:
    emissions = sum((weights[ids] for ids in features), weights[-2])
    return forward_backward(emissions, weights[-1], offsets)


def _previous(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag the values by one within each sequence, filling the first position with 0."""
    shifted = np.append(0.0, values)
    shifted[offsets] = 0.0
    return shifted[:-1]


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate ``f[t] = (a[t] + b[t] f[t-1]) / (1 + c[t] f[t-1])`` with an initial value of 0."""
    if len(a) < 2:
        return a.copy()
    (a1, b1, c1), (a2, b2, c2) = (x[:-1:2] for x in (a, b, c)), (
        x[1::2] for x in (a, b, c)
    )
    scale = 1 / (1 + c2 * a1)
    values = np.empty(len(a))
    values[0] = a[0]
    values[1::2] = _scan(
        *(x * scale for x in (a2 + b2 * a1, a2 * c1 + b2 * b1, c1 + c2 * b1))
    )
    prev_values = values[1:-1:2]
    values[2::2] = (a[2::2] + b[2::2] * prev_values) / (1 + c[2::2] * prev_values)
    return values
