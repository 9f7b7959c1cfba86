"""Compute tree splits and leaf values from summaries aggregated by Spark.

These functions never access individual rows. They are generators that yield summary requests and
receive the results, so a single Spark job can serve all models in a stage.
"""

from __future__ import annotations

import math
from collections.abc import Generator
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

import numpy as np

from shelfcast.models import summaries
from shelfcast.models.summaries import BUCKET_BITS, Summary
from shelfcast.models.trees import Tree
from shelfcast.settings import TreeSettings

Result = TypeVar("Result")
Passes = Generator[list[Summary], list[np.ndarray], Result]

# Minimum split gain as a fraction of the split's score; anything less is rounding error.
_MIN_GAIN = 1e-12
# Maximum number of buckets per leaf in the median search.
MEDIAN_BUCKETS = 4096
# For trees with up to this many rows, sending one bucket per row is cheaper than a second pass.
FINE_ROWS = 16_384
_MAX_LEADING_BITS = 8
# Number of levels of the previous tree used as speculative splits for the next one.
SPECULATION_DEPTH = 4


@dataclass(frozen=True)
class TreeGrower:
    """Grows one tree level by level on binned features. Its thresholds are bin indices.

    See ``summaries.histograms`` for ``starts``, ``power`` and ``unit``.

    At a low learning rate, a tree usually has the same top splits as the ``previous`` one. The
    first pass therefore speculatively builds histograms for the nodes below those splits, which
    costs little more than the root histogram alone. This does not constrain split selection; a
    misprediction only loses the speedup.
    """

    settings: TreeSettings
    starts: np.ndarray
    power: float
    unit: float
    random: np.random.Generator
    previous: Tree | None = None

    def first_histograms(self) -> Summary:
        """Return the request for the initial histograms that ``grow`` takes."""
        return self._histograms(
            self._guess, np.flatnonzero(np.isinf(self._guess.threshold))
        )

    def grow(self, first: np.ndarray) -> Passes[Tree]:
        """Grow a tree whose leaf values are the regularized mean pseudo-residuals of their rows.

        Each level takes one pass, unless all its splits match the speculative tree. For other
        splits, only the smaller child is aggregated and its sibling is derived by histogram
        subtraction. With a single feature, both are derived from the parent without a pass.
        """
        speculative_bins, speculative_left_children, speculative_hists = (
            self._guessed_nodes(first)
        )
        # matched_nodes maps each node in the level to its index in the speculative tree, or -1.
        cum_hists = speculative_hists[:, :1]
        matched_nodes = np.zeros(1, int)
        tree = self._leaves(np.ones(1), cum_hists[:, :, -1])
        for depth in range(1, self.settings.depth + 1):
            parents, split_bins = self._best_splits(
                cum_hists, leaves=(len(tree.address) + 1) // 2
            )
            if not len(parents):
                break
            level_start = len(tree.address) - cum_hists.shape[1]
            first_child = len(tree.address)
            left = cum_hists[:, parents, split_bins]
            cum_hists = cum_hists[:, parents]
            right = cum_hists[:, :, -1] - left
            tree = self._split(
                tree,
                level_start + parents,
                split_bins,
                _interleave_siblings(left, right),
            )
            if depth == self.settings.depth:
                break
            if len(self.starts) == 2:
                is_right_bin = np.arange(cum_hists.shape[2]) > split_bins[:, None]
                left_hists = np.where(is_right_bin, left[:, :, None], cum_hists)
            else:
                matched_nodes = matched_nodes[parents, None]
                is_match = speculative_bins[matched_nodes] == split_bins[:, None]
                matched_nodes = np.where(
                    is_match, speculative_left_children[matched_nodes] + [0, 1], -1
                ).ravel()
                left_hists = speculative_hists[:, matched_nodes[::2]]
                if len(misses := np.flatnonzero(~is_match)):
                    is_right_smaller = right[0, misses] < left[0, misses]
                    [child_hists] = yield [
                        self._histograms(
                            tree, first_child + 2 * misses + is_right_smaller
                        )
                    ]
                    child_hists = self._cumulated(child_hists)
                    np.subtract(
                        cum_hists[:, misses],
                        child_hists,
                        out=child_hists,
                        where=is_right_smaller[:, None],
                    )
                    left_hists[:, misses] = child_hists
            cum_hists = _interleave_siblings(left_hists, cum_hists - left_hists)
        return tree

    @cached_property
    def _guess(self) -> Tree:
        if self.previous is None or len(self.starts) == 2:
            return self._leaves(np.ones(1), np.zeros((2, 1)))
        last_level_start = 1 << min(SPECULATION_DEPTH, self.settings.depth - 1)
        pruned = Tree(
            *(
                column[self.previous.address < 2 * last_level_start]
                for column in self.previous
            )
        )
        return pruned._replace(
            threshold=np.where(
                pruned.address < last_level_start, pruned.threshold, np.inf
            )
        )

    def _guessed_nodes(
        self, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each speculative node's split bin, left child and cumulative histogram.

        Node -1 is a sentinel with no split.
        """
        speculative_tree = self._guess
        is_leaf = np.isinf(self._guess.threshold)
        left_children = speculative_tree.address.searchsorted(
            2 * speculative_tree.address
        )
        cum_hists = np.empty((2, len(left_children), first.shape[2]))
        cum_hists[:, is_leaf] = self._cumulated(first)
        for node in np.flatnonzero(~is_leaf)[::-1]:
            np.add(
                cum_hists[:, left_children[node]],
                cum_hists[:, left_children[node] + 1],
                out=cum_hists[:, node],
            )
        split_bins = np.append(
            self.starts[speculative_tree.input] + speculative_tree.threshold, np.inf
        )
        return split_bins, left_children, cum_hists

    def _histograms(self, tree: Tree, nodes: np.ndarray) -> Summary:
        return summaries.histograms(tree, nodes, self.starts, self.power, self.unit)

    def _cumulated(self, histograms: np.ndarray) -> np.ndarray:
        """Return cumulative sums over each feature's bins.

        Relies on all features of a node having the same total.
        """
        adjusted = histograms.copy()
        adjusted[:, :, self.starts[1:-1]] -= histograms[:, :, : self.starts[1]].sum(2)[
            :, :, None
        ]
        return adjusted.cumsum(2, out=adjusted)

    def _best_splits(
        self, cum_hists: np.ndarray, leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes to split at this level and the last left-side bin of each split."""
        min_rows = self.settings.min_leaf_rows
        totals = cum_hists[:, :, -1:]
        is_valid = (cum_hists[0] >= min_rows) & (cum_hists[0] <= totals[0] - min_rows)
        if self.settings.input_share < 1:
            is_valid &= self._drawn_inputs(len(is_valid))
        scores = (self._score(cum_hists) + self._score(totals - cum_hists)) * is_valid
        split_bins = scores.argmax(1)
        best_scores = scores[np.arange(len(split_bins)), split_bins]
        gains = best_scores - self._score(totals[:, :, 0])
        candidates = np.flatnonzero(gains > _MIN_GAIN * best_scores)
        max_splits = (
            self.settings.max_leaves - leaves if self.settings.max_leaves else None
        )
        parents = np.sort(
            candidates[np.argsort(-gains[candidates], kind="stable")[:max_splits]]
        )
        return parents, split_bins[parents]

    def _drawn_inputs(self, nodes: int) -> np.ndarray:
        """Subsample features per node and return a mask of the bins each node may split on."""
        bin_counts = np.diff(self.starts)
        random_ranks = self.random.random((nodes, len(bin_counts))).argsort(1)
        return (
            random_ranks < math.ceil(self.settings.input_share * len(bin_counts))
        ).repeat(bin_counts, axis=1)

    def _score(self, totals: np.ndarray) -> np.ndarray:
        """Return the reduction in regularized squared error for a leaf with these totals."""
        counts, residual_sums = totals
        scores = np.square(
            self._shrunk(residual_sums) if self.settings.l1 else residual_sums
        )
        weights = counts + self.settings.l2
        return np.divide(scores, np.maximum(weights, 1.0, out=weights), out=scores)

    def _shrunk(self, residual_sums: np.ndarray) -> np.ndarray:
        """Return the magnitudes of the pseudo-residual sums after L1 soft thresholding."""
        return np.maximum(
            np.abs(residual_sums) - self.settings.l1 / self.unit**self.power, 0.0
        )

    def _leaves(self, addresses: np.ndarray, totals: np.ndarray) -> Tree:
        counts, residual_sums = totals
        weights = np.maximum(counts + self.settings.l2, 1.0)
        values = (
            np.sign(residual_sums)
            * self._shrunk(residual_sums)
            * self.unit**self.power
            / weights
        )
        no_feature = np.zeros(len(counts), np.int16)
        no_threshold = np.full(len(counts), np.inf, "f4")
        return Tree(
            addresses.astype(np.int32),
            no_feature,
            no_threshold,
            counts.astype(int),
            values,
        )

    def _split(
        self, tree: Tree, nodes: np.ndarray, split_bins: np.ndarray, totals: np.ndarray
    ) -> Tree:
        children = self._leaves(
            (2 * tree.address[nodes, None] + [0, 1]).ravel(), totals
        )
        new_tree = Tree(*map(np.concatenate, zip(tree, children)))
        new_tree.input[nodes] = self.starts.searchsorted(split_bins, "right") - 1
        new_tree.threshold[nodes] = split_bins - self.starts[new_tree.input[nodes]]
        return new_tree


def with_median_leaves(tree: Tree, unit: float) -> Passes[Tree]:
    """Return the tree with each leaf set to its rows' median residual, at ``unit`` precision.

    Each pass counts residuals by bucket, and the next pass searches only the bucket containing the
    middle ranks. A median is resolved once that bucket holds a single value or the two ranks fall
    into adjacent buckets. One or two passes usually suffice.
    """
    leaves = np.flatnonzero(np.isinf(tree.threshold))
    medians = np.zeros(len(tree.address))
    ranks = np.array([(tree.rows[leaves] + 1) // 2, tree.rows[leaves] // 2 + 1])
    bounds = np.repeat([[-np.inf], [np.inf]], len(medians), axis=1)
    shift = _initial_shift(tree.rows)
    while len(leaves):
        [bucket_stats] = yield [summaries.buckets(tree, bounds, shift, unit, ranks)]
        leaf_ids = bucket_stats[0].astype(np.int64) >> BUCKET_BITS
        _, counts, mins, maxs = bucket_stats[:, np.lexsort((bucket_stats[2], leaf_ids))]
        offsets = counts.cumsum() - counts
        global_ranks = ranks + offsets[leaf_ids.searchsorted(leaves)]
        lower_idx, upper_idx = offsets.searchsorted(global_ranks) - 1
        medians[leaves] = maxs[lower_idx] / 2 + mins[upper_idx] / 2
        is_unresolved = (lower_idx == upper_idx) & (mins[lower_idx] < maxs[lower_idx])
        bounds[:, leaves] = (
            np.where(is_unresolved, mins[lower_idx], np.inf),
            maxs[lower_idx],
        )
        shift[leaves] = _finest_shift(
            mins[lower_idx], maxs[lower_idx], counts[lower_idx]
        )
        leaves = leaves[is_unresolved]
        ranks = (global_ranks - offsets[lower_idx])[:, is_unresolved]
    return tree._replace(value=medians)


def _initial_shift(rows: np.ndarray) -> np.ndarray:
    """Return how many low-order bits to drop in the unbounded first pass, given node row counts.

    Residuals are grouped by sign, exponent and leading mantissa bits into about sqrt(n) buckets for
    a node with n rows. This leaves about sqrt(n) rows to resolve in the second pass.
    """
    leading_bits = np.clip(np.frexp(rows)[1] // 2 - 5, 0, _MAX_LEADING_BITS)
    is_small = (rows <= MEDIAN_BUCKETS) & (rows[0] <= FINE_ROWS)
    return np.where(is_small, 64 - BUCKET_BITS, 52 - leading_bits)


def _finest_shift(low: np.ndarray, high: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Return how many low-order bits to drop to limit the number of non-empty buckets.

    The bounds ``low`` and ``high`` must have the same sign.
    """
    ulp_distance = np.abs(high.view(np.int64) - low.view(np.int64))
    max_buckets = np.where(size > MEDIAN_BUCKETS, MEDIAN_BUCKETS, 1 << BUCKET_BITS) // 2
    return np.frexp(ulp_distance // max_buckets)[1]


def _interleave_siblings(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Interleave the totals of left and right children so that siblings are adjacent."""
    return np.stack([left, right], axis=2).reshape(2, -1, *left.shape[2:])
