"""Mergeable, bounded-size aggregates of the rows used for gradient boosting.

Values are quantized to integer multiples of a tiny ``unit``. Their sums are therefore exact, so a
model depends on neither the partitioning of its rows nor the merge order of partial aggregates.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from shelfcast.models.bundles import MAX_COMBINATIONS, Bundle
from shelfcast.models.task_code import SerializedFunction
from shelfcast.models.trees import Inputs, Splits, Tree, route_to_leaves

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of bits used to bucket a leaf's residuals in one pass.
BUCKET_BITS = 32
# A double represents 53-bit integers exactly; one bit is reserved as headroom.
_SUM_BITS = 52
# Bits of precision guaranteed for a typical label, regardless of outliers.
_TYPICAL_BITS = 12
# The (count, gradient) contribution of a row with a negative, zero or positive residual.
_SIGNS = (1.0, -1.0), (1.0, 0.0), (1.0, 1.0)

# Sparse histograms: the shape, a bitmap of non-empty bins, and their counts and gradient sums.
CompactArray = tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]
# Row indices within a block, or ``ALL_ROWS``, which selects every row without a copy.
RowIndices = np.ndarray | slice
ALL_ROWS = slice(None)


class Examples(NamedTuple):
    """One model's view of a row block, with the indices of labelled training and held-out rows."""

    bins: np.ndarray | Inputs
    bundle: Bundle
    labels: np.ndarray
    predictions: np.ndarray
    train: RowIndices
    held_out: RowIndices

    def residuals(self, indices: RowIndices) -> np.ndarray:
        """Return the labels minus the current predictions for the selected rows."""
        return self.labels[indices] - self.predictions[indices]

    def units(self, indices: RowIndices, unit: float) -> np.ndarray:
        """Return the ``residuals`` divided by ``unit`` and rounded to integers."""
        residuals = self.residuals(indices)
        return np.rint(np.divide(residuals, unit, out=residuals), out=residuals)

    def errors(self, unit: float) -> np.ndarray:
        """Return the sums of squared training errors and absolute held-out errors."""
        train, held_out = map(self.residuals, (self.train, self.held_out))
        return np.array(
            [np.square(train).sum(), np.rint(np.abs(held_out) / unit).sum() * unit]
        )

    def digest(self, unit: float) -> tuple[RowIndices, np.ndarray, np.ndarray]:
        """Compute the ``train``, ``whole_units`` and ``error_sums`` fields of a ``Digest``."""
        train = self.train
        if not isinstance(train, slice):
            train = train.astype(np.min_scalar_type(len(self.labels)))
        indices = ALL_ROWS if isinstance(train, slice) or len(train) else train
        return train, _downcast_integers(self.units(indices, unit)), self.errors(unit)


class Digest(NamedTuple):
    """A compact form of ``Examples`` for one quantization unit, sufficient to grow a tree."""

    bins: Inputs
    bundle: Bundle
    train: RowIndices
    whole_units: np.ndarray
    error_sums: np.ndarray

    def units(self, indices: RowIndices, _unit: float) -> np.ndarray:
        """Return the precomputed quantized residuals of the selected training rows."""
        return self.whole_units[indices].astype(float, copy=False)

    def errors(self, _unit: float) -> np.ndarray:
        """Return the precomputed error sums."""
        return self.error_sums


class Summary(NamedTuple):
    """Functions to aggregate a block, merge two partial results, and trim the final result.

    If ``unit`` is set, the summary can be computed from a block's ``Digest`` for that unit.
    """

    of: Callable[[Examples], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add
    trim: Callable[[np.ndarray], np.ndarray] | None = None
    unit: float | None = None


def label_magnitude_stats() -> Summary:
    """Build a summary of the max, count, sum and exponent sum of nonzero label magnitudes."""
    return Summary(
        _compute_label_magnitude_stats,
        lambda a, b: np.append(max(a[0], b[0]), a[1:] + b[1:]),
    )


def exact_quantization_unit(label_stats: np.ndarray, rows: int) -> float:
    """Return the smallest power-of-two unit that keeps any sum of residuals exact in a double.

    The labels' sum of squares bounds such a sum.
    """
    max_magnitude, _, total, _ = label_stats
    _, bound_exponent = math.frexp(
        math.prod(map(math.sqrt, (rows, total, max_magnitude)))
    )
    return 2.0 ** (bound_exponent - _SUM_BITS)


def choose_quantization_unit(label_stats: np.ndarray, rows: int) -> float:
    """Return ``exact_quantization_unit``, capped so that an outlier cannot make it too coarse.

    Typical labels then keep their precision, and only sums that include the outlier are rounded.
    """
    _, count, _, exponent_sum = label_stats
    return min(
        exact_quantization_unit(label_stats, rows),
        2.0 ** (int(exponent_sum // max(count, 1)) - _TYPICAL_BITS),
    )


def errors(unit: float) -> Summary:
    """Build a summary of the total squared training error and total absolute held-out error."""
    return Summary(partial(_errors, unit), unit=unit)


def histograms(
    tree: Tree, nodes: np.ndarray, starts: np.ndarray, power: float, unit: float
) -> Summary:
    """Build a summary of the training row count and gradient sum per node and bin.

    A row's gradient is its quantized residual, with the magnitude raised to the given ``power``.

    Args:
        starts: The offset of each feature's bins in a node's histogram, followed by the end offset.
    """
    return Summary(
        partial(_histograms, _get_splits(tree), nodes, starts, power, unit), unit=unit
    )


def buckets(
    tree: Tree, bounds: np.ndarray, shift: np.ndarray, unit: float, ranks: np.ndarray
) -> Summary:
    """Build a summary that buckets each leaf's in-bounds training residuals by their high bits.

    Bits below the leaf's ``shift`` are ignored. The result's rows hold each bucket's key (prefixed
    with its leaf index), count, minimum residual and maximum residual.

    Args:
        ranks: The two target ranks in each leaf with residuals within its bounds. Buckets below
            these ranks may be merged, and buckets above them may be dropped.
    """
    aggregate_block = partial(_bucket_residuals, _get_splits(tree), bounds, shift, unit)
    return Summary(
        aggregate_block, _merged_buckets, partial(_trim_buckets_to_ranks, ranks), unit
    )


def compacted(result: np.ndarray) -> np.ndarray | CompactArray:
    """Compress a task's histograms by dropping empty bins and downcasting; pass other results on."""
    if result.ndim < 3:
        return result
    non_empty = result[0].ravel() > 0
    counts, gradient_sums = result.reshape(2, -1).take(
        np.flatnonzero(non_empty), axis=1
    )
    return (
        result.shape,
        np.packbits(non_empty),
        _downcast_integers(counts),
        _downcast_integers(gradient_sums),
    )


def expanded(result: np.ndarray | CompactArray) -> np.ndarray:
    """Losslessly restore a result compressed by ``compacted``."""
    if isinstance(result, np.ndarray):
        return result
    shape, bitmap, counts, gradient_sums = result
    indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    totals = np.zeros(shape)
    totals[0].put(indices, counts)
    totals[1].put(indices, gradient_sums)
    return totals


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    max_magnitude = np.abs(values).max(initial=0)
    if max_magnitude < 2**31:
        return values.astype(np.min_scalar_type(-int(max_magnitude) - 1))
    return values


def _get_splits(tree: Tree) -> Splits:
    return tree.address, tree.input, tree.threshold


def _compute_label_magnitude_stats(examples: Examples) -> np.ndarray:
    magnitudes = np.abs(examples.labels[np.abs(examples.labels) > 0])
    return np.array(
        [
            magnitudes.max(initial=0),
            len(magnitudes),
            magnitudes.sum(),
            np.frexp(magnitudes)[1].sum(),
        ]
    )


@SerializedFunction
def _errors(unit: float, examples: Examples | Digest) -> np.ndarray:
    return examples.errors(unit)


@SerializedFunction
def _histograms(
    splits: Splits,
    nodes: np.ndarray,
    starts: np.ndarray,
    power: float,
    unit: float,
    examples: Examples | Digest,
) -> np.ndarray:
    totals = np.zeros((2, len(nodes), starts[-1]))
    row_indices, visited, slots = _route_training_rows(splits, nodes, examples)
    residuals = examples.units(row_indices, unit)
    if not len(residuals):
        return totals
    aggregate = (
        _make_gradient_aggregator(residuals, power)
        if power
        else _make_sign_counter(residuals)
    )
    cell_dtype = np.min_scalar_type(len(_SIGNS) * MAX_COMBINATIONS * len(visited))
    slots = slots.astype(cell_dtype)

    def aggregate_by_bin(bin_ids: np.ndarray, num_bins: int) -> np.ndarray:
        cells = bin_ids if isinstance(row_indices, slice) else bin_ids.take(row_indices)
        cells = cells.astype(cell_dtype)
        if len(visited) > 1:
            cells = cells * len(visited) + slots
        return (
            aggregate(cells, num_bins * len(visited))
            .reshape(num_bins, len(visited), 2)
            .T
        )

    bundled_bins, bin_indicators = examples.bundle.bins_of_combinations(starts)
    visited_totals = np.zeros((2, len(visited), starts[-1]))
    visited_totals[:, :, bundled_bins] = (
        aggregate_by_bin(examples.bundle.codes, len(bin_indicators)).copy()
        @ bin_indicators
    )
    for feature_idx in np.flatnonzero(~examples.bundle.members):
        start, end = starts[feature_idx : feature_idx + 2]
        visited_totals[:, :, start:end] = aggregate_by_bin(
            examples.bins[feature_idx], end - start
        )
    totals[:, visited] = visited_totals
    return totals


def _make_gradient_aggregator(
    residuals: np.ndarray, power: float
) -> Callable[[np.ndarray, int], np.ndarray]:
    """Return a function mapping row cell indices and a cell count to counts and gradient sums."""
    gradients = (
        residuals
        if power == 1
        else np.sign(residuals) * np.rint(np.abs(residuals) ** power)
    )
    # The real part counts rows and the imaginary part sums gradients, so one pass computes both.
    weights = np.empty(len(gradients), complex)
    weights.real, weights.imag = 1, gradients

    def aggregate(cells: np.ndarray, num_cells: int) -> np.ndarray:
        sums = np.zeros(num_cells, complex)
        np.add.at(sums, cells.astype(np.intp), weights)
        return sums.view(float)

    return aggregate


def _make_sign_counter(
    residuals: np.ndarray,
) -> Callable[[np.ndarray, int], np.ndarray]:
    """Specialize ``_make_gradient_aggregator`` for power 0, where counting signs is faster."""
    signs = (residuals >= 0).view(np.uint8) + (residuals > 0).view(np.uint8)

    def aggregate(cells: np.ndarray, num_cells: int) -> np.ndarray:
        counts = np.bincount(
            cells * len(_SIGNS) + signs, minlength=num_cells * len(_SIGNS)
        )
        return counts.reshape(num_cells, len(_SIGNS)) @ _SIGNS

    return aggregate


def _route_training_rows(
    splits: Splits, nodes: np.ndarray, examples: Examples | Digest
) -> tuple[RowIndices, np.ndarray, np.ndarray]:
    """Return the training rows routed to the given leaves, with their ``visited`` and ``slots``."""
    train = examples.train
    is_all_rows = isinstance(examples.train, slice)
    if not (is_all_rows or len(train)):
        return train, train, train
    visited, is_assigned, slots = route_to_leaves(splits, nodes, examples.bins)
    if is_assigned.all():
        return train, visited, slots[train]
    train_positions = np.flatnonzero(is_assigned[train])
    row_indices = train_positions if is_all_rows else train.take(train_positions)
    return row_indices, visited, slots.take(row_indices)


@SerializedFunction
def _bucket_residuals(
    splits: Splits,
    bounds: np.ndarray,
    shift: np.ndarray,
    unit: float,
    examples: Examples | Digest,
) -> np.ndarray:
    values = examples.units(examples.train, unit) * unit
    if not len(values):
        return np.zeros((4, 0))
    nodes = np.flatnonzero(np.isinf(splits[2]))
    _, visited, slots = _route_training_rows(splits, nodes, examples)
    leaves = nodes[visited]
    if np.isfinite(bounds).any():
        low, high = bounds[:, leaves]
        # Leaf medians are close together, so prefiltering on the overall range drops most values.
        candidates = np.flatnonzero((values >= low.min()) & (values <= high.max()))
        slots = slots.take(candidates)
        values = values.take(candidates)
        in_bounds = np.flatnonzero(
            (values >= low.take(slots)) & (values <= high.take(slots))
        )
        slots = slots.take(in_bounds)
        values = values.take(in_bounds)
    # After sorting within each leaf, every bucket is a contiguous run of values.
    order = slots.argsort(kind="stable")
    ends = slots.searchsorted(
        np.arange(len(leaves), dtype=slots.dtype), "right", order
    ).tolist()
    values, is_edge = values.take(order), np.ones(len(values) + 1, bool)
    # Adding 0 normalizes -0.0 to 0.0.
    values += 0.0
    for leaf, start, end in zip(leaves, [0, *ends], ends):
        if start < end:
            values[start:end].sort()
            bits = values[start:end].view(np.int64) >> shift[leaf]
            np.not_equal(bits[1:], bits[:-1], out=is_edge[start + 1 : end])
    edges = np.flatnonzero(is_edge)
    mins = values[edges[:-1]]
    leaf_ids = leaves[slots[order[edges[:-1]]]]
    keys = (
        leaf_ids << BUCKET_BITS
        | mins.view(np.int64) >> shift[leaf_ids] & (1 << BUCKET_BITS) - 1
    )
    return np.array([keys, np.diff(edges), mins, values[edges[1:] - 1]])


@SerializedFunction
def _trim_buckets_to_ranks(ranks: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Keep up to three buckets per leaf: those with its target ranks, and all lower ones merged."""
    _, leaf_indices = np.unique(
        found[0].astype(np.int64) >> BUCKET_BITS, return_inverse=True
    )
    order = np.lexsort((found[2], leaf_indices))
    leaf_indices, found = leaf_indices[order], found[:, order]
    rank_offsets = found[1].cumsum() - found[1]
    rank_offsets -= rank_offsets[leaf_indices.searchsorted(leaf_indices)]
    lower_rank, upper_rank = ranks[:, leaf_indices]
    keep_mask = rank_offsets < upper_rank
    starts = np.flatnonzero(
        ((rank_offsets == 0) | (rank_offsets + found[1] >= lower_rank))[keep_mask]
    )
    reducers = np.minimum, np.add, np.minimum, np.maximum
    return np.array(
        [
            reducer.reduceat(row, starts)
            for reducer, row in zip(reducers, found[:, keep_mask])
        ]
    )


@SerializedFunction
def _merged_buckets(*parts: np.ndarray) -> np.ndarray:
    entries = np.hstack(parts)
    if any(part.size == entries.size for part in parts):
        return entries
    keys, counts, mins, maxs = entries.take(entries[0].argsort(kind="stable"), axis=1)
    is_first = np.diff(keys, prepend=-1) != 0
    starts = np.flatnonzero(is_first)
    bucket_ids = is_first.cumsum() - 1
    merged = np.array(
        [keys[starts], np.bincount(bucket_ids, counts), mins[starts], maxs[starts]]
    )
    np.minimum.at(merged[2], bucket_ids, mins)
    np.maximum.at(merged[3], bucket_ids, maxs)
    return merged
