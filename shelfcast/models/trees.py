"""Fitted gradient-boosted trees: learning curves, scoring and Parquet persistence."""

from __future__ import annotations

import json
import sys
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfcast.functions.values import zero_filled_columns
from shelfcast.models.bins import BINS, BinnedRows
from shelfcast.models.groves import (
    MAX_TREE_BATCH_DEPTH,
    TREE_BATCH_SIZE,
    TreeBatch,
    build_tree_batch,
)
from shelfcast.models.task_code import SerializedFunction
from shelfcast.settings import TreeSettings
from shelfcast.sources.location import Location

# Pickle this module by value with each job, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODES_FILE = "nodes.parquet"
NODES_SCHEMA = "model string, tree int, address int, input string, threshold double, rows bigint, value double"
_METADATA_KEY = b"record"

# Row count at which per-split bitset routing becomes faster than per-level lookups.
BITSET_ROWS = 12_000
# Bitset routing stores leaf indices in one byte.
_BITSET_LEAVES = 256

# A tree's node addresses, split features and thresholds, which are sufficient to route a row.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Inputs:
    """A zero-copy view of a model's features in a matrix with one row per feature.

    Models that share a ``comparison_cache`` evaluate each feature and threshold pair only once.
    """

    def __init__(
        self, matrix: np.ndarray, feature_indices: Sequence[int], comparison_cache: dict
    ) -> None:
        self.matrix = matrix
        self.places = feature_indices
        self._compared = comparison_cache
        self.examples = matrix.shape[1]

    @classmethod
    def of(cls, inputs: np.ndarray | Inputs) -> Inputs:
        """Wrap all rows of a plain matrix, or return an existing ``Inputs`` unchanged."""
        return (
            cls(inputs, range(len(inputs)), {})
            if isinstance(inputs, np.ndarray)
            else inputs
        )

    def __getitem__(self, place: int) -> np.ndarray:
        return self.matrix[self.places[place]]

    def exceeding(self, place: int, threshold: float) -> np.ndarray:
        """Return a bitset of the examples whose feature at ``place`` exceeds the threshold."""
        key = self.places[place], threshold
        if key not in self._compared:
            bound = int(threshold) if self.matrix.dtype == np.uint8 else threshold
            self._compared[key] = np.packbits(self[place] > bound)
        return self._compared[key]


class Tree(NamedTuple):
    """A regression tree, stored as arrays with one entry per node, in ascending address order.

    The root has ``address`` 1. Node ``n`` has children ``2n`` and ``2n + 1``; the latter receives
    the rows whose ``input`` exceeds the ``threshold``. A leaf's threshold is infinite.
    """

    address: np.ndarray
    input: np.ndarray
    threshold: np.ndarray
    rows: np.ndarray
    value: np.ndarray

    def predict(self, inputs: np.ndarray | Inputs) -> np.ndarray:
        """Return the leaf value for each example."""
        return find_leaves(self.address, self.input, self.threshold, inputs, self.value)

    def for_tasks(self) -> tuple:
        """Return the fields needed for prediction as a plain tuple, which is faster to ship."""
        return tuple(self._replace(rows=None))


def find_leaves(
    address: np.ndarray,
    split_feature: np.ndarray,
    threshold: np.ndarray,
    inputs: np.ndarray | Inputs,
    node_values: np.ndarray | None = None,
) -> np.ndarray:
    """Return each example's leaf node index in a ``Tree``. An input matrix has a row per feature.

    Args:
        node_values: Per-node values to return instead of node indices.
    """
    leaves = np.flatnonzero(np.isinf(threshold))
    assignment = route_to_leaves((address, split_feature, threshold), leaves, inputs)
    return (
        (leaves if node_values is None else node_values[leaves])
        .take(assignment.visited)
        .take(assignment.slots)
    )


class LeafAssignment(NamedTuple):
    """The assignment of examples to a subset of a tree's leaves.

    Attributes:
        visited: Ascending indices into that subset, covering at least all non-empty leaves.
        arrives: Whether each example reaches a leaf in the subset.
        slots: For each example that does, the index of its leaf in ``visited``.
    """

    visited: np.ndarray
    arrives: np.ndarray
    slots: np.ndarray


def route_to_leaves(
    splits: Splits, leaves: np.ndarray, inputs: np.ndarray | Inputs
) -> LeafAssignment:
    """Route the examples through a tree to the given leaves."""
    inputs = Inputs.of(inputs)
    use_bitset = inputs.examples >= BITSET_ROWS and len(leaves) <= _BITSET_LEAVES
    return (_route_by_bitset if use_bitset else _route_by_level)(splits, leaves, inputs)


def _route_by_level(
    splits: Splits, leaves: np.ndarray, inputs: Inputs
) -> LeafAssignment:
    """Route examples one level at a time by looking up the split at each one's current node."""
    address, split_feature, threshold = splits
    left = np.where(
        np.isinf(threshold), np.arange(len(address)), address.searchsorted(2 * address)
    )
    values = inputs.matrix.ravel()
    offsets = np.take(inputs.places, split_feature) * inputs.examples
    nodes = np.zeros(inputs.examples, np.intp)
    example_indices = np.arange(inputs.examples)
    for _ in range(int(address[-1]).bit_length() - 1):
        exceeds = values.take(offsets.take(nodes) + example_indices) > threshold.take(
            nodes
        )
        nodes = left.take(nodes) + exceeds
    slot_by_node = np.full(len(address), len(leaves), np.min_scalar_type(len(leaves)))
    slot_by_node[leaves] = visited = np.arange(len(leaves))
    slots = slot_by_node.take(nodes)
    return LeafAssignment(visited, slots < len(leaves), slots)


def _route_by_bitset(
    splits: Splits, leaves: np.ndarray, inputs: Inputs
) -> LeafAssignment:
    """Route examples by partitioning a bitset, with one bit per example, at each split.

    The union of the odd-indexed leaf bitsets gives the lowest bit of each example's slot. Merging
    adjacent bitsets and repeating gives the next bit.
    """
    bitset_by_leaf = _leaf_bitsets(splits, leaves, inputs)
    num_examples = inputs.examples
    visited = sorted(bitset_by_leaf)
    bit_planes = []
    slots = np.zeros(num_examples, np.uint8)
    bitsets = [bitset_by_leaf[leaf_idx] for leaf_idx in visited]
    while odd := bitsets[1::2]:
        bit_planes.append(reduce(or_, odd))
        bitsets = [*map(or_, bitsets[::2], odd), *bitsets[2 * len(odd) :]]
    for bit_plane in reversed(bit_planes):
        slots += slots
        slots += np.unpackbits(bit_plane, count=num_examples)
    is_assigned = (
        np.unpackbits(bitsets[0], count=num_examples).view(bool)
        if bitsets
        else np.zeros(num_examples, bool)
    )
    return LeafAssignment(np.array(visited, np.intp), is_assigned, slots)


def _leaf_bitsets(
    splits: Splits, leaves: np.ndarray, inputs: Inputs
) -> dict[int, np.ndarray]:
    """Map each non-empty leaf's index in ``leaves`` to its bitset, skipping empty branches."""
    address, split_feature, threshold = (column.tolist() for column in splits)
    split_by_address = dict(zip(address, zip(split_feature, threshold)))
    leaf_idx_by_address = {
        address[leaf]: leaf_idx for leaf_idx, leaf in enumerate(leaves.tolist())
    }
    ancestors = {
        leaf >> shift
        for leaf in leaf_idx_by_address
        for shift in range(1, leaf.bit_length())
    }
    bitset_by_leaf = {}
    stack = [(1, np.packbits(np.ones(inputs.examples, bool)))]
    while stack:
        node, bitset = stack.pop()
        if node in ancestors and np.count_nonzero(bitset):
            right = bitset & inputs.exceeding(*split_by_address[node])
            stack += (2 * node, bitset ^ right), (2 * node + 1, right)
        elif node in leaf_idx_by_address and np.count_nonzero(bitset):
            bitset_by_leaf[leaf_idx_by_address[node]] = bitset
    return bitset_by_leaf


def input_matrix(feature_arrays: pa.Array, num_features: int) -> np.ndarray:
    """Convert a batch of ``zero_filled_array`` values to a matrix with one row per feature."""
    return np.ascontiguousarray(
        feature_arrays.flatten().to_numpy().reshape(-1, num_features).T
    )


@dataclass(frozen=True, eq=False)
class TreeModel:
    """An additive tree ensemble. Tree 0 is the initial prediction, and each round adds one tree.

    Attributes:
        name: The model's identifier in the nodes table.
        settings: The effective settings, with the round cap resolved.
        train_mse: The mean squared error on the training rows after each round.
        val_mae: The mean absolute error on the held-out rows after each round; empty without any.
    """

    name: str
    inputs: Sequence[str]
    settings: TreeSettings
    train_rows: int
    held_out_rows: int
    trees: Sequence[Tree] = ()
    train_mse: Sequence[float] = ()
    val_mae: Sequence[float] = ()

    @property
    def rounds_run(self) -> int:
        """The number of rounds that have been trained and scored."""
        return len(self.train_mse)

    @property
    def best_round(self) -> int:
        """The earliest 1-based round with the lowest held-out error; the last if none is known."""
        return int(np.argmin(self.val_mae)) + 1 if self.val_mae else self.rounds_run

    @property
    def stopped_by_cap(self) -> bool:
        """Whether the round cap is reached before early stopping would trigger."""
        return self.best_round + self.settings.patience > self.settings.round_cap

    @property
    def has_ended(self) -> bool:
        """Whether early stopping or the round cap has ended training."""
        early_stop_round = self.best_round + self.settings.patience
        return self.rounds_run >= min(early_stop_round, self.settings.round_cap)

    def at_best_round(self) -> TreeModel:
        """Return the model truncated to its best round, keeping the full learning curves."""
        return replace(self, trees=self.trees[: self.best_round + 1])

    def column(self) -> Column:
        """Return the prediction column. Null features are treated as 0."""
        return mean_prediction([self])

    def save(self, location: Location) -> None:
        """Write a Parquet file with one row per node and the model metadata in its footer."""
        nodes = Tree(*map(np.concatenate, zip(*self.trees)))
        is_leaf = np.isinf(nodes.threshold)
        columns = {
            "model": pa.repeat(self.name, len(is_leaf)),
            "tree": np.cumsum(nodes.address == 1, dtype=np.int32) - 1,
            **nodes._asdict(),
            "input": pa.array(self.inputs).take(pa.array(nodes.input, mask=is_leaf)),
        }
        metadata = {field.name: getattr(self, field.name) for field in fields(self)}
        footer = json.dumps(
            metadata | {"settings": asdict(self.settings), "trees": None}
        )
        sink = pa.BufferOutputStream()
        pq.write_table(pa.table(columns, metadata={_METADATA_KEY: footer}), sink)
        (location / NODES_FILE).write_bytes(sink.getvalue().to_pybytes())

    @classmethod
    def load(cls, location: Location) -> TreeModel:
        """Load a model written by ``save``."""
        table = pq.ParquetFile(
            pa.BufferReader((location / NODES_FILE).read_bytes())
        ).read()
        metadata = json.loads(table.schema.metadata[_METADATA_KEY])
        feature_indices = pc.index_in(
            table["input"], pa.array(metadata["inputs"])
        ).fill_null(0)
        columns = [
            (feature_indices if name == "input" else table[name]).to_numpy()
            for name in Tree._fields
        ]
        tree_boundaries = np.flatnonzero(table["address"].to_numpy() == 1)[1:]
        trees = list(
            map(Tree, *(np.split(column, tree_boundaries) for column in columns))
        )
        return cls(
            **metadata
            | {"settings": TreeSettings(**metadata["settings"]), "trees": trees}
        )


def mean_prediction(models: Sequence[TreeModel]) -> Column:
    """Return the mean prediction of models that share the same features."""
    forests = list(map(_build_forest, models))
    feature_cols = models[0].inputs

    def boosted_trees(*columns: pa.Array) -> pa.Array:
        matrix = np.stack([column.to_numpy() for column in columns])
        return pa.array(
            sum(_predict_forest(forest, matrix) for forest in forests) / len(forests)
        )

    return F.arrow_udf(boosted_trees, DoubleType())(*zero_filled_columns(feature_cols))


def held_out_prediction(models: Mapping[int, TreeModel], fold: Column) -> Column:
    """Score each row with only its own fold's model, returning null if there is none."""
    forests = {fold_id: _build_forest(model) for fold_id, model in models.items()}
    feature_cols = next(iter(models.values())).inputs

    def boosted_trees(folds: pa.Array, *columns: pa.Array) -> pa.Array:
        return _predict_by_fold(
            forests, folds, np.stack([column.to_numpy() for column in columns])
        )

    return F.arrow_udf(boosted_trees, DoubleType())(
        fold, *zero_filled_columns(feature_cols)
    )


def binned_prediction(
    models: Mapping[int, TreeModel], fold: Column, binned: BinnedRows
) -> Column:
    """Compute ``held_out_prediction`` using only the bins that the models were trained on."""
    forests = {
        fold_id: _build_forest(_to_binned_model(model, binned))
        for fold_id, model in models.items()
    }
    num_features = len(binned.edges)

    def boosted_trees(folds: pa.Array, bins: pa.Array) -> pa.Array:
        bins = bins.cast(pa.binary(num_features))
        bin_ids = np.frombuffer(
            bins.buffers()[1],
            np.uint8,
            len(bins) * num_features,
            bins.offset * num_features,
        )
        return _predict_by_fold(
            forests, folds, bin_ids.reshape(-1, num_features).T.copy()
        )

    return F.arrow_udf(boosted_trees, DoubleType())(fold, BINS)


def _to_binned_model(model: TreeModel, binned: BinnedRows) -> TreeModel:
    """Return the model with splits remapped to binned feature indices and bin index thresholds."""
    feature_keys = [(name, model.settings.bins) for name in model.inputs]
    binned_indices = np.array([list(binned.edges).index(key) for key in feature_keys])
    trees = []
    for tree in model.trees:
        bin_thresholds = np.full(len(tree.address), np.inf)
        for feature_idx, key in enumerate(feature_keys):
            split_mask = (tree.input == feature_idx) & np.isfinite(tree.threshold)
            bin_thresholds[split_mask] = binned.edges[key].searchsorted(
                tree.threshold[split_mask]
            )
        trees.append(
            tree._replace(input=binned_indices[tree.input], threshold=bin_thresholds)
        )
    return replace(model, trees=trees)


def _predict_by_fold(
    forests: Mapping[int, tuple], folds: pa.Array, inputs: np.ndarray
) -> pa.Array:
    folds, predictions = folds.to_numpy(zero_copy_only=False), np.zeros(len(folds))
    for fold_id, forest in forests.items():
        predictions[folds == fold_id] = _predict_forest(
            forest, inputs.compress(folds == fold_id, axis=1)
        )
    return pa.array(predictions, mask=~np.isin(folds, list(forests)))


def _build_forest(model: TreeModel) -> tuple[list[tuple], list[tuple]]:
    """Pack the model's trees into batches, falling back to single trees if any is too deep."""
    if any(tree.address[-1] >= 2 << MAX_TREE_BATCH_DEPTH for tree in model.trees):
        return [], [tree.for_tasks() for tree in model.trees]
    batches = []
    for start in range(0, len(model.trees), TREE_BATCH_SIZE):
        nodes = Tree(
            *map(np.concatenate, zip(*model.trees[start : start + TREE_BATCH_SIZE]))
        )
        batches.append(
            tuple(
                build_tree_batch(
                    nodes.address, nodes.input, nodes.threshold, nodes.value
                )
            )
        )
    return batches, []


@SerializedFunction
def _predict_forest(
    forest: tuple[list[tuple], list[tuple]], inputs: np.ndarray
) -> np.ndarray:
    (batches, trees), totals = forest, np.zeros(inputs.shape[1])
    for batch in batches:
        TreeBatch(*batch).add_predictions(inputs, totals)
    return sum((Tree(*tree).predict(inputs) for tree in trees), totals)
