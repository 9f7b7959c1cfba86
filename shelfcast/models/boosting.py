"""Gradient boosting for many models at once, each with early stopping on its validation MAE.

All models in a stage train in lockstep. For each level of their current trees, a single Spark job
sums the residuals by model, node, input and bin. The number of passes over the data therefore
depends on the rounds and tree depth, but not on the number of families, measures and folds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from threading import Lock

import numpy as np

from shelfcast.models import summaries
from shelfcast.models.bins import BinnedInput, BinnedRows
from shelfcast.models.blocks import BlockCache
from shelfcast.models.growth import TreeGrower, Passes, Result, with_median_leaves
from shelfcast.models.learner import FoldData
from shelfcast.models.trees import Tree, TreeModel
from shelfcast.settings import Settings

# The initial tree has no shrinkage, so its leaves need this many rows to be robust to bulk orders.
START_LEAF_ROWS = 10

# Concurrent stages select splits one at a time, while their Spark jobs still overlap. Otherwise
# their threads would contend for the GIL on each of many short NumPy calls.
_SPLIT_SELECTION_LOCK = Lock()


def untrained_model(data: FoldData, settings: Settings) -> TreeModel:
    """Create an empty model for the task's tree family."""
    task = data.task
    tree_settings = settings.trees[data.task.family]
    effective_settings = replace(
        tree_settings, round_cap=tree_settings.round_cap or settings.round_cap
    )
    return TreeModel(
        data.model_path,
        task.inputs,
        effective_settings,
        data.train_rows,
        data.held_out_rows,
    )


def binned_inputs(model: TreeModel) -> list[BinnedInput]:
    """Return the binning spec for each of the model's inputs."""
    return [BinnedInput(name, model.settings.bins) for name in model.inputs]


def boost(
    binned: BinnedRows,
    fold_models: Sequence[tuple[FoldData, TreeModel]],
    settings: Settings,
    on_round: Callable[[TreeModel], None],
    pause_after: float = math.inf,
) -> list[TreeModel]:
    """Train each model until it finishes or has run ``pause_after`` rounds.

    Models may be untrained or paused. Training resumes from the existing trees' predictions, and
    pausing does not affect the final model. ``on_round`` is called with each model after each of
    its rounds.
    """
    labels = sorted({data.task.label for data, _ in fold_models})
    input_indices = {spec: i for i, spec in enumerate(binned.edges)}
    views = [
        (
            [input_indices[spec] for spec in binned_inputs(model)],
            labels.index(data.task.label),
            data.fold,
        )
        for data, model in fold_models
    ]
    predictions = [model.column() if model.trees else None for _, model in fold_models]
    with BlockCache(
        binned.rows, labels, views, predictions, settings.partition_rows
    ) as blocks:
        label_stats = blocks.summarize(
            dict.fromkeys(range(len(fold_models)), [summaries.label_magnitude_stats()])
        )
        runs = [
            _TrainingRun(model, binned, *label_stats[i], settings.seed)
            for i, (_, model) in enumerate(fold_models)
        ]
        active = range(len(runs))
        while active:
            new_trees = _run_in_lockstep(
                blocks, {i: runs[i].next_tree(on_round, pause_after) for i in active}
            )
            active = {
                model_id: tree
                for model_id, tree in new_trees.items()
                if tree is not None
            }
            blocks.add(active)
    return [run.model for run in runs]


def _run_in_lockstep(
    blocks: BlockCache, generators: Mapping[int, Passes[Result]]
) -> dict[int, Result]:
    """Run all models' generators to completion, batching each pass into a single Spark job."""
    results, responses = {}, dict.fromkeys(generators)
    while responses:
        requests = {}
        with _SPLIT_SELECTION_LOCK:
            for model_id, response in responses.items():
                try:
                    requests[model_id] = generators[model_id].send(response)
                except StopIteration as stop:
                    results[model_id] = stop.value
        responses = blocks.summarize(requests) if requests else {}
    return results


class _TrainingRun:
    """Training state for a single model.

    The initial tree is fitted to the labels without shrinkage. With squared loss, its leaves hold
    means. With absolute loss, it splits on the labels' cube roots to dampen bulk orders, and its
    leaves hold medians. Later trees split on the residuals, or on their signs for absolute loss.
    """

    def __init__(
        self, model: TreeModel, binned: BinnedRows, label_stats: np.ndarray, seed: int
    ) -> None:
        self.model, self._seed = model, seed
        edges = [np.append(binned.edges[spec], np.inf) for spec in binned_inputs(model)]
        self._edges = np.concatenate(edges)
        self._starts = np.cumsum([0, *map(len, edges)])
        num_rows = model.train_rows + model.held_out_rows
        self._unit = summaries.choose_quantization_unit(label_stats, num_rows)
        # Only speculate on splits from the previous tree when sums are exact. Rounded sums would
        # depend on the nodes they were grouped by, and therefore on the speculated splits.
        self._guesses = self._unit == summaries.exact_quantization_unit(
            label_stats, num_rows
        )
        self._previous = None

    def next_tree(
        self, on_round: Callable[[TreeModel], None], pause_after: float
    ) -> Passes[Tree | None]:
        """Evaluate the latest round, then grow another tree unless training ends or pauses."""
        grower = self._grower()
        if len(self.model.trees) > self.model.rounds_run + 1:
            histograms, errors = yield [
                grower.first_histograms(),
                summaries.errors(self._unit),
            ]
            self._record(*errors.tolist())
            on_round(self.model)
        else:
            [histograms] = yield [grower.first_histograms()]
        if self.model.has_ended or self.model.rounds_run >= pause_after:
            return None
        tree = yield from grower.grow(histograms)
        self._previous = tree if self._guesses else None
        if self.model.settings.loss == "absolute":
            tree = yield from with_median_leaves(tree, self._unit)
        if self.model.trees:
            tree = tree._replace(value=self.model.settings.rate * tree.value)
        self.model = replace(
            self.model, trees=[*self.model.trees, self._unbinned(tree)]
        )
        return tree

    def _grower(self) -> TreeGrower:
        tree_settings = self.model.settings
        num_trees = len(self.model.trees)
        power = 1.0 if tree_settings.loss == "squared" else 0.0 if num_trees else 1 / 3
        if not num_trees:
            min_leaf_rows = max(tree_settings.min_leaf_rows, START_LEAF_ROWS)
            tree_settings = replace(
                tree_settings, min_leaf_rows=min_leaf_rows, l1=0.0, l2=0.0
            )
        rng = np.random.default_rng([self._seed, num_trees])
        return TreeGrower(
            tree_settings, self._starts, power, self._unit, rng, self._previous
        )

    def _record(self, squared_error_sum: float, abs_error_sum: float) -> None:
        model = self.model
        train_mse = [*model.train_mse, squared_error_sum / model.train_rows]
        val_mae = (
            [*model.val_mae, abs_error_sum / model.held_out_rows]
            if model.held_out_rows
            else []
        )
        self.model = replace(model, train_mse=train_mse, val_mae=val_mae)

    def _unbinned(self, tree: Tree) -> Tree:
        """Convert the tree's thresholds from bin IDs to bin edges. The last edge is infinite."""
        edge_indices = np.minimum(
            self._starts[tree.input] + tree.threshold, len(self._edges) - 1
        )
        return tree._replace(threshold=self._edges[edge_indices.astype(int)])
