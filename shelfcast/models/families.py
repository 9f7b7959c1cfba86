"""Fit a stage's models across all model families, resuming from saved models and snapshots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from shelfcast.models.bins import BinnedRows
from shelfcast.models.boosting import binned_inputs, boost, untrained_model
from shelfcast.models.learner import FoldData, Learner, Model
from shelfcast.models.linear import MODEL_FILE, LeastSquares, LinearModel
from shelfcast.models.trees import NODES_FILE, TreeModel
from shelfcast.session import map_concurrently
from shelfcast.settings import Settings
from shelfcast.sources.location import Location

# Model families that need no settings. Boosted tree families are defined in ``Settings.trees``.
FAMILIES: dict[str, Learner] = {"linear": LeastSquares()}

# Directory for snapshots of partially trained tree models.
SNAPSHOTS = "snapshots"


def fit_models(
    binned: BinnedRows,
    fold_datasets: Sequence[FoldData],
    settings: Settings,
    location: Location | None,
    pause_after: float = math.inf,
) -> tuple[BinnedRows, dict[str, Model]]:
    """Fit the models and return the rows with any new bins, plus the finished models by path.

    If ``location`` is given, each model is saved as soon as it finishes training. Tree models are
    also snapshotted every ``snapshot_rounds`` rounds and at ``pause_after``. Saved progress is
    reused rather than retrained.
    """
    known_families = {*FAMILIES, *settings.trees}
    if (
        unknown_families := {fold_data.task.family for fold_data in fold_datasets}
        - known_families
    ):
        raise ValueError(
            f"unknown family {min(unknown_families)!r}; choose among {sorted(known_families)}"
        )
    finished_models: dict[str, Model] = {}

    def finalize_model(path: str, model: Model) -> None:
        finished_models[path] = model
        if location is not None:
            (location / path).publish(model.save)

    def load_or_fit_standalone(fold_data: FoldData) -> None:
        if location is not None and (location / fold_data.model_path).exists():
            finished_models[fold_data.model_path] = load_model(
                location / fold_data.model_path
            )
        elif fold_data.task.family in FAMILIES:
            finalize_model(
                fold_data.model_path,
                FAMILIES[fold_data.task.family].fit(fold_data, settings),
            )

    def on_round(model: TreeModel) -> None:
        snapshot_due = (
            model.rounds_run == pause_after
            or model.rounds_run % settings.snapshot_rounds == 0
        )
        if model.has_ended:
            finalize_model(model.name, model.at_best_round())
        elif snapshot_due and location is not None:
            (location / SNAPSHOTS / model.name / f"{model.rounds_run:09d}").publish(
                model.save
            )

    map_concurrently(
        binned.rows.sparkSession,
        load_or_fit_standalone,
        fold_datasets,
        settings.parallel_fits,
    )
    pending_fits = [
        (
            fold_data,
            _load_latest_snapshot(location, fold_data)
            or untrained_model(fold_data, settings),
        )
        for fold_data in fold_datasets
        if fold_data.model_path not in finished_models
    ]
    if pending_fits:
        binned = binned.covering(
            feature for _, model in pending_fits for feature in binned_inputs(model)
        )
        boost(binned, pending_fits, settings, on_round, pause_after)
    return binned, finished_models


def load_model(location: Location) -> Model:
    """Load a saved model of any family."""
    if (location / MODEL_FILE).exists():
        return LinearModel.load(location)
    return TreeModel.load(location)


def _load_latest_snapshot(
    location: Location | None, fold_data: FoldData
) -> TreeModel | None:
    if location is None:
        return None
    snapshot_dir = location / SNAPSHOTS / fold_data.model_path
    saved_rounds = [
        name for name in snapshot_dir.folders_holding(NODES_FILE) if name.isdigit()
    ]
    return TreeModel.load(snapshot_dir / saved_rounds[-1]) if saved_rounds else None
