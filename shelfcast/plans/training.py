"""Training job: cross-validate the stack, blend its predictions and report out-of-fold errors."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    LOOKBACK_INDEX_COL,
    FAMILY_COL,
    FOLD_COL,
    MEASURE_COL,
    TIME_STEP_COL,
)
from shelfcast.functions.errors import ErrorMetric, absolute_error
from shelfcast.models.crossval import (
    TASK_NO,
    CrossValidation,
    ModelSet,
    cross_validate,
    read_tree_nodes,
    read_stopping_report,
)
from shelfcast.models.ensemble import BLEND, Ensemble
from shelfcast.models.leaves import leaves_with_conditions
from shelfcast.models.tasks import stack_stages
from shelfcast.operators.evaluation import (
    mean_errors,
    median_baselines,
    with_pooled_error,
)
from shelfcast.plans.preparation import TrainingSet
from shelfcast.settings import Settings
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable, replace_tables

log = logging.getLogger(__name__)

MODELS = "models"

_BASELINES = "median_baselines"

# Written after all models and reports, so it also serves as the job's completion marker.
_SUMMARY = "training.json"


@dataclass(frozen=True)
class TrainedStack:
    """A trained ensemble and its cross-validation results."""

    ensemble: Ensemble
    validation: CrossValidation

    def out_of_fold(self) -> DataFrame:
        """Return the training rows with each member's out-of-fold predictions and their blend."""
        return self.ensemble.with_blend(self.validation.rows)


def train_stack(
    training: TrainingSet, model_location: Location | None = None
) -> TrainedStack:
    """Train all base and meta models, saving them if ``model_location`` is given."""
    return train_stack_on_panel(
        training.rows, training.state.inputs, training.state.settings, model_location
    )


def train_stack_on_panel(
    panel_df: DataFrame,
    input_cols: Sequence[str],
    settings: Settings,
    model_location: Location | None = None,
) -> TrainedStack:
    """Train the stack like ``train_stack``, on any panel with ``input_cols`` and the labels."""
    cv_result = cross_validate(
        panel_df, stack_stages(input_cols, settings), settings, model_location
    )
    ensemble = Ensemble(cv_result.models, settings)
    error = absolute_error(F.col(settings.demand_label), F.col(BLEND))
    blended_mae = ensemble.with_blend(cv_result.rows).agg(F.avg(error)).first()[0]
    log.info("out-of-fold mean absolute error of the blend: %s", blended_mae)
    return TrainedStack(replace(ensemble, blended_mae=blended_mae), cv_result)


def write_error_reports(
    cv_result: CrossValidation, location: Location, metric: ErrorMetric = absolute_error
) -> None:
    """Write each task's error per fold and per step, plus the error pooled across steps.

    If the rows are grouped into lookback blocks, per-step errors are computed on the block means.
    """
    pairs_df = cv_result.pairs()
    metrics = {metric.__name__: metric}
    fold_errors_df = mean_errors(pairs_df, [TASK_NO, FOLD_COL], metrics)
    scored_df = (
        cv_result.block_pairs()
        if LOOKBACK_INDEX_COL in cv_result.rows.columns
        else pairs_df
    )
    step_errors_df = cv_result.describe(mean_errors(scored_df, [TASK_NO], metrics))
    chain_keys = [FAMILY_COL, "base_family", MEASURE_COL]
    reports = {
        "fold_errors": cv_result.describe(fold_errors_df),
        "step_errors": with_pooled_error(
            step_errors_df, chain_keys, "mean_error", "pooled_error"
        ),
    }
    replace_tables(location, reports)


def run_training(
    training: TrainingSet, location: Location, metric: ErrorMetric = absolute_error
) -> TrainedStack:
    """Train the stack and save its models and error reports. Saved models are not refitted."""
    stack = train_stack(training, location / MODELS)
    write_error_reports(stack.validation, location, metric)
    settings = training.state.settings
    baselines_df = median_baselines(
        stack.validation.rows, settings.label_columns, settings.folds
    )
    StoredTable(location / _BASELINES).replace(baselines_df)
    if not is_trained(location):
        _mark_trained(stack.ensemble, location)
    return stack


def save_ensemble(ensemble: Ensemble, location: Location) -> None:
    """Save an ensemble trained without a location so that ``load_ensemble`` can read it."""
    ensemble.models.save(location / MODELS)
    _mark_trained(ensemble, location)


def is_trained(location: Location) -> bool:
    """Return whether ``run_training`` has completed at ``location``."""
    return (location / _SUMMARY).exists()


def read_blended_mae(location: Location) -> float | None:
    """Read the out-of-fold MAE of the saved ensemble's blend."""
    return json.loads((location / _SUMMARY).read_text())["blended_mae"]


def load_ensemble(location: Location, settings: Settings) -> Ensemble:
    """Load the ensemble saved by ``run_training``."""
    blended_mae = read_blended_mae(location)
    return Ensemble(ModelSet.load(location / MODELS, settings), settings, blended_mae)


def build_model_report(location: Location) -> DataFrame:
    """Return one row per tree model saved by ``run_training``, without loading any models.

    Each row has the model's ensemble ``member``, hyperparameters, early stopping results and
    validation error, plus the error of a baseline that always predicts the median training label.
    """
    baselines_df = StoredTable(location / _BASELINES).read()
    return _read_member_summaries(location).join(baselines_df, ["label_name", FOLD_COL])


def export_leaves(location: Location, output: Location) -> DataFrame:
    """Write every leaf of the tree models saved by ``run_training`` to a table and return it.

    A model's prediction is the sum, over its trees, of the ``value`` of the one leaf whose
    ``conditions`` a row meets. Inputs named ``<measure>_preds_<step>`` are the predictions of the
    member's base family.
    """
    prefix = F.concat(F.coalesce("base_family", FAMILY_COL), F.lit("_")).alias("prefix")
    model_keys = ["member", MEASURE_COL, TIME_STEP_COL, FOLD_COL]
    # Safe to broadcast: one row per model, so the size depends only on the settings.
    models_df = F.broadcast(
        _read_member_summaries(location).select("model", *model_keys, prefix)
    )
    is_prediction = F.startswith("input", "prefix") & F.col("input").rlike(
        r"_preds_\d+$"
    )
    unprefixed_input = F.when(is_prediction, F.substr("input", F.length("prefix") + 1))
    nodes_df = read_tree_nodes(location / MODELS).join(models_df, "model")
    leaves_df = leaves_with_conditions(
        nodes_df.withColumn("input", F.coalesce(unprefixed_input, "input"))
    )
    columns = *model_keys, "tree", "leaf", "conditions", "train_rows", "value"
    return StoredTable(output).replace(
        leaves_df.join(models_df, "model").select(*columns)
    )


def _mark_trained(ensemble: Ensemble, location: Location) -> None:
    (location / _SUMMARY).write_text(json.dumps({"blended_mae": ensemble.blended_mae}))


def _read_member_summaries(location: Location) -> DataFrame:
    member = F.concat_ws("_", "level", "base_family", FAMILY_COL)
    return read_stopping_report(location / MODELS).withColumn("member", member)
