"""Cross-validated training of staged tasks, and scoring with the resulting fold models.

Each model is trained on all labelled rows outside its fold. Models within a stage are trained
concurrently, and their out-of-fold predictions are materialized before the next stage starts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    LOOKBACK_INDEX_COL,
    FOLD_COL,
    ITEM_COL,
    KEY_COLS,
    LABEL_COL,
    PREDICTIONS_COL,
)
from shelfcast.functions.sql import sql
from shelfcast.models.bins import BINS, BinnedInput, BinnedRows
from shelfcast.models.families import FAMILIES, fit_models, load_model
from shelfcast.models.learner import Model, collect_fold_data
from shelfcast.models.tasks import Stages, Task
from shelfcast.models.trees import (
    NODES_FILE,
    NODES_SCHEMA,
    TreeModel,
    binned_prediction,
    held_out_prediction,
    mean_prediction,
)
from shelfcast.operators.evaluation import block_means
from shelfcast.operators.folds import with_folds
from shelfcast.session import map_concurrently
from shelfcast.settings import Settings
from shelfcast.sources.location import Location
from shelfcast.sources.small_tables import collect_bounded, create_local_dataframe
from shelfcast.sources.stored_table import StoredTable, replace_tables
from shelfcast.sources.workspace import scratch_scope, materialize_and_release

TASK_NO = "task_no"
MAX_TASKS = 100_000

_MANIFEST, _STOPS = "manifest", "stops"
_TASK_SCHEMA = (
    f"{TASK_NO} int, level string, path string, label_name string, folds array<int>, "
    "family string, measure string, time_step int, inputs array<string>, output string, "
    "base_family string, chained_inputs int"
)
_STOPPING_SCHEMA = (
    f"{TASK_NO} int, {FOLD_COL} int, model string, best_round int, rounds_run int, "
    "stopped_by_cap boolean, val_mae double, val_curve array<double>, loss string, rate double, "
    "depth int, bins int, patience int, min_leaf_rows int, input_share double, round_cap int, "
    "max_leaves int, l1 double, l2 double"
)


@dataclass(frozen=True)
class FittedTask:
    """A task and its models, keyed by held-out fold.

    A fold that contains all labelled rows has no model, since its training set would be empty.
    """

    task: Task
    models: Mapping[int, Model]

    def out_of_fold(self) -> Column:
        """Return the prediction of the model that held out the row's fold, or null if none did."""
        if self._has_trees():
            return held_out_prediction(self.models, F.col(FOLD_COL))
        fold_predictions = (
            F.when(F.col(FOLD_COL) == fold, model.column())
            for fold, model in self.models.items()
        )
        return F.coalesce(*fold_predictions)

    def forecast(self) -> Column:
        """Return the mean prediction of all fold models."""
        if self._has_trees():
            return mean_prediction(list(self.models.values()))
        return sum(model.column() for model in self.models.values()) / len(self.models)

    def _has_trees(self) -> bool:
        """Return whether all fold models are tree models.

        Trees are scored in Python, where Spark would evaluate every conditional branch on all rows.
        """
        return all(isinstance(model, TreeModel) for model in self.models.values())


@dataclass(frozen=True)
class ModelSet:
    """Fitted tasks in dependency order."""

    fitted: Sequence[FittedTask]

    @property
    def tasks(self) -> list[Task]:
        """The tasks in scoring order."""
        return [fitted_task.task for fitted_task in self.fitted]

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Add each task's out-of-fold prediction. ``df`` must have the fold column."""
        return self._scored(df, FittedTask.out_of_fold)

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add each task's forecast without a shuffle."""
        return self._scored(df, FittedTask.forecast)

    def _scored(
        self, df: DataFrame, predict_fn: Callable[[FittedTask], Column]
    ) -> DataFrame:
        """Add a prediction column per task.

        Independent tasks share a projection, and therefore a single Python worker.
        """
        pending_cols: dict[str, Column] = {}
        for fitted_task in self.fitted:
            if pending_cols.keys() & fitted_task.task.inputs:
                df = df.withColumns(pending_cols)
                pending_cols = {}
            pending_cols[fitted_task.task.output] = predict_fn(fitted_task)
        return df.withColumns(pending_cols)

    def save(self, location: Location) -> None:
        """Save all models to a new directory, using the same layout as ``cross_validate``."""
        for fitted_task in self.fitted:
            for fold, model in fitted_task.models.items():
                (location / fitted_task.task.model_path(fold)).publish(model.save)
        self.save_manifest(location)

    def save_manifest(self, location: Location) -> None:
        """Write the task manifest and the early stopping statistics of each tree model."""
        tasks_df = _build_task_table(location.spark, self)
        stopping_df = _build_stopping_table(location.spark, self)
        replace_tables(location, {_MANIFEST: tasks_df, _STOPS: stopping_df})

    @classmethod
    def load(cls, location: Location, settings: Settings) -> ModelSet:
        """Load the models listed in the manifest written by ``cross_validate``."""
        manifest_rows = collect_bounded(
            StoredTable(location / _MANIFEST).read(), MAX_TASKS, "tasks"
        )

        def load_task(row: tuple) -> FittedTask:
            _task_no, _level, _path, _label, folds, *task_fields = row
            task = Task(*task_fields)
            return FittedTask(
                task, {k: load_model(location / task.model_path(k)) for k in folds}
            )

        num_threads = settings.parallel_fits
        return cls(
            map_concurrently(
                location.spark, load_task, sorted(manifest_rows), num_threads
            )
        )


@dataclass(frozen=True)
class CrossValidation:
    """The fitted models and the training rows with their folds and out-of-fold predictions."""

    models: ModelSet
    rows: DataFrame

    def pairs(self, keep: Sequence[str] = ()) -> DataFrame:
        """Unpivot to one row per training row and ``task_no``, with its ``label`` and ``preds``."""
        return self.rows.select(*KEY_COLS, FOLD_COL, *keep, self._results())

    def block_pairs(self) -> DataFrame:
        """Average the ``pairs`` by task, item and lookback block in a single shuffle."""
        value_cols = dict.fromkeys(
            name for task in self.models.tasks for name in (task.label, task.output)
        )
        return block_means(self.rows, [], values=list(value_cols)).select(
            ITEM_COL, LOOKBACK_INDEX_COL, self._results()
        )

    def _results(self) -> Column:
        task_structs = [
            sql(
                f"struct({task_no} AS {TASK_NO}, {{0}} AS {LABEL_COL}, {{1}} AS {PREDICTIONS_COL})",
                task.label,
                task.output,
            )
            for task_no, task in enumerate(self.models.tasks)
        ]
        return F.inline(F.array(*task_structs))

    def describe(self, df: DataFrame) -> DataFrame:
        """Join task metadata (level, families, measure, step and inputs) on ``task_no``."""
        tasks_df = _build_task_table(df.sparkSession, self.models)
        # Safe to broadcast: one row per task, so the size depends only on the settings.
        return df.join(F.broadcast(tasks_df), TASK_NO)


def cross_validate(
    df: DataFrame,
    stages: Stages,
    settings: Settings,
    location: Location | None = None,
    keep_inputs: bool = True,
) -> CrossValidation:
    """Fit every task once per fold, stage by stage. Rows without a task's label are only scored.

    If ``location`` is given, models are saved as they are trained, and an interrupted or paused run
    resumes from the saved state. Features are binned once, so a chained stage bins only its new
    features. Raises ``ValueError`` if a label is null in every row.

    Args:
        keep_inputs: Whether the result must retain the feature columns. If False, new tree models
            pass only binned features between stages, at the cost of scanning ``df`` three times.
    """
    bins_only = not keep_inputs and _all_new_tree_models(stages, settings, location)
    fitted_tasks = []
    if bins_only:
        binned = _bin_with_folds(df, stages, settings)
    else:
        binned = BinnedRows(_with_folds(df, stages, settings))
    for stage_no, stage in enumerate(stages, start=1):
        fold_datasets = collect_fold_data(binned.rows, stage, settings.folds)
        binned, models_by_path = fit_models(binned, fold_datasets, settings, location)
        fitted_stage = [
            FittedTask(
                task,
                {
                    d.fold: models_by_path[d.model_path]
                    for d in fold_datasets
                    if d.task is task
                },
            )
            for task in stage
        ]
        if bins_only:
            scored_df = _score_binned_rows(binned, fitted_stage)
        else:
            scored_df = ModelSet(fitted_stage).out_of_fold(binned.rows)
        if stage_no == len(stages):
            scored_df = scored_df.drop(BINS)
        binned = replace(
            binned, rows=materialize_and_release(fold_datasets[0].rows, scored_df)
        )
        fitted_tasks += fitted_stage
    models = ModelSet(fitted_tasks)
    if location is not None:
        models.save_manifest(location)
    return CrossValidation(models, binned.rows)


def train_and_pause(
    df: DataFrame,
    stage: Sequence[Task],
    settings: Settings,
    location: Location,
    max_rounds: int,
) -> None:
    """Train a first stage for up to ``max_rounds`` and save it for ``cross_validate`` to resume."""
    with scratch_scope():
        df = _with_folds(df, [stage], settings)
        fold_datasets = collect_fold_data(df, stage, settings.folds)
        fit_models(
            BinnedRows(df), fold_datasets, settings, location, pause_after=max_rounds
        )


def read_stopping_report(location: Location) -> DataFrame:
    """Read the task, fold, settings and early stopping statistics of each saved tree model."""
    manifest_df = F.broadcast(StoredTable(location / _MANIFEST).read())
    return StoredTable(location / _STOPS).read().join(manifest_df, TASK_NO)


def read_tree_nodes(location: Location) -> DataFrame:
    """Read the nodes of all saved tree models with Spark, without loading the models."""
    model_names_df = StoredTable(location / _STOPS).read().select("model")
    name_rows = collect_bounded(model_names_df, MAX_TASKS, "models")
    paths = [(location / name / NODES_FILE).path for [name] in name_rows]
    return location.spark.read.load(paths, "parquet", NODES_SCHEMA)


def _with_folds(df: DataFrame, stages: Stages, settings: Settings) -> DataFrame:
    """Prune to the keys and the columns the tasks use, assign folds and materialize the result."""
    used_cols = {
        name
        for stage in stages
        for task in stage
        for name in (*task.inputs, task.label)
    }
    unused_cols = set(df.columns).difference(used_cols, KEY_COLS, [LOOKBACK_INDEX_COL])
    with scratch_scope() as materialize:
        return materialize(with_folds(df.drop(*unused_cols), settings.folds))


def _all_new_tree_models(
    stages: Stages, settings: Settings, location: Location | None
) -> bool:
    """Return whether all models are tree models that will be trained from scratch.

    Only these are guaranteed to split on the current bin edges; saved models may use other edges.
    """
    families = {task.family for stage in stages for task in stage}
    all_trees = families <= settings.trees.keys() - FAMILIES.keys()
    return all_trees and (location is None or not location.exists())


def _bin_with_folds(df: DataFrame, stages: Stages, settings: Settings) -> BinnedRows:
    """Prepare the data like ``_with_folds``, but replace feature values with their bins."""
    tasks = [task for stage in stages for task in stage]
    output_cols = {task.output for task in tasks}
    features = (
        BinnedInput(name, settings.trees[t.family].bins)
        for t in tasks
        for name in t.inputs
    )
    binned = BinnedRows(df).covering(
        feature for feature in features if feature.column not in output_cols
    )
    unused_cols = set(df.columns).difference(
        (task.label for task in tasks), KEY_COLS, [LOOKBACK_INDEX_COL]
    )
    with scratch_scope() as materialize:
        return replace(
            binned,
            rows=materialize(
                with_folds(binned.rows.drop(*unused_cols), settings.folds)
            ),
        )


def _score_binned_rows(binned: BinnedRows, stage: Sequence[FittedTask]) -> DataFrame:
    predictions = {
        fitted.task.output: binned_prediction(fitted.models, F.col(FOLD_COL), binned)
        for fitted in stage
    }
    return binned.rows.withColumns(predictions)


def _build_task_table(spark: SparkSession, models: ModelSet) -> DataFrame:
    rows = [
        (
            task_no,
            task.level,
            task.path,
            task.label,
            list(fitted_task.models),
            *astuple(task),
        )
        for task_no, (task, fitted_task) in enumerate(zip(models.tasks, models.fitted))
    ]
    return create_local_dataframe(spark, rows, _TASK_SCHEMA)


def _build_stopping_table(spark: SparkSession, models: ModelSet) -> DataFrame:
    rows = [
        (
            task_no,
            fold,
            model.name,
            model.best_round,
            model.rounds_run,
            model.stopped_by_cap,
        )
        + (min(model.val_mae, default=None), model.val_mae, *astuple(model.settings))
        for task_no, fitted_task in enumerate(models.fitted)
        for fold, model in fitted_task.models.items()
        if isinstance(model, TreeModel)
    ]
    return create_local_dataframe(spark, rows, _STOPPING_SCHEMA)
