"""Learner and model interfaces, and the per-fold data used in cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame

from shelfcast.columns import FOLD_COL
from shelfcast.functions.sql import apply_template
from shelfcast.models.tasks import Task
from shelfcast.operators.folds import split_fold
from shelfcast.settings import Settings
from shelfcast.sources.location import Location


@dataclass(frozen=True)
class FoldData:
    """Data for one task and held-out fold, with its labelled training and held-out row counts."""

    task: Task
    fold: int
    rows: DataFrame
    train_rows: int
    held_out_rows: int

    @property
    def train(self) -> DataFrame:
        """The training set: all labelled rows outside the held-out fold."""
        return split_fold(self.rows.dropna(subset=self.task.label), self.fold)[0]

    @property
    def model_path(self) -> str:
        """The model's path, relative to the root model directory."""
        return self.task.model_path(self.fold)


def collect_fold_data(
    df: DataFrame, tasks: Sequence[Task], num_folds: int
) -> list[FoldData]:
    """Return a ``FoldData`` for each task and fold with a non-empty training set.

    Row counts are computed in a single pass. Raises ``ValueError`` if a label is null in every row.
    """
    label_cols = sorted({task.label for task in tasks})
    label_counts = (
        df.groupBy(FOLD_COL).agg(*apply_template("count({0})", label_cols)).collect()
    )
    fold_datasets = []
    for task in tasks:
        fold_counts = dict.fromkeys(range(num_folds), 0) | {
            row[FOLD_COL]: row[task.label] for row in label_counts
        }
        total = sum(fold_counts.values())
        if not total:
            raise ValueError(f"no row has the label {task.label}")
        fold_datasets += [
            FoldData(task, k, df, total - n, n)
            for k, n in fold_counts.items()
            if n < total
        ]
    return fold_datasets


class Model(Protocol):
    """A fitted regression model."""

    def column(self) -> Column:
        """Return the prediction as an expression over the model's feature columns."""

    def save(self, location: Location) -> None:
        """Write the model to a new directory."""


class Learner(Protocol):
    """A model family whose models are fitted independently, unlike boosted tree models."""

    def fit(self, fold_data: FoldData, settings: Settings) -> Model:
        """Fit a model on the training set, which is guaranteed to be non-empty."""
