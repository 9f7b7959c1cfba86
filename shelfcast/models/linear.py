"""Least squares regression without an intercept.

Spark aggregates the cross products for all labels and folds in a single pass. This leaves a linear
system with one equation per feature to solve on the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.columns import FOLD_COL
from shelfcast.functions.sql import apply_template_as_array, sql
from shelfcast.functions.values import ZERO_IF_NULL, weighted_sum
from shelfcast.models.learner import FoldData
from shelfcast.operators.joins import join_lookup
from shelfcast.settings import Settings
from shelfcast.sources.location import Location

MODEL_FILE = "linear.json"

# Eigenvalues at or below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-13

# Ridge penalty on a chained feature, as a fraction of that feature's sum of squares. A linear
# prediction is collinear with the other features except for the differences between its fold
# models. Without the penalty, the next step overfits those differences and generalizes poorly to
# the held-out fold.
CHAIN_PENALTY = 0.1


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coefficient per feature column. Null features are treated as 0."""

    coefficients: dict[str, float]
    train_rows: int = 0

    @classmethod
    def mean_of(cls, models: Sequence[LinearModel]) -> LinearModel:
        """Average the models' coefficients, which is equivalent to averaging their predictions."""
        feature_cols = models[0].coefficients
        return cls(
            {
                c: sum(model.coefficients[c] for model in models) / len(models)
                for c in feature_cols
            }
        )

    def column(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        return weighted_sum(self.coefficients)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as a column."""
        return df.withColumn(output_col, self.column())

    def save(self, location: Location) -> None:
        """Write the model to a new directory."""
        (location / MODEL_FILE).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, location: Location) -> LinearModel:
        """Load a model written by ``save``."""
        return cls(**json.loads((location / MODEL_FILE).read_text()))


@dataclass(frozen=True)
class LeastSquares:
    """Learner for the linear model family, for use in an ensemble."""

    def fit(self, fold_data: FoldData, settings: Settings) -> LinearModel:
        """Fit on the training set; the held-out rows are not used."""
        task = fold_data.task
        return fit_least_squares(
            fold_data.train, task.inputs, task.label, task.chained_inputs
        )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, num_chained: int = 0
) -> LinearModel:
    """Fit a model on the rows where ``label_col`` is not null.

    ``CHAIN_PENALTY`` applies only to the last ``num_chained`` features.
    """
    cross_products = _cross_products(df, feature_cols, [label_col], by=[]).collect()
    return _solve(cross_products, feature_cols, [label_col], num_chained)[label_col]


def fit_fold_models(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_cols: Sequence[str],
    num_folds: int,
) -> dict[str, list[LinearModel]]:
    """Fit one model per label and fold on the fully labelled rows of the other folds."""
    cross_products = _cross_products(
        df, feature_cols, label_cols, by=[FOLD_COL]
    ).collect()
    models_by_fold = [
        _solve(
            [row for row in cross_products if row[FOLD_COL] != fold],
            feature_cols,
            label_cols,
        )
        for fold in range(num_folds)
    ]
    return {label: [models[label] for models in models_by_fold] for label in label_cols}


def with_out_of_fold_slope(
    df: DataFrame, x_col: str, y_col: str, by: Sequence[str]
) -> DataFrame:
    """Add the out-of-fold ``slope`` of ``y_col`` on ``x_col`` per group, or 0 if undefined.

    The number of groups is unbounded, so these models are never collected to the driver.
    """
    window = Window.partitionBy(*by).orderBy(FOLD_COL)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    xy, xx = (
        F.zeroifnull(F.sum(name).over(preceding))
        + F.zeroifnull(F.sum(name).over(following))
        for name in ("xy", "xx")
    )
    slopes_df = (
        df.groupBy(*by, FOLD_COL)
        .agg(
            sql("sum({0} * {1}) AS xy", x_col, y_col),
            sql("sum({0} * {0}) AS xx", x_col),
        )
        .select(*by, FOLD_COL, F.zeroifnull(F.try_divide(xy, xx)).alias("slope"))
    )
    return join_lookup(df, slopes_df, [*by, FOLD_COL]).select(*df.columns, "slope")


def _cross_products(
    df: DataFrame, feature_cols: Sequence[str], label_cols: Sequence[str], by: list[str]
) -> DataFrame:
    """Aggregate each feature's cross products with every feature and label.

    Returns one row per group and ``input``, with the row count (``rows``) and products (``sums``).
    """
    sums = apply_template_as_array(
        f"sum(_value * {ZERO_IF_NULL})", [*feature_cols, *label_cols]
    )
    return (
        df.dropna(subset=list(label_cols))
        .select(
            "*",
            F.posexplode(apply_template_as_array(ZERO_IF_NULL, feature_cols)).alias(
                "input", "_value"
            ),
        )
        .groupBy(*by, "input")
        .agg(F.count("*").alias("rows"), sums.alias("sums"))
    )


def _solve(
    cross_products: list[Row],
    feature_cols: Sequence[str],
    label_cols: Sequence[str],
    num_chained: int = 0,
) -> dict[str, LinearModel]:
    sums = np.zeros((len(feature_cols), len(feature_cols) + len(label_cols)))
    for row in sorted(cross_products):
        sums[row["input"]] += row["sums"]
    gram, moments = np.hsplit(sums, [len(feature_cols)])
    chained_idx = np.arange(len(feature_cols) - num_chained, len(feature_cols))
    gram[chained_idx, chained_idx] *= 1 + CHAIN_PENALTY
    solutions = _min_norm_solution(gram, moments).T.tolist()
    train_rows = sum(row["rows"] for row in cross_products if row["input"] == 0)
    return {
        label: LinearModel(dict(zip(feature_cols, solution)), train_rows)
        for label, solution in zip(label_cols, solutions)
    }


def _min_norm_solution(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations.

    Rank is determined on normalized features, so a large-scale feature cannot mask a small one.
    """
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    eigenvectors /= norms[:, None]
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max()
    basis = eigenvectors[:, is_nonzero]
    solution = (basis / eigenvalues[is_nonzero]) @ (basis.T @ moments)
    null_space, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero])
    return solution - null_space @ (null_space.T @ solution)
