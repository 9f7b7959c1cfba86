"""Feature selection by principal component analysis (PCA).

Each leading component selects the original feature with the largest absolute loading. The data is
never projected, so the model inputs remain interpretable to planners.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.sql import sql
from shelfcast.functions.values import ZERO_IF_NULL
from shelfcast.operators.moments import means_and_covariances

# Tolerances: smaller standard deviations count as constant, smaller shares and differences as zero.
CONSTANT_DEVIATION = 1e-12
NOISE = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Standardizes features by mean and population standard deviation, treating nulls as 0."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute the mean and standard deviation of all features in one pass."""
        means, covariances = means_and_covariances(df, features)
        stddevs = np.sqrt(covariances.diagonal())
        return cls(dict(zip(features, zip(means.tolist(), stddevs.tolist()))))

    def varies(self, feature: str) -> bool:
        """Return whether the feature is non-constant."""
        return self.moments[feature][1] >= CONSTANT_DEVIATION

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the ``keep`` columns and each feature's z-score as ``z_<name>`` (0 if constant)."""
        return df.select(*keep, *map(self._score, self.moments))

    def _score(self, feature: str) -> Column:
        mean, stddev = self.moments[feature]
        z_score = f"({ZERO_IF_NULL} - double('{mean!r}')) / double('{stddev!r}')"
        return sql(
            (z_score if self.varies(feature) else "0D") + " AS {1}",
            feature,
            f"z_{feature}",
        )


class VarianceShare(NamedTuple):
    """A component's individual and cumulative explained variance ratio."""

    component: int
    variance_share: float
    cumulative_share: float


class FeatureCandidate(NamedTuple):
    """A component's top-loading feature; ``first_pick`` is true if no earlier one selected it."""

    component: int
    feature: str
    abs_loading: float
    first_pick: bool


@dataclass(frozen=True)
class Components:
    """Principal components by descending variance; ``loadings`` has one column per component."""

    features: Sequence[str]
    shares: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Components:
        """Eigendecompose the features' correlation matrix. Safe to call concurrently."""
        _, covariances = means_and_covariances(df, features)
        stddevs = np.sqrt(covariances.diagonal())
        non_constant = np.isfinite(stddevs) & (stddevs >= CONSTANT_DEVIATION)
        if not non_constant.any():
            return cls(features, np.zeros(len(features)), np.eye(len(features)))
        correlations = np.zeros_like(covariances)
        submatrix_index = np.ix_(non_constant, non_constant)
        correlations[submatrix_index] = covariances[submatrix_index] / np.outer(
            stddevs[non_constant], stddevs[non_constant]
        )
        eigenvalues, loadings = np.linalg.eigh(correlations)
        variances = eigenvalues[::-1].clip(0)
        return cls(features, variances / variances.sum(), loadings[:, ::-1])

    def explained_variance(self) -> list[VarianceShare]:
        """Return the explained variance ratio of each component, numbered from 1."""
        shares = np.where(self.shares < NOISE, 0.0, self.shares)
        pairs = zip(shares.tolist(), np.minimum(shares.cumsum(), 1.0).tolist())
        return [
            VarianceShare(component, *pair)
            for component, pair in enumerate(pairs, start=1)
        ]

    def nominations(self, num_components: int) -> list[FeatureCandidate]:
        """Return each leading component's top-loading feature, breaking ties by feature order."""
        candidates: list[FeatureCandidate] = []
        for component, abs_loadings in enumerate(
            np.abs(self.loadings.T[:num_components]), start=1
        ):
            index = np.flatnonzero(abs_loadings >= abs_loadings.max() - NOISE)[0]
            feature = self.features[index]
            first_pick = all(candidate.feature != feature for candidate in candidates)
            candidates.append(
                FeatureCandidate(
                    component, feature, float(abs_loadings[index]), first_pick
                )
            )
        return candidates
