"""Single-pass computation of means and covariances for many columns."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shelfcast.functions.sql import apply_template
from shelfcast.functions.values import ZERO_IF_NULL

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row count, column means and co-moments (sums of products of deviations from the means).
_Moments = tuple[int, np.ndarray, np.ndarray]
_SCHEMA = "size bigint, means array<double>, products array<double>"


def means_and_covariances(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and population covariances, treating nulls as 0. Empty input returns zeros."""
    num_cols = len(columns)
    partials = (
        df.select(apply_template(ZERO_IF_NULL, columns))
        .mapInArrow(_partition_moments, _SCHEMA)
        .collect()
    )
    if not partials:
        return np.zeros(num_cols), np.zeros((num_cols, num_cols))
    count, means, comoments = reduce(
        _merge_moments, (tuple(map(np.array, row)) for row in partials)
    )
    return means, comoments.reshape(num_cols, num_cols) / count


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partials = map(_batch_moments, filter(len, batches))
    if first := next(partials, None):
        count, means, comoments = reduce(_merge_moments, partials, first)
        yield pa.record_batch(
            {"size": [count], "means": [means], "products": [comoments]}
        )


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    """Compute moments, shifting by the first row so constant columns have exactly zero variance."""
    values = np.stack([column.to_numpy() for column in batch.columns])
    with np.errstate(all="ignore"):
        deviations = values - values[:, :1]
        shifted_means = deviations.mean(axis=1)
        deviations -= shifted_means[:, None]
        return (
            len(batch),
            values[:, 0] + shifted_means,
            (deviations @ deviations.T).ravel(),
        )


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    with np.errstate(all="ignore"):
        count = first[0] + second[0]
        delta = second[1] - first[1]
        mean_shift = delta * (second[0] / count)
        correction = np.outer(delta, mean_shift).ravel() * first[0]
        return count, first[1] + mean_shift, first[2] + second[2] + correction
