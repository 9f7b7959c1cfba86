"""Per-row prediction errors. Any function with the same signature can be used as a metric."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ErrorMetric = Callable[[Column, Column], Column]


def absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute difference between the actual and predicted values."""
    return F.abs(actual - predicted)


def squared_error(actual: Column, predicted: Column) -> Column:
    """Return the squared difference, which penalises large errors more heavily."""
    return (actual - predicted) * (actual - predicted)


def shortfall(actual: Column, predicted: Column) -> Column:
    """Return the unmet demand: actual minus predicted, floored at 0."""
    return F.greatest(actual - predicted, F.lit(0.0))
