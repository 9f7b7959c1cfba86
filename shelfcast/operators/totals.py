"""Sums and counts of measures. Unlike means, they can be updated incrementally as reports arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import KEY_COLS
from shelfcast.functions.values import finite_or_null
from shelfcast.operators.cleaning import valid_rows


def total_columns(measures: Sequence[str]) -> list[str]:
    """Return the sum and count column names for each measure."""
    return [
        f"{measure}_{suffix}" for measure in measures for suffix in ("sum", "count")
    ]


def aggregate_totals(
    df: DataFrame, measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum and count each measure's finite values per item and period, in batch or streaming."""
    aggs = [
        agg_fn(finite_or_null(measure))
        for measure in measures
        for agg_fn in (F.sum, F.count)
    ]
    aliased_aggs = [agg.alias(name) for agg, name in zip(aggs, total_columns(measures))]
    return valid_rows(df).groupBy(KEY_COLS).agg(*aliased_aggs, *extra_aggs)


def add_totals(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = KEY_COLS
) -> DataFrame:
    """Sum two tables of totals by key."""
    sum_exprs = [F.sum(name).alias(name) for name in left.columns if name not in keys]
    return left.unionByName(right).groupBy(*keys).agg(*sum_exprs)


def totals_to_means(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Convert sums and counts to a panel of means, followed by any extra columns."""
    mean_exprs = [F.try_divide(f"{m}_sum", f"{m}_count").alias(m) for m in measures]
    extra_cols = totals.drop(*KEY_COLS, *total_columns(measures)).columns
    return totals.select(*KEY_COLS, *mean_exprs, *extra_cols)
