"""Queries that build cross-validation folds and backtest windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import KEY_COLS
from shelfcast.operators.cleaning import valid_rows
from shelfcast.operators.folds import describe_folds, with_folds
from shelfcast.operators.panel import aggregate_panel
from shelfcast.operators.spine import Spine
from shelfcast.operators.splits import SPLIT, WalkForward
from shelfcast.queries.presets import STANDARD
from shelfcast.sources.tables import SALES_HISTORY, read_table


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's fold, with the fold's training and validation panel row counts."""
    keys_df = (
        valid_rows(read_table(spark, data_dir, SALES_HISTORY))
        .select(KEY_COLS)
        .distinct()
    )
    return describe_folds(with_folds(keys_df, STANDARD.folds))


def walk_forward_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation rows of each backtest window."""
    sales_df = read_table(spark, data_dir, SALES_HISTORY)
    splits_df = _build_walk_forward_splits(sales_df).lay_out(
        aggregate_panel(sales_df, STANDARD.measures)
    )
    return splits_df.select(SPLIT, *KEY_COLS, "role", "is_origin", *STANDARD.measures)


def distinct_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the training, validation and new items in each backtest window."""
    sales_df = read_table(spark, data_dir, SALES_HISTORY)
    return _build_walk_forward_splits(sales_df).item_counts(sales_df)


def approx_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct item count of each backtest window, to size a run in advance."""
    sales_df = read_table(spark, data_dir, SALES_HISTORY)
    return _build_walk_forward_splits(sales_df).approximate_item_counts(sales_df)


def _build_walk_forward_splits(sales_df: DataFrame) -> WalkForward:
    return WalkForward.over(Spine.of(sales_df), STANDARD)
